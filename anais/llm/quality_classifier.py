"""Quality grades of documents from an ordinal regression on graded ratings.

A cumulative-link model: one score per document, the sum of the weights of its
hashed words and of its style (how many marks and capitals it has), and ordered
thresholds that cut the score into grades. So one set of weights serves all grades. It
gives the expected grade and the probability of reaching a grade, to select by.

The fit sees a bounded sample of rated documents (``sample_rows``), drawn evenly over
the grades. The thresholds are then moved to how common the grades are among all
ratings. Prediction reads every whole text. The l1 penalty keeps words out that few rated documents share, so
the length of a text alone does not move its score.

Defined results: a null text counts as empty. Without ratings every document gets the
middle of the scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.llm.language_id import FollowTheLeader
from anais.llm.near_duplicates import text_slices
from anais.llm.samples import read_sparse, sample_per_label, sparse_rows
from anais.llm.shingles import WORD_BYTES, word_hashes

SAMPLE_ROWS = 12_000
WORD_BITS = 18
# Letters and everything outside ASCII make words; all else parts them.
LETTER_BYTES = np.where([b >= 128 or chr(b).isalpha() for b in range(256)], WORD_BYTES, 0).astype(np.uint8)
MARKS = "#*$%&|<>!"
LEVELS = 12
BUCKETS = (1 << WORD_BITS) + (len(MARKS) + 1) * LEVELS


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct buckets of each text: its words, and a level for each mark and for capitals."""
    hashes, counts = word_hashes(texts, LETTER_BYTES)
    buckets, rows, at = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), [], 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        found = np.bincount(np.frombuffer((text or "").encode(), dtype=np.uint8), minlength=128)
        share = np.r_[found[[ord(m) for m in MARKS]], found[65:91].sum()] / max(1, found.sum())
        level = np.minimum(np.log2(1 + 2000 * share).astype(np.int64), LEVELS - 1)
        rows.append(np.r_[np.unique(buckets[at : at + n]), (1 << WORD_BITS) + np.arange(len(level)) * LEVELS + level])
        at += n
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Weights per bucket and the ordered thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability that each row has grade 1 or more, 2 or more, and so on."""
        scores = np.array([self.weights[r].sum() for r in rows])
        return sigmoid(scores[:, None] - self.thresholds)


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 5) -> GradeModel:
    """Fit weights and thresholds together, row by row."""
    leader = FollowTheLeader((BUCKETS,), rate=0.3, l1=1.5, l2=0.1)
    share = np.array([(grades >= k).mean() for k in range(1, n_grades)]) if len(grades) else np.full(n_grades - 1, 0.5)
    thresholds = np.sort(-np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1)))
    order, rng = np.arange(len(rows)), np.random.default_rng(5)
    z, squares = leader.z, leader.squares
    for epoch in range(epochs):
        rng.shuffle(order)
        for k in order.tolist():
            at, grade = rows[k], int(grades[k])
            own = np.where(np.abs(z[at]) > leader.l1, np.sign(z[at]) * leader.l1 - z[at], 0)
            own /= (1 + np.sqrt(squares[at])) / leader.rate + leader.l2
            # P(grade) = F(upper) - F(lower); the loss falls in the score by F(upper) + F(lower) - 1.
            cut = sigmoid(np.r_[-np.inf, thresholds, np.inf] - own.sum())
            low, high = cut[grade], cut[grade + 1]
            slope = 1 - high - low
            step = 0.05 / (1 + epoch)
            inside = max(high - low, 1e-6)
            if grade > 0:
                thresholds[grade - 1] -= step * low * (1 - low) / inside
            if grade < n_grades - 1:
                thresholds[grade] += step * high * (1 - high) / inside
            thresholds = np.maximum.accumulate(thresholds)
            grown = squares[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / leader.rate * own
            squares[at] = grown
    return GradeModel(leader.weights(), thresholds)


def moved_thresholds(thresholds: np.ndarray, grades: np.ndarray, drawn: dict[int, float]) -> np.ndarray:
    """Thresholds for all ratings, from those fitted on a sample that holds the part ``drawn`` of each grade."""
    weight = np.array([1 / drawn[g] for g in grades.tolist()])
    moved = thresholds.copy()
    for k in range(len(moved)):
        above = grades > k
        if above.any() and not above.all():
            moved[k] -= np.log(weight[above].mean() / weight[~above].mean())
    return np.maximum.accumulate(moved)


def train_grade_model(docs: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on at most ``sample_rows`` of the ratings (doc_id, grade); null grades are left out."""

    @F.arrow_udf("struct<bucket:array<int>,n:array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [r for some in text_slices(texts) for r in text_features(some)]
        return sparse_rows([(r, np.ones(len(r))) for r in rows])

    usable = ratings.select("doc_id", "grade").filter(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
    rated, drawn = sample_per_label(usable, "grade", sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    found = texts.select("grade", features("text").alias("x")).toArrow()
    row, bucket, _ = read_sparse(found["x"])
    rows = np.split(bucket, np.searchsorted(row, np.arange(1, len(found)))) if len(found) else []
    grades = found["grade"].to_numpy()
    model = fit_grades(rows, grades, n_grades)
    model.thresholds = moved_thresholds(model.thresholds, grades, drawn)
    return model


def grade_text(text: Column, model: GradeModel) -> Column:
    """struct(expected, reach): the expected grade, and the probabilities of grade 1 or more, 2 or more, ..."""

    @F.arrow_udf("struct<expected:double,reach:array<double>>")
    def grade(texts: pa.Array) -> pa.Array:
        reach = [model.reach(text_features(some)) for some in text_slices(texts)]
        reach = np.vstack([*reach, np.zeros((0, len(model.thresholds)))])
        ends = np.arange(len(reach) + 1, dtype=np.int32) * reach.shape[1]
        lists = pa.ListArray.from_arrays(ends, reach.reshape(-1))
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), lists], ["expected", "reach"])

    return grade(text)
