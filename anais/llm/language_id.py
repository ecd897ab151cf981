"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed character
n-grams, trained with follow-the-regularised-leader and an elastic-net penalty.
Its confidence is then calibrated with one temperature on rows kept out of the fit.

The fit sees a bounded sample of labelled documents (``sample_rows``), drawn evenly
over the languages, so a rare language is learned like a common one. Prediction
reads every whole text.

Defined results: a text that is null or has no letter is ``und`` with score 0, and
so is everything when no labelled text exists. Equal scores go to the language
first in the alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.llm.bpe import free_memory, slices, text_sizes
from anais.llm.samples import read_sparse, sample_per_label, sparse_rows
from anais.llm.token_counts import LETTER, character_classes

UNKNOWN = "und"
SAMPLE_ROWS = 3000
BUCKET_BITS = 13
SLICE_CHARS = 1_000_000
SLICE_ROWS = 100
# Odd multipliers that mix a character with the ones before it.
MIXERS = [2654435761, 2246822519, 3266489917]


def ngram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed 1-, 2- and 3-grams per text, and whether it has a letter.

    Runs of anything but letters count as one blank. Two more blanks before each text, not counted
    themselves, keep it apart from the one before.
    """
    size = 1 << BUCKET_BITS
    spaced = [f"\n\n{(t or '').lower()}\n" for t in texts]
    points = np.frombuffer("".join(spaced).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(t) for t in spaced], dtype=np.int64)
    row, start = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    letter = character_classes()[points] == LETTER
    keep, counted = letter | np.r_[False, letter[:-1]], np.ones(len(points), dtype=bool)
    for blank in (start, start + 1):
        keep[blank], counted[blank] = True, False
    points, row, counted = np.where(letter, points, 32)[keep].astype(np.uint32), row[keep], counted[keep]
    counts = np.zeros(len(texts) * size)
    mixed = np.zeros(len(points), dtype=np.uint32)
    for n, mixer in enumerate(MIXERS):
        mixed[n:] = (mixed[n:] ^ points[: len(points) - n]) * np.uint32(mixer)
        bucket = row * size + (mixed >> np.uint32(32 - BUCKET_BITS))
        counts += np.bincount(bucket[counted], minlength=len(counts))
    return counts.reshape(-1, size), np.bincount(row[letter[keep]], minlength=len(texts)) > 0


@dataclass
class LanguageModel:
    """Weights per bucket and language, the buckets' idf, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return tf_idf(counts, self.idf) @ self.weights

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its probability for each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, has_letter = ngram_counts(texts)
        chance = softmax(self.logits(counts) / self.temperature)
        best = chance.argmax(axis=1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), has_letter, strict=True)]
        return names, np.where(has_letter, chance.max(axis=1), 0.0)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Counts times idf, scaled to length 1, with a constant term in the last column."""
    x = counts * idf
    x /= np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)
    return np.hstack([x, np.ones((len(x), 1))])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities per row."""
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class FollowTheLeader:
    """FTRL-proximal weights with an elastic-net penalty; ``shape`` is that of the weights."""

    def __init__(self, shape: tuple[int, ...], rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.squares = np.zeros(shape), np.zeros(shape)

    def weights(self) -> np.ndarray:
        """Current weights; those whose evidence stays below ``l1`` are zero."""
        shrunk = np.sign(self.z) * np.maximum(np.abs(self.z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares)) / self.rate + self.l2)

    def learn(self, gradient: np.ndarray, weights: np.ndarray) -> None:
        """Take in the gradient found at ``weights``."""
        squares = self.squares + gradient**2
        self.z += gradient - (np.sqrt(squares) - np.sqrt(self.squares)) / self.rate * weights
        self.squares = squares


def fit_languages(counts: np.ndarray, langs: list[str], epochs: int = 6, batch: int = 16) -> LanguageModel:
    """Fit on rows of n-gram counts; every fifth row of a language only sets the temperature."""
    languages = sorted(set(langs))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    target = np.eye(len(languages))[[languages.index(x) for x in langs]]
    held = (target.cumsum(axis=0) * target).sum(axis=1) % 5 == 0
    rows, rng = np.flatnonzero(~held), np.random.default_rng(7)
    leader = FollowTheLeader((counts.shape[1] + 1, len(languages)), rate=2.0, l1=0.02, l2=0.01)
    for _ in range(epochs):
        rng.shuffle(rows)
        for at in range(0, len(rows), batch):
            some, weights = rows[at : at + batch], leader.weights()
            x = tf_idf(counts[some], idf)
            leader.learn(x.T @ (softmax(x @ weights) - target[some]), weights)
    model = LanguageModel(languages, idf, leader.weights())
    if held.any():
        logits = np.vstack([model.logits(counts[r : r + 1]) for r in np.flatnonzero(held)])
        temperatures = np.geomspace(0.05, 20, 60)
        loss = [-np.log((softmax(logits / t) * target[held]).sum(axis=1) + 1e-12).mean() for t in temperatures]
        model.temperature = float(temperatures[int(np.argmin(loss))])
    return model


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``sample_rows`` of the rows (doc_id, lang, text) that have both.

    Spark tasks turn the sampled texts into sparse counts; only these reach the
    driver, at most 2 ** BUCKET_BITS numbers a row.
    """
    usable = labelled.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())

    @F.arrow_udf("struct<bucket:array<int>,n:array<float>>")
    def sparse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            counts = ngram_counts([text.as_py()])[0][0]
            rows.append((np.flatnonzero(counts), counts[counts > 0]))
        return sparse_rows(rows)

    drawn, _ = sample_per_label(usable, "lang", sample_rows)
    sample = drawn.select("lang", sparse("text").alias("x")).toArrow()
    if not len(sample):
        return LanguageModel([], np.zeros(0), np.zeros(0))
    row, bucket, n = read_sparse(sample["x"])
    counts = np.zeros((len(sample), 1 << BUCKET_BITS), dtype=np.float32)
    counts[row, bucket] = n
    return fit_languages(counts, sample["lang"].to_pylist())


def identify_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) for each whole text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        sizes = text_sizes(texts) + SLICE_CHARS // SLICE_ROWS
        for a, b in slices(sizes, SLICE_CHARS):
            name, score = model.predict(texts[a:b].to_pylist())
            names += name
            scores.append(score)
        free_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return identify(text)


def in_training_fold(doc_id: Column) -> Column:
    """Four fifths of the documents, by a checksum of their id."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def identified_documents(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is known with some confidence, with their own columns.

    A missing ``lang`` is filled with the language found.
    """
    model = train_language_model(docs.filter(in_training_fold(F.col("doc_id"))))
    found = docs.select(F.struct("*").alias("doc"), identify_language(F.col("text"), model).alias("found"))
    kept = found.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score))
    return kept.select("found.lang", "doc").select(
        *[F.coalesce("doc.lang", "lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]
    )
