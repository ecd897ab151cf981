"""Similarity joins that never compare all pairs.

``edit_distance_pairs`` finds every pair of strings whose edit distance over
the longer length is below a bound, using q-gram prefix filtering: k edits
destroy at most k*q of a string's positional q-grams, so any k*q + 1 of them
include one the partner shares. Taking the *rarest* k*q + 1 (by global
frequency) as each string's probe keeps the join fan-out small. Candidates are
then checked with the exact distance, so nothing is missed and nothing false
is kept.

``minhash_signatures`` and ``lsh_candidates`` give near-duplicate candidates
for long texts by banded MinHash; callers verify with the exact Jaccard index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from anais.session import materialize


def _tagged_qgrams(df: DataFrame, key: str, q: int) -> DataFrame:
    """(key, len, gram): each q-gram tagged with its occurrence number."""
    base = df.select(F.col(key).alias("_s"))
    n = F.length(F.col("_s"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - q + 1, F.lit(1))), lambda i: F.substring(F.col("_s"), i, q))
    g = base.select(F.col("_s").alias("key"), n.alias("len"), F.posexplode(grams).alias("p", "g"))
    occ = F.row_number().over(Window.partitionBy("key", "g").orderBy("p"))
    return g.select("key", "len", F.concat(F.col("g"), F.lit("\u0000"), occ.cast("string")).alias("gram"))


def edit_distance_pairs(keys: DataFrame, max_ratio: float = 0.15, key: str = "key") -> DataFrame:
    """All pairs (key1 < key2) with levenshtein / longer length < ``max_ratio``, which is at most 0.5.

    Returns (key1, key2, distance, d). Up to a ratio of 0.25 similar strings always share a
    pair of letters; beyond that single letters are used, and beyond 0.5 they may share none.
    """
    if not 0 <= max_ratio <= 0.5:
        raise ValueError(f"max_ratio must lie between 0 and 0.5, not {max_ratio}")
    q = 2 if max_ratio <= 0.25 else 1
    distinct = keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    grams = _tagged_qgrams(distinct, key, q)
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("f"))
    ranked = grams.join(freq, "gram")
    # Most edits any partner of a string of this length may be away from it:
    # the partner can be longer by the distance itself.
    kmax = F.floor(F.lit(max_ratio) * F.col("len") / F.lit(1.0 - max_ratio)).cast("int")
    probes = (
        ranked.groupBy("key", "len")
        .agg(F.array_sort(F.collect_list(F.struct("f", "gram"))).alias("s"))
        .select("key", "len", F.slice("s", 1, kmax * q + 1).alias("prefix"))
        .select("key", "len", F.explode(F.transform("prefix", lambda x: x["gram"])).alias("gram"))
    )
    a = probes.select(F.col("key").alias("ka"), F.col("len").alias("la"), "gram")
    b = grams.select(F.col("key").alias("kb"), F.col("len").alias("lb"), "gram")
    maxlen = F.greatest("la", "lb")
    cand = (
        a.join(b, "gram")
        .filter((F.col("ka") != F.col("kb")) & (F.abs(F.col("la") - F.col("lb")) < F.lit(max_ratio) * maxlen))
        .select(F.least("ka", "kb").alias("key1"), F.greatest("ka", "kb").alias("key2"))
        .distinct()
    )
    l1, l2 = F.length("key1"), F.length("key2")
    limit = F.floor(F.lit(max_ratio) * F.greatest(l1, l2)).cast("int")
    dist = F.call_function("levenshtein", F.col("key1"), F.col("key2"), limit)
    scored = cand.select("key1", "key2", dist.alias("distance")).filter(F.col("distance") >= 0)
    d = F.col("distance").cast("double") / F.greatest(l1, l2).cast("double")
    return scored.select("key1", "key2", F.col("distance").cast("int").alias("distance"), d.alias("d")).filter(
        F.col("d") < F.lit(max_ratio)
    )


def shingle_hashes(df: DataFrame, id_col: str, text_col: str, k: int = 5) -> DataFrame:
    """(id, shingles): 64-bit hashes of the runs of ``k`` consecutive words, in the order of the text.

    Text is lower-cased and split on whitespace; a text shorter than ``k`` words is one
    shingle, and one without words is left out. A run that a text repeats is there each time.
    Whole batches are hashed at once: each different word of a batch once, then all runs
    together as weighted sums of their words' hashes.
    """
    weights = np.random.default_rng(k).integers(0, 1 << 64, k, dtype=np.uint64, endpoint=False) | np.uint64(1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, so that their words stay in the processor's cache.
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, len(b), 1024)):
            texts = pc.ascii_trim_whitespace(batch.column("text"))
            named = pc.fill_null(pc.not_equal(texts, ""), False)
            words = pc.ascii_split_whitespace(texts.filter(named))
            coded = words.flatten().dictionary_encode()
            lowered = [w.decode("utf-8", "replace").lower() for w in coded.dictionary.cast(pa.binary()).to_pylist()]
            known = hash_array(np.array(lowered, dtype=object), categorize=False)
            lengths = words.value_lengths().to_numpy()
            # Short texts are filled up with zeros to one run.
            filled = np.maximum(lengths, k)
            ends, total = np.cumsum(filled), filled.sum()
            hashes = np.zeros(total + k - 1, dtype=np.uint64)
            hashes[np.arange(len(coded)) + np.repeat(ends - filled - np.cumsum(lengths) + lengths, lengths)] = known[coded.indices]
            sums = sum(hashes[j:total + j] * weight for j, weight in enumerate(weights))
            inside = np.ones(total, dtype=bool)
            inside[(ends[:, None] - np.arange(1, k)).ravel()] = False
            offsets = pa.array(np.concatenate([[0], np.cumsum(filled - k + 1)]), pa.int32())
            shingles = pa.ListArray.from_arrays(offsets, pa.array(sums[inside].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(named), shingles], ["id", "shingles"])

    given = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(runs, given.select("id").schema.add("shingles", ArrayType(LongType())))


def minhash_signatures(shingles: DataFrame, n_hashes: int) -> DataFrame:
    """(id, sig): ``n_hashes`` MinHash values per shingle set.

    A set is hashed where it stands, so no row is made or moved for a shingle.
    """
    numbers = np.random.default_rng(n_hashes).integers(0, 1 << 64, (n_hashes, 2), dtype=np.uint64, endpoint=False)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few sets at a time, so that their shingles stay in the processor's cache.
        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            sets = batch.column("shingles")
            lengths = np.array(sets.value_lengths(), dtype=np.int64)
            values, starts = sets.flatten().to_numpy().view(np.uint64), np.cumsum(lengths) - lengths
            out = np.empty((len(sets), n_hashes), dtype=np.uint64)
            for i, (mask, factor) in enumerate(numbers):
                out[:, i] = np.minimum.reduceat((values ^ mask) * (factor | np.uint64(1)), starts)
            ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n_hashes, pa.int32())
            sig = pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sig], ["id", "sig"])

    schema = shingles.select("id").schema.add("sig", ArrayType(LongType()))
    return shingles.select("id", "shingles").mapInArrow(sign, schema)


def lsh_candidates(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Distinct (id1 < id2) pairs agreeing on all ``rows`` values of some band."""
    # A bucket's number holds its band. Stored, so that both sides of the join sign no text again.
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    stored, _ = materialize(signatures.select("id", buckets.alias("buckets")), "text-buckets")
    members = stored.select("id", F.explode("buckets").alias("bucket"))
    # Most buckets have one record: a join drops them as it reads, while a list for each would first be built.
    a, b = members.withColumnRenamed("id", "id1"), members.withColumnRenamed("id", "id2")
    return a.join(b, "bucket").filter(F.col("id1") < F.col("id2")).select("id1", "id2").distinct()


def jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return inter.cast("double") / union.cast("double")
