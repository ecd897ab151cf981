"""Near-duplicate documents by MinHash with tensored banding.

A banding index needs many tables, each with its own key of several minhashes. Here two
small collections of ``SIDE`` keys are made, and every pair of a key from each forms the key
of one table. So ``SIDE ** 2`` tables cost the minhashes of ``2 * SIDE`` keys. Two documents
meet in some table if they share a key in both collections, so each collection is looked at
first, and only keys that several documents share take part in pairs.

With keys of ``ROWS`` minhashes, two sets of similarity s miss each other with a chance of at
most ``2 * (1 - s ** ROWS) ** SIDE``: 0.000005 at the threshold of 0.85, less above. All else is
exact, and every link is confirmed on the full shingle sets:

1. Documents with equal sets form one class, of which one document takes part.
2. In each table, every document is compared with the one that has the smallest id. What links
   is joined into components, so a family of copies needs about one comparison a document.
3. Documents that share a key but still lie in different components are compared as well, if
   their sizes and bitmaps allow a link.

Defined results: documents without a word have no shingle and link with nothing. Sets so small
that any difference is too large only link with equal ones. Each row is placed by its own
text, also if its id repeats. Rows without an id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.llm.near_duplicates import BITS, lists, text_slices, verified
from anais.llm.shingles import mix, shingle_sets
from anais.operators.graph import connected_components
from anais.session import materialize

WIDTH = 5
PERCENT = 85
SIDE = 10
ROWS = 2
SEEDS = np.random.default_rng(29).integers(1, 1 << 63, 2 * SIDE * ROWS, dtype=np.uint64)
SET = "struct<n:int,low:bigint,high:bigint,keys:array<bigint>,bits:array<bigint>>"


def minhash_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``2 * SIDE`` keys for each of some sets that are not empty, from ``ROWS`` minhashes each."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), 2 * SIDE), dtype=np.uint64)
    for k, seed in enumerate(SEEDS):
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + np.minimum.reduceat(mix(flat ^ seed), starts))
    return keys


def described_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, low, high, keys, bits): each set's size, signature, keys and bitmap."""

    @F.arrow_udf(SET)
    def describe(texts: pa.Array) -> pa.Array:
        sizes, low, high, keys, bits = [], [], [], [], []
        for some in text_slices(texts):
            sets = shingle_sets(some, width)
            found = iter(minhash_keys(filled) if (filled := [s for s in sets if len(s)]) else ())
            for s in sets:
                odd = np.bincount((s & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.uint64))
                keys.append(next(found) if len(s) else s)
                sizes.append(len(s))
                low.append(s.sum(dtype=np.uint64))
                high.append(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
        signs = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (low, high)]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), *signs, lists(keys), lists(bits)], ["n", "low", "high", "keys", "bits"]
        )

    return docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def table_keys(classes: DataFrame) -> DataFrame:
    """(key, doc_id) for every table in which a document may meet another one."""
    single = classes.select("doc_id", F.posexplode("keys").alias("k", "part"))
    common = single.groupBy("k", "part").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    shared = single.join(common, ["k", "part"]).groupBy("doc_id").agg(F.expr("bit_or(shiftleft(1L, k))").alias("mask"))

    def side(first: int) -> Column:
        """The shared keys of one collection, each hashed with its place."""
        places = F.filter(F.sequence(F.lit(first), F.lit(first + SIDE - 1)), lambda k: F.getbit("mask", k) == 1)
        return F.transform(places, lambda k: F.xxhash64(k, F.get("keys", k)))

    both = classes.join(shared, "doc_id").select("doc_id", F.explode(side(0)).alias("one"), side(SIDE).alias("others"))
    pairs = both.select("doc_id", "one", F.explode("others").alias("other"))
    return pairs.select(F.xxhash64("one", "other").alias("key"), "doc_id")


def may_link(p: str, q: str, percent: int) -> Column:
    """Whether two sets can be similar by their sizes and by the bits in which their bitmaps differ."""
    n, m = F.col(f"{p}.n"), F.col(f"{q}.n")
    differ = sum(F.bit_count(F.get(f"{p}.bits", k).bitwiseXOR(F.get(f"{q}.bits", k))) for k in range(BITS // 64))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def minhash_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; see the module for the method."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sets, _ = materialize(described_sets(docs, width), "minhash-sets")
    own = F.struct("doc_id", "keys", "bits")
    classes = sets.filter("n > 0").groupBy("n", "low", "high").agg(F.min(own).alias("first")).select("n", "low", "high", "first.*")
    classes, _ = materialize(classes, "minhash-classes")
    # A set of n shingles is at best n / (n + 1) similar to another one.
    open_classes = classes.filter(100 * F.col("n") >= percent * (F.col("n") + 1)).select("doc_id", "n", "keys", "bits")
    keys, _ = materialize(table_keys(open_classes), "minhash-keys")
    hubs = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("doc_id").alias("hub")).filter("holders > 1")
    met, _ = materialize(keys.join(hubs.select("key", "hub"), "key"), "minhash-tables")
    described = open_classes.select("doc_id", "n", "bits")

    def links(pairs: DataFrame) -> DataFrame:
        return verified(pairs, docs, width, percent)

    stars = met.filter("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    p, q = described.alias("p"), described.alias("q")
    stars = stars.join(p, F.col("a") == F.col("p.doc_id")).join(q, F.col("b") == F.col("q.doc_id"))
    first, _ = materialize(links(stars.filter(may_link("p", "q", percent)).select("a", "b")), "minhash-links")
    component = connected_components(first.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # Tables whose documents still lie in several components.
    parts = component.select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    placed = met.select("key", "doc_id").join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least != most")
    rest = placed.join(mixed.select("key"), "key").join(described, "doc_id")
    p, q = rest.alias("p"), rest.alias("q")
    across = (F.col("p.key") == F.col("q.key")) & (F.col("p.doc_id") < F.col("q.doc_id")) & (F.col("p.part") != F.col("q.part"))
    pairs = p.join(q, across & may_link("p", "q", percent)).select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b"))
    second = links(pairs.distinct())
    edges = parts.select(F.col("doc_id").alias("src"), F.col("part").alias("dst")).unionByName(second.toDF("src", "dst"))
    component = connected_components(edges)

    # Documents with one set hang on the class's first document.
    named = classes.select("n", "low", "high", F.col("doc_id").alias("node")).join(component, "node", "left")
    named, _ = materialize(named.select("n", "low", "high", F.coalesce("component", "node").alias("named")), "minhash-components")
    return sets.select("doc_id", "n", "low", "high").join(named, ["n", "low", "high"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("named", "doc_id").alias("component_id")
    )
