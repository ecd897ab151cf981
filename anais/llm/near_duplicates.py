"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents with equal shingle sets form one class, and classes whose size and
prefix are equal form one group, so the join works on groups:

1. Shingles are ordered: first the rare ones by hash, then the most frequent ones
   by their count. A set's *prefix* are its first shingles in this order. Two sets as
   similar as asked share a shingle of their prefixes.
2. Only prefix shingles of two or more groups are kept. In each of them, every group
   is paired with one central group, the one that has the shingle earliest.
3. Group pairs that pass the filters on size and position are expanded to their
   members. These are filtered by bitmap and verified on their whole texts. What
   links is joined into components.
4. Members that share a prefix shingle but still lie in different components are
   then filtered and verified as well. So no link between components is missed,
   while a family of thousands of near copies needs about one check a document.

The bitmap holds the parity of the hashes that fall on each bit. Two sets differ in
at least as many shingles as their bitmaps differ in bits.

Defined results: documents without a word have no shingle and link with nothing.
Repeated ids take part as separate rows of one node. Null ids are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.llm.bpe import free_memory, slices, text_sizes
from anais.llm.shingles import SLICE_BYTES, mix, shingle_sets
from anais.operators.graph import connected_components
from anais.session import freed_shuffles, materialize

WIDTH = 3
PERCENT = 90
# The number of frequent shingles moved to the end of the order; it only bounds what is broadcast (16 bytes each).
MOST_FREQUENT = 1 << 20
SHORT = 100
BITS = 1024
SET = "struct<n:int,low:bigint,high:bigint,prefix:array<bigint>,bits:array<bigint>>"


def text_slices(texts: pa.Array):
    """Lists of texts of bounded total size."""
    sizes = text_sizes(texts)
    for a, b in slices(sizes, SLICE_BYTES):
        yield texts[a:b].to_pylist()
    free_memory()


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as one Arrow column."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def frequent_shingles(docs: DataFrame, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the shingles that most documents share.

    Prefixes come from the lowest hashes, so only those up to twice a prefix's share are counted. Short
    texts are counted in full: those made from one template may share all but a few shingles.
    """
    most = np.uint64((1 << 64) * min(2 * (100 - percent), 99) // 100)

    @F.arrow_udf("array<bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        sets = (s for some in text_slices(texts) for s in shingle_sets(some, width))
        return lists([s if len(s) <= SHORT else s[: np.searchsorted(s, most)] for s in sets])

    counts = docs.select(F.explode(counted("text")).alias("shingle")).groupBy("shingle").count().filter("count > 2")
    with freed_shuffles(docs.sparkSession):
        top = counts.orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT).toArrow()
    hashes = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["count"].to_numpy()[order]


def described_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, set) with each set's size, signature, prefix and bitmap."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, width, percent))

    @F.arrow_udf(SET)
    def describe(texts: pa.Array) -> pa.Array:
        hashes, counts = frequent.value
        sizes, low, high, prefixes, bits = [], [], [], [], []
        for some in text_slices(texts):
            for s in shingle_sets(some, width):
                n = len(s)
                at = np.minimum(np.searchsorted(hashes, s), max(len(hashes) - 1, 0))
                count = np.where(hashes[at] == s, counts[at], 0) if len(hashes) else np.zeros(n)
                length = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(s[np.argsort(count, kind="stable")[:length]])
                odd = np.bincount((s & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.uint64))
                sizes.append(n)
                low.append(s.sum(dtype=np.uint64))
                high.append(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
        signs = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (low, high)]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), *signs, lists(prefixes), lists(bits)], ["n", "low", "high", "prefix", "bits"]
        )

    return docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets are as similar as asked."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        sizes = [text_sizes(x) for x in (left, right)]
        for a, b in slices(sizes[0] + sizes[1], SLICE_BYTES):
            both = [shingle_sets(x[a:b].to_pylist(), width) for x in (left, right)]
            for x, y in zip(*both, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * common >= percent * (len(x) + len(y) - common))
        free_memory()
        return pa.array(found, pa.bool_())

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text"))
    with_texts = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    )
    return with_texts.filter(similar("left", "right")).select("a", "b")


class _Join:
    """The steps of one join that share its tables and threshold."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.docs, self.width, self.percent = docs, width, percent
        self.sets, _ = materialize(described_sets(docs, width, percent), "shingle-sets")
        own = F.struct("doc_id", "prefix", "bits")
        # A set of n shingles is at best n / (n + 1) similar to another one.
        open_sets = self.sets.filter((F.col("n") > 0) & (100 * F.col("n") >= percent * (F.col("n") + 1)))
        classes = open_sets.groupBy("n", "low", "high").agg(F.min(own).alias("first"))
        grouped = classes.select("n", "first.*").withColumn("key", F.xxhash64("prefix"))
        # The class with the smallest id stands for its group.
        names = grouped.groupBy("n", "key").agg(F.min("doc_id").alias("grp"), F.count(F.lit(1)).alias("members"))
        self.classes, _ = materialize(grouped.join(names, ["n", "key"]), "shingle-classes")

    def near(self, n: Column, at: Column, m: Column, to: Column) -> Column:
        """Whether sets of n and m shingles, whose first common one stands at these places, can be similar."""
        return (100 + self.percent) * F.least(n - at, m - to) >= self.percent * (n + m)

    def shared(self) -> DataFrame:
        """(shingle, grp, n, at, hub) for prefix shingles of several classes; hub is the group that has it earliest."""
        groups = self.classes.filter("grp = doc_id")
        places = groups.select("grp", "n", "members", F.posexplode("prefix").alias("at", "shingle"))
        # Most shingles stand in one class only, so they are left out first, by their counts alone.
        counts = places.groupBy("shingle").agg(F.sum("members").alias("classes")).filter("classes > 1")
        common, _ = materialize(counts.select("shingle"), "common-shingles")
        places, _ = materialize(places.join(common, "shingle").drop("members"), "common-places")
        hubs = places.groupBy("shingle").agg(F.min(F.struct("at", "grp", "n")).alias("hub"))
        return places.join(hubs, "shingle").select("shingle", "grp", "n", "at", "hub")

    def close(self, p: str, q: str) -> Column:
        """Whether two sets can be similar by the bits in which their bitmaps differ."""
        differ = sum(F.bit_count(F.get(f"{p}.bits", k).bitwiseXOR(F.get(f"{q}.bits", k))) for k in range(BITS // 64))
        return differ * (100 + self.percent) <= (F.col(f"{p}.n") + F.col(f"{q}.n")) * (100 - self.percent)

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of documents that are similar, by their texts."""
        return verified(pairs.distinct(), self.docs, self.width, self.percent)


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; see the module for the method."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    join = _Join(docs, width, percent)
    shared, _ = materialize(join.shared(), "shared-shingles")
    members = join.classes.select("grp", "doc_id", "bits")
    to_hub = shared.filter(join.near(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at")))
    p, q = join.classes.alias("p"), join.classes.filter("grp = doc_id").alias("q")
    stars = to_hub.select("grp", F.col("hub.grp").alias("to")).distinct().join(p, "grp").join(q, F.col("to") == F.col("q.doc_id"))
    stars = stars.filter((F.col("p.doc_id") != F.col("to")) & join.close("p", "q"))
    first, _ = materialize(join.links(stars.select(F.col("p.doc_id").alias("a"), F.col("to").alias("b"))), "near-links")
    component = connected_components(first.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # Shingles whose classes still lie in several components.
    named = (
        shared.join(members, "grp")
        .join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("shingle", "doc_id", "n", "at", "bits", F.coalesce("component", "doc_id").alias("part"))
    )
    parts = named.groupBy("shingle").agg(F.min("part").alias("one"), F.max("part").alias("other"))
    rest = named.join(parts.filter("one != other").select("shingle"), "shingle")
    p, q = rest.alias("p"), rest.alias("q")
    across = (F.col("p.doc_id") < F.col("q.doc_id")) & (F.col("p.part") != F.col("q.part"))
    fits = join.near(F.col("p.n"), F.col("p.at"), F.col("q.n"), F.col("q.at"))
    pairs = p.join(q, (F.col("p.shingle") == F.col("q.shingle")) & across & fits & join.close("p", "q"))
    second = join.links(pairs.select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b")))
    edges = component.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(second)

    # Documents with one set hang on the class's first document.
    sets = join.sets.select("doc_id", "n", "low", "high")
    firsts = sets.filter("n > 0").groupBy("n", "low", "high").agg(F.min("doc_id").alias("first"))
    classed = sets.join(firsts, ["n", "low", "high"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("first", "doc_id").alias("first")
    )
    final = connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return classed.join(final.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row of each component, the one with the smallest id; rows that share an id or have none count singly."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null")
    if repeated.isEmpty():
        found = near_duplicates(docs, width, percent)
        return docs.join(found.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    # Row numbers stay the same only in a stored table.
    stored, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(stored.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    parts = found.select(F.col("doc_id").alias("_row"), "component_id").join(stored.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = parts.groupBy("component_id").agg(first).select("first._row")
    return stored.join(kept, "_row", "left_semi").select(docs.columns)
