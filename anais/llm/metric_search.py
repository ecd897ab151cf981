"""Exact top-k search by inner product in M-trees.

The rows are cut into trees of bounded size: by the nearest of a few pivots, and a
pivot with many rows by hash as well. A tree has pages. An inner page holds routing vectors
with covering radii, a leaf holds rows with their distances to the routing vector. Blocks of
queries visit the leaves, nearest first. Queries leave out pages, and pages leave out rows,
when the triangle inequality over these distances shows that they cannot reach the k-th best score.

Inner products are no metric. So every vector gets one more component that brings
all of a tree's vectors to the same length, and queries get 0 there. Then the nearest
vector has the largest inner product. The bounds are only used to leave out; scores are
computed exactly from the integer components.

Every task gets the queries once and takes its trees past them, so no copies of queries are stored
or sent for each tree. Per tree and query at most k rows go on to the final ranking.

Defined results: rows without an id or vector, or with a null component, take no part. Shorter
vectors count as filled up with 0. Equal scores go to the smaller id. Rows that repeat an id are
candidates of their own, but not for queries with that id. Scores are compared exactly; one that
does not fit a long is returned as the nearest long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anais.llm.samples import bounded_sample
from anais.session import materialize

TREE_ROWS = 8192
MOST_PIVOTS = 256
QUERY_BLOCK = 512
PAGE = 1024
FANOUT = 16
# The largest component; the scores of vectors with up to 4096 of them then have at most 38 digits.
LARGEST = 1 << 56
LONG = (1 << 63) - 1
TREE_SCHEMA = (
    "tree bigint, width int, ids array<bigint>, vectors array<{kind}>, gap array<double>, first array<int>, "
    "last array<int>, leaf array<boolean>, router array<int>, radius array<double>"
)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of one matrix, filled up with 0."""
    x = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.array(x.value_lengths(), dtype=np.int64)
    out = np.zeros((len(x), width), dtype=np.int64)
    at = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(x)), lengths), at] = x.flatten().to_numpy(zero_copy_only=False)
    return out


def lifted(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with a component that makes all of them equally long, and that squared length."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    longest = float(squares.max(initial=0))
    return np.hstack([vectors, np.sqrt(longest - squares)[:, None]]), longest


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Pages of an M-tree over the rows, top down; rows are put in the order of the leaves.

    Page p covers rows or pages ``first[p]`` to ``last[p]``.
    """
    points, _ = lifted(vectors)
    rng = np.random.default_rng(len(ids))
    order, gaps = [], []
    pages: list[list] = [[0, 0, True, 0, 0.0]]
    waiting = [(0, np.arange(len(ids)), 0)]
    for page, rows, router in waiting:  # grows while it is read: breadth first
        away = np.linalg.norm(points[rows] - points[router], axis=1)
        pages[page][3:5] = router, float(away.max(initial=0))
        if len(rows) <= PAGE:
            pages[page][:3] = len(order), len(order) + len(rows), True
            # In order of their distance, so that those a search cannot leave out lie side by side.
            outward = np.argsort(away, kind="stable")
            order += rows[outward].tolist()
            gaps += away[outward].tolist()
            continue
        routers = rng.choice(rows, min(FANOUT, len(rows)), replace=False)
        near = np.argmin(np.linalg.norm(points[rows][:, None] - points[routers], axis=2), axis=1)
        parts = [(rows[near == k], r) for k, r in enumerate(routers.tolist()) if (near == k).any()]
        if len(parts) == 1:  # equal vectors: any cut will do
            parts = [(rows[at : at + PAGE], rows[at]) for at in range(0, len(rows), PAGE)]
        pages[page][:3] = len(pages), len(pages) + len(parts), False
        for part, r in parts:
            waiting.append((len(pages), part, int(r)))
            pages.append([0, 0, True, 0, 0.0])
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    first, last, leaf, routers, radius = map(np.array, zip(*pages, strict=True))
    return {
        "ids": ids[order], "vectors": vectors[order], "gap": np.array(gaps), "first": first, "last": last,
        "leaf": leaf, "router": place[routers], "radius": radius,
    }


def search_block(tree: dict, names: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of a tree for each query, best first, as (query's place, id, score).

    ``names`` has the queries' ids; rows with a query's own id are no candidates for it.
    """
    vectors, ids, n = tree["vectors"], tree["ids"], len(names)
    squares = (asked.astype(np.float64) ** 2).sum(axis=1) + tree["longest"]
    slack = 1e-6 * (1 + np.sqrt(squares))
    to_router = np.sqrt(np.maximum(squares - 2.0 * (vectors[tree["router"]] @ asked.T).astype(np.float64), 0))
    bound = to_router - tree["radius"][:, None]
    for page in np.flatnonzero(~tree["leaf"]):  # a page stands before those below it
        below = slice(tree["first"][page], tree["last"][page])
        bound[below] = np.maximum(bound[below], bound[page])
    lowest = np.iinfo(np.int64).min if vectors.dtype == np.int64 else -np.inf
    # The k-th best so far: its score, id and distance.
    worst, worst_id, reach = np.full(n, lowest, vectors.dtype), np.zeros(n, np.int64), np.full(n, np.inf)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    leaves = np.flatnonzero(tree["leaf"])
    for page in leaves[np.argsort(bound[leaves].sum(axis=1), kind="stable")]:
        asking = np.flatnonzero(bound[page] <= reach + slack)
        if not len(asking):
            continue
        first, last, around = tree["first"][page], tree["last"][page], reach[asking] + slack[asking]
        ends = (to_router[page, asking] - around).min(), (to_router[page, asking] + around).max()
        rows = slice(*(first + np.searchsorted(tree["gap"][first:last], ends)))
        scores, own = vectors[rows] @ asked[asking].T, ids[rows, None]
        good = (scores > worst[asking]) | ((scores == worst[asking]) & (own < worst_id[asking]))
        good = good.astype(bool) & (own != names[asking])
        many = np.flatnonzero(good.sum(axis=0) > 4 * k)
        if len(many):
            kth = np.partition(np.where(good[:, many], scores[:, many], lowest), -k, axis=0)[-k]
            good[:, many] &= (scores[:, many] >= kth).astype(bool)
        row, query = np.nonzero(good)
        if not len(row):
            continue
        found = asking[query], ids[rows][row], scores[row, query]
        places, others, points = (np.concatenate(x) for x in zip(best, found, strict=True))
        order = np.lexsort((others, -points, places))
        order = order[np.arange(len(order)) - np.searchsorted(places[order], places[order]) < k]
        best = places[order], others[order], points[order]
        counts = np.bincount(best[0], minlength=n)
        full = np.flatnonzero(counts == k)
        last_ones = np.cumsum(counts)[full] - 1
        worst[full], worst_id[full] = best[2][last_ones], best[1][last_ones]
        reach[full] = np.sqrt(np.maximum(squares[full] - 2.0 * worst[full].astype(np.float64), 0))
    return best


def search_tree(tree: dict, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a tree for one query, best first; the row with id ``own`` is left out."""
    _, found, scores = search_block(tree, np.array([own]), query[None], k)
    return list(zip(map(int, scores), found.tolist(), strict=True))


def planted_trees(rows: DataFrame, width: int, kind: str) -> DataFrame:
    """One row per tree over (vec_id, vector); ``kind`` is the components' type, int or bigint."""
    n = rows.count()
    pivots = min(max(1, n // TREE_ROWS), MOST_PIVOTS)
    sample = bounded_sample(rows.withColumnRenamed("vec_id", "doc_id"), pivots).select("vector").toArrow()
    centres = to_matrix(sample["vector"], width).astype(np.float64) if len(sample) else np.zeros((1, width))

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        x = to_matrix(vectors, width)
        return pa.array(np.argmin((centres**2).sum(axis=1) - 2 * (x @ centres.T), axis=1).astype(np.int32))

    placed, _ = materialize(rows.withColumn("pivot", nearest("vector")), "placed-vectors")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    keyed = placed.join(F.broadcast(parts), "pivot").select((part * MOST_PIVOTS + F.col("pivot")).alias("tree"), "vec_id", "vector")

    def build(table: pa.Table) -> pa.Table:
        tree = build_tree(table["vec_id"].to_numpy(), to_matrix(table["vector"], width))
        tree["vectors"] = tree["vectors"].reshape(-1)
        row = {"tree": table["tree"][0].as_py(), "width": width} | {k: v.tolist() for k, v in tree.items()}
        kinds = {"ids": pa.int64(), "vectors": pa.int32() if kind == "int" else pa.int64(), "leaf": pa.bool_()}
        kinds |= dict.fromkeys(["gap", "radius"], pa.float64())
        fields = [("tree", pa.int64()), ("width", pa.int32())]
        fields += [(k, pa.list_(kinds.get(k, pa.int32()))) for k in tree]
        return pa.Table.from_pylist([row], pa.schema(fields))

    return keyed.groupBy("tree").applyInArrow(build, TREE_SCHEMA.format(kind=kind))


def top_inner_products(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row of (vec_id, vector) that is a query.

    ``vector`` holds integers of at most LARGEST. The sample of pivots has at most MOST_PIVOTS rows.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    usable = rows.filter(whole).select("vec_id", "vector")
    usable, _ = materialize(usable, "integer-vectors")
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("bigint")))))
    width, largest = usable.agg(F.max(F.size("vector")), largest).first()
    width, kind = width or 1, "int" if (largest or 0) <= 0x7FFFFFFF else "bigint"
    usable = usable.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))
    trees, _ = materialize(planted_trees(usable, width, kind), "metric-trees")
    queries = usable.filter(is_query)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // QUERY_BLOCK)))).alias("block")
    blocks = queries.groupBy(block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))

    @F.arrow_udf("array<struct<query_id:bigint,vec_id:bigint,score:decimal(38,0)>>")
    def search(tree_rows: pa.Array, query_rows: pa.Array) -> pa.Array:
        out = []
        for row, block in zip(tree_rows, query_rows, strict=True):
            tree = {f: row[f].values.to_numpy(zero_copy_only=False) for f in row if f not in ("tree", "width")}
            tree["vectors"] = tree["vectors"].reshape(-1, width).astype(np.int64)
            tree["longest"] = float((tree["vectors"].astype(np.float64) ** 2).sum(axis=1).max(initial=0))
            asked = to_matrix(block.values.field("vector"), width)
            # No sum of products is above the product of the lengths. Floats are exact up to 2 ** 53, and faster;
            # beyond 64 bits only Python's numbers are.
            most = tree["longest"] * float((asked.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
            exact = np.float64 if most < 2.0**104 else np.int64 if most < 2.0**124 else object
            tree["vectors"], asked = tree["vectors"].astype(exact), asked.astype(exact)
            names = block.values.field("vec_id").to_numpy()
            places, ids, scores = search_block(tree, names, asked, k)
            out.append(
                [{"query_id": q, "vec_id": i, "score": int(s)} for q, i, s in zip(names[places].tolist(), ids.tolist(), scores, strict=True)]
            )
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.decimal128(38, 0))])))

    # Each tree passes all blocks of queries, which every task holds once. The number of tasks is fixed, because
    # the work grows with the pairs and not with the bytes, by which Spark merges tasks.
    spread = trees.select("tree", F.struct("*").alias("page")).repartition(max(1, trees.count()), "tree")
    pairs = spread.crossJoin(F.broadcast(blocks))
    found = pairs.select(F.explode(search("page", "queries")).alias("f")).select("f.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.withColumn("score", F.greatest(F.lit(-LONG - 1), F.least(F.lit(LONG), "score")).cast("bigint"))
