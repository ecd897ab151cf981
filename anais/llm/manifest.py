"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row.

Each row is a leaf. The leaves of a tree (say, a language) stand in order, and every two
neighbours become one node until one remains; a last node without a neighbour is hashed
alone. The trees' own roots are joined in the same way into the root of the dataset.

Nodes are appended from left to right. Each open subtree keeps the partial proofs of its
nodes, and when its sibling is complete, both extend theirs by one step. Spark appends
blocks of ``2 ** levels`` neighbouring nodes in separate tasks. The roots of the blocks are
then appended in turn, and their proofs are added to those of the blocks' nodes. So a large
tree is never in one task, and each pass shortens the list by a factor of
4,096.

A proof is a list of steps, one for each hash on the way to the root: ``L`` or ``R``, the
side on which the sibling stands, with the sibling's digest; or an empty step without one.

Defined results: nulls have leaves of their own, distinct from empty texts. Rows without a
tree form one, which comes first. Rows that tie in order are ordered by their leaf. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anais.session import materialize

LEVELS = 12


def record_digest(*fields: Column) -> Column:
    """The leaf of a record: the hash of all fields, each with its length; nulls are ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(*parts: bytes) -> bytes:
    """The hash of digests in text form, one behind the other."""
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


class Subtrees:
    """Open subtrees over nodes appended from left to right, with the proofs of these nodes."""

    def __init__(self, n: int, height: int):
        self.height, self.steps = height, np.zeros((n, height), dtype="S65")
        self.open: list[tuple[int, int, int, bytes]] = []

    def append(self, level: int, start: int, end: int, root: bytes) -> None:
        """Add a complete subtree over the nodes from ``start`` to ``end``, and join it with its siblings."""
        while self.open and self.open[-1][0] == level:
            _, first, _, left = self.open.pop()
            self.steps[first:start, level] = b"R" + root
            self.steps[start:end, level] = b"L" + left
            level, start, root = level + 1, first, digest(left, root)
        self.open.append((level, start, end, root))

    def close(self) -> bytes:
        """The root, after the last subtrees have been hashed alone where they have no sibling."""
        while self.open[-1][0] < self.height:
            level, start, end, root = self.open.pop()
            self.append(level + 1, start, end, digest(root))
        return self.open[-1][3]


def append_block(nodes: pa.Table, levels: int) -> pa.Table:
    """Add to each node of a block its steps within the block, and to the first one the block's root."""
    nodes = nodes.sort_by("at")
    size = nodes["size"][0].as_py()
    trees = Subtrees(len(nodes), min(levels, (size - 1).bit_length()))
    for k, node in enumerate(nodes["node"].to_pylist()):
        trees.append(0, k, k + 1, node.encode())
    root = trees.close().decode()
    steps = pa.array(trees.steps.ravel(), pa.binary()).cast(pa.string())
    ends = pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * trees.height)
    nodes = nodes.append_column("steps", pa.ListArray.from_arrays(ends, steps))
    return nodes.append_column("root", pa.array([root] + [None] * (len(nodes) - 1), pa.string()))


def in_order(leaves: DataFrame) -> DataFrame:
    """Add ``at``, a node's place in its tree from 0, and ``size``, the number of nodes there.

    ``leaves`` has tree, place and node. They are sorted over many tasks, and places are
    counted on from task to task.
    """
    order = ["tree", "place", "node"]
    spread = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows, _ = materialize(spread.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("at", 33).alias("task")
    runs = rows.groupBy("tree", task).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("n").over(of_tree.orderBy("task")) - F.col("n") - F.col("first")
    runs = runs.select("tree", "task", before.alias("shift"), F.sum("n").over(of_tree).alias("size"))
    placed = rows.withColumn("task", task).join(runs, ["tree", "task"])
    return placed.withColumn("at", F.col("at") + F.col("shift")).drop("task", "shift")


def append_all(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their steps to the root of their tree, and (tree, node) of these roots.

    ``nodes`` comes from ``in_order``.
    """
    passes = []

    def append(block: pa.Table) -> pa.Table:
        return append_block(block, levels)

    while True:
        block = F.shiftright("at", levels).alias("block")
        schema = nodes.schema.simpleString()[7:-1] + ",block:bigint,steps:array<string>,root:string"
        grown, _ = materialize(nodes.select("*", block).groupBy("tree", "block").applyInArrow(append, schema), "manifest-nodes")
        passes.append(grown)
        roots = grown.filter("root is not null").select("tree", F.col("block").alias("at"), "size", F.col("root").alias("node"))
        if (roots.agg(F.max("at")).first()[0] or 0) == 0:
            break
        nodes = roots.withColumn("size", F.ceil(F.col("size") / (1 << levels)))
    below = passes.pop()
    while passes:
        above = below.select("tree", F.col("at").alias("block"), F.col("steps").alias("more"))
        below = passes.pop().join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "more")).drop("more")
    return below.drop("block", "size", "root"), roots.select("tree", "node")


def build_manifest(rows: DataFrame, tree: str, order: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """(row, subroot, root, steps) of every row; ``row`` is a struct of all its columns.

    ``tree``, ``order`` and ``leaf`` name columns: the tree that a row belongs to, its place
    there, and its digest from ``record_digest``. Carry only the columns that are needed.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("node"))
    # Sorting reads its input twice, so the digests are stored before.
    leaves, _ = materialize(leaves, "manifest-leaves")
    nodes, subroots = append_all(in_order(leaves), levels)
    tops, roots = append_all(in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "node")), levels)
    root = roots.select("node").first()
    tops = tops.select(F.col("place").alias("tree"), F.col("node").alias("subroot"), F.col("steps").alias("more"))
    return nodes.join(tops, "tree").select(
        "row", "subroot", F.lit(root and root[0]).alias("root"), F.concat("steps", "more").alias("steps")
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        both = F.when(step.startswith("L"), F.concat(sibling, node)).when(step.startswith("R"), F.concat(node, sibling))
        return F.sha2(F.coalesce(both, node), 256)

    return F.aggregate(steps, leaf, up)


def siblings(steps: Column) -> Column:
    """The digests of all siblings in a proof, one behind the other."""
    return F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), "")
