"""Mixing sources to target weights, down a tree of domains, languages and sources.

The token budget starts at the root and flows down by the target weights of the
children. A leaf can give its documents ``max_epochs`` times. What a node cannot
fill goes to its siblings first, by their weights, and only what no sibling can take
goes back to the parent and on to the parent's siblings.

Each leaf then gives the first documents of its epochs until its budget is met. An
epoch is the whole leaf in a random order fixed by the seed. Documents are not cut:
the last one taken may pass the budget.

The order within a leaf is cut into ranges of the random key. Only the range in
which the budget runs out is numbered row by row, so a hot source is never sorted
as a whole in one task.

Defined results: null and empty levels are one node, named ''. Documents without
tokens are taken with the range they fall in. Repeated rows are rows like any other. The
documents' columns come back in a struct, so their names never clash with those added here.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anais.session import materialize

RANGES = 1024


def share_out(budget: float, wanted: dict[str, float], room: dict[str, float]) -> dict[str, float]:
    """Split a budget by weight over children with limited room; what one cannot take goes to the others."""
    given, open_children = dict.fromkeys(wanted, 0.0), {c for c in wanted if wanted[c] > 0 and room[c] > 0}
    while budget > 1e-9 and open_children:
        total = sum(wanted[c] for c in open_children)
        full = {c for c in open_children if given[c] + budget * wanted[c] / total >= room[c]}
        if not full:
            for c in open_children:
                given[c] += budget * wanted[c] / total
            break
        for c in full:
            budget -= room[c] - given[c]
            given[c] = room[c]
        open_children -= full
    return given


def leaf_budgets(
    tokens: dict[tuple, int], budget: float, weights: dict[tuple, float], max_epochs: float
) -> dict[tuple, float]:
    """Token budget of each leaf, a path of levels; ``weights`` are those of nodes among their siblings.

    Nodes without a weight share what the weights of their siblings leave of 1, by their tokens. If
    that is nothing, they still take what those siblings cannot fill.
    """
    if not tokens:
        return {}
    room: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] += n * max_epochs
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    left: dict[tuple, float] = defaultdict(lambda: 1.0)
    for path, weight in weights.items():
        left[path[:-1]] -= weight
    found, level = {}, {(): min(budget, room[()])}
    while level:
        below = {}
        for node, amount in level.items():
            if not children[node]:
                found[node] = amount
                continue
            free = {c: room[c] for c in children[node] if c not in weights}
            rest = max(round(left[node], 9), 0) / (sum(free.values()) or 1)
            given = share_out(amount, {c: weights.get(c, rest * room[c]) for c in children[node]}, room)
            if not rest:
                given |= share_out(int(amount - sum(given.values())), free, room)
            below |= given
        level = below
    return found


def mix_documents(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    budget_share: float,
    weights: dict[tuple, float] | None = None,
    max_epochs: int = 1,
    seed: int = 1,
) -> DataFrame:
    """(doc, levels, tokens, epoch) of the chosen documents; ``doc`` holds all their columns, ``epoch`` starts at 1.

    ``budget_share`` is the budget as a share of all tokens. ``levels`` gives the
    tree's levels from the root down, ``tokens`` a document's length.
    The driver sees one row of counts per leaf.
    """
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(f"_level{k}") for k, c in enumerate(levels.values())]
    names = [f"_level{k}" for k in range(len(levels))]
    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("_epoch")
    keyed = (
        docs.select(F.struct("*").alias("_doc"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens"), *leaf)
        .select("*", epochs)
        .withColumn("_key", F.xxhash64(F.lit(seed), "_epoch", "_doc.doc_id", "_tokens"))
        .withColumn("_range", F.shiftright("_key", 54) + RANGES // 2)
    )
    ranges = keyed.groupBy(*names, "_epoch", "_range").agg(F.sum("_tokens").alias("_in_range"))
    sizes = ranges.filter("_epoch = 1").groupBy(*names).agg(F.sum("_in_range").alias("n")).collect()
    held = {tuple(r[n] for n in names): int(r["n"]) for r in sizes}
    budgets = leaf_budgets(held, budget_share * sum(held.values()), weights or {}, max_epochs)
    schema = ", ".join([*(f"{n} string" for n in names), "_budget double"])
    budget = docs.sparkSession.createDataFrame([(*path, float(b)) for path, b in budgets.items()], schema)
    # At most RANGES rows an epoch and leaf; the last one reached is where the budget runs out.
    order = Window.partitionBy(*names).orderBy("_epoch", "_range").rowsBetween(Window.unboundedPreceding, 0)
    before = ranges.withColumn("_before", F.sum("_in_range").over(order) - F.col("_in_range")).join(budget, names)
    cuts = before.filter("_before < _budget").groupBy(*names, "_budget")
    # One row per leaf, stored so that the join knows its size.
    cuts, _ = materialize(cuts.agg(F.max(F.struct("_epoch", "_range", "_before")).alias("_cut")), "mix-budgets")
    placed = keyed.join(cuts, names).withColumn("_place", F.struct("_epoch", "_range"))
    cut = F.struct("_cut._epoch", "_cut._range")
    rows = Window.partitionBy(*names).orderBy("_key", "_tokens").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.filter(F.col("_place") == cut).withColumn(
        "_at", F.sum("_tokens").over(rows) - F.col("_tokens") + F.col("_cut._before")
    )
    path = F.struct(*[F.col(n).alias(c) for n, c in zip(names, levels, strict=True)])
    chosen = [F.col("_doc").alias("doc"), path.alias("levels"), F.col("_tokens").alias("tokens"), F.col("_epoch").alias("epoch")]
    return placed.filter(F.col("_place") < cut).select(chosen).unionByName(last.filter("_at < _budget").select(chosen))
