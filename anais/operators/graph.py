"""Iterative graph jobs: connected components and pointer following.

Both run as a loop of joins over tables that shrink or stay bounded. Each round
is written once as a table in the folder named by ``spark.checkpoint.dir`` and
read back, so a lost executor recomputes one round at most and the plan does
not grow with the number of rounds. A round's table is removed once the next
round is written. Convergence is checked with a count, a single number per
round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anais.session import materialize, remove_own_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node reachable from each node.

    ``edges`` has columns (src, dst) of one orderable type; links are undirected,
    and a self link or an edge with one null end only registers a node. Each round
    links every node's larger neighbours to its smallest one (large star), then its
    smaller neighbours and the node itself (small star). This keeps the components
    and turns each into a star around its smallest node, in a number of rounds that
    grows with the logarithm of the number of nodes, whatever the shape. The loop
    ends when a round changes no link.
    """
    spark = edges.sparkSession
    given, given_path = materialize(edges.select("src", "dst"), "cc-edges")
    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).filter("node is not null").distinct()
    # A link always leads from the larger node to the smaller.
    links = given.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links, path = materialize(links.distinct(), "cc-links")
    state = _link_state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = both.join(least, "src").filter(F.col("dst") > F.col("src"))
        large = large.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), "low")
        new = small.unionByName(low).select("src", F.col("low").alias("dst")).distinct()
        links, new_path = materialize(new, "cc-links")
        remove_own_path(spark, path)
        path, before, state = new_path, state, _link_state(links)
        if state == before:
            break
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels, _ = materialize(
        nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "cc-labels"
    )
    for own in (path, given_path):
        remove_own_path(spark, own)
    return labels


def _link_state(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add the number of nodes in each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow single-target pointers to the end of each chain.

    ``pointers`` has (src, dst, ambiguous): every src appears once; an
    ambiguous src has no usable target. For each src the result is (src,
    final, hops): final is the first node reached that is no src, hops the
    steps taken. A chain that meets an ambiguous node, or enters a cycle,
    gives null for both. Pointer doubling needs about log2(chain length)
    rounds.
    """
    spark = pointers.sparkSession
    p, p_path = materialize(pointers.select("src", "dst", "ambiguous"), "chain-pointers")
    n_src = p.count()
    # state: where a src has got to (at), steps so far, and whether it ended.
    state = p.select(
        "src",
        F.col("dst").alias("at"),
        F.lit(1).alias("hops"),
        F.col("ambiguous").alias("bad"),
    )
    srcs = p.select(F.col("src").alias("at"), F.col("ambiguous").alias("at_bad"))
    # A src whose current node is no src has ended.
    state, state_path = materialize(
        state.join(srcs, "at", "left").select(
            "src", "at", "hops",
            (F.col("bad") | F.coalesce(F.col("at_bad"), F.lit(False))).alias("bad"),
            F.col("at_bad").isNull().alias("done"),
        ),
        "chain-state",
    )
    remove_own_path(spark, p_path)
    rounds = max(1, math.ceil(math.log2(max(n_src, 1))) + 2)
    for _ in range(rounds):
        open_rows = state.filter(~F.col("done") & ~F.col("bad")).count()
        if open_rows == 0:
            break
        nxt = state.select(
            F.col("src").alias("at"), F.col("at").alias("at2"), F.col("hops").alias("h2"),
            F.col("bad").alias("bad2"), F.col("done").alias("done2"),
        )
        moving = ~F.col("done") & ~F.col("bad")
        new_state, new_path = materialize(
            state.join(nxt, "at", "left").select(
                "src",
                F.when(moving, F.col("at2")).otherwise(F.col("at")).alias("at"),
                F.when(moving, F.col("hops") + F.col("h2")).otherwise(F.col("hops")).alias("hops"),
                F.when(moving, F.col("bad2")).otherwise(F.col("bad")).alias("bad"),
                F.when(moving, F.col("done2")).otherwise(F.col("done")).alias("done"),
            ),
            "chain-state",
        )
        remove_own_path(spark, state_path)
        state, state_path = new_state, new_path
    # Whatever has neither ended nor failed after enough doublings is on a cycle.
    ok = F.col("done") & ~F.col("bad")
    return state.select(
        "src",
        F.when(ok, F.col("at")).alias("final"),
        F.when(ok, F.col("hops")).cast("int").alias("hops"),
    )
