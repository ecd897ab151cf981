"""Ordered scans in small buckets against a plain loop."""

from pyspark.sql import functions as F

from anais.operators.sequence import fill_forward, sorted_number


def test_values_are_carried_over_empty_buckets(spark):
    rows = [(g, k, f"{g}{k}" if k in sources else None) for g, sources in (("a", {3, 4, 11}), ("b", {0}), ("c", set())) for k in range(15)]
    lines = spark.createDataFrame(rows, "grp string, line int, title string")
    filled = fill_forward(lines, "grp", "line", F.col("title").isNotNull(), ["title"], bucket=2)
    want, last = {}, {}
    for g, k, title in rows:
        last[g] = title or last.get(g)
        want[g, k] = last[g]
    assert {(r.grp, r.line): r.filled_title for r in filled.collect()} == want


def test_groups_that_span_several_tasks_are_counted_on_their_own(spark):
    rows = [("hot" if k % 5 else f"g{k % 3}", (k * 37) % 200) for k in range(200)]
    numbered = sorted_number(spark.createDataFrame(rows, "grp string, k int").repartition(7), ["grp", "k"], "pos", within=["grp"], size="n")
    groups = {}
    for g, k in sorted(rows):
        groups.setdefault(g, []).append(k)
    want = {(g, k, i, len(ks)) for g, ks in groups.items() for i, k in enumerate(ks, 1)}
    assert {(r.grp, r.k, r.pos, r.n) for r in numbered.collect()} == want
