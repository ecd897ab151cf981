"""Tree search against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from anais.llm import metric_search
from anais.llm.metric_search import build_tree, search_tree, top_inner_products
from anais.llm.queries import nearest_vectors


def test_trees_find_the_best_with_ties(monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE", 128)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-60, 60, (3000, 8))
    vectors[500:1500] = vectors[7]  # one very common vector
    vectors[1500:1600] *= 3
    ids = rng.permutation(9000)[:3000]
    tree = build_tree(ids, vectors)
    assert len(tree["first"]) > 30 and sorted(tree["ids"]) == sorted(ids)
    tree["longest"] = float((vectors**2).sum(axis=1).max())
    for row in range(0, 3000, 97):
        scores = vectors @ vectors[row]
        want = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[row])[:5]
        assert search_tree(tree, int(ids[row]), vectors[row], 5) == [(-s, i) for s, i in want]


def test_search_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 60)
    monkeypatch.setattr(metric_search, "QUERY_BLOCK", 9)
    rng = np.random.default_rng(8)
    rows = [(k, [int(x) for x in rng.integers(-9, 9, 5)]) for k in range(400)]
    rows += [(1000 + k, [3, 3, 3, 3, 3]) for k in range(150)] + [(2000, None), (2001, [1, None]), (2002, [9, 9])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<int>"), F.col("vec_id") % 10 == 0, 4)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    full = {k: np.array([*v, 0, 0, 0][:5]) for k, v in rows if v and None not in v}
    want = {}
    for q in [k for k in full if k % 10 == 0]:
        best = sorted((-int(v @ full[q]), k) for k, v in full.items() if k != q)[:4]
        want |= {(q, n + 1): (k, -s) for n, (s, k) in enumerate(best)}
    assert found == want


def test_few_rows_and_none(spark):
    schema = "vec_id long, vector array<int>"
    two = spark.createDataFrame([(0, [1]), (1, [2])], schema)
    assert [tuple(r) for r in top_inner_products(two, F.col("vec_id") == 0, 5).select("vec_id", "score").collect()] == [(1, 2)]
    assert top_inner_products(spark.createDataFrame([], schema), F.lit(True), 5).count() == 0


def test_large_components_and_repeated_ids(spark, scratch):
    # Made-up vectors with components far beyond the usual, null and not finite.
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=3).tolist()) for k in range(120)]
    rows += [(200, [1e10, 0.5, -1.0]), (201, [2e10, -3e12, 0.0]), (202, [1e300, 0.0, 0.0]), (203, [float("inf"), 0.0, 0.0])]
    rows += [(204, [None, 1.0, 1.0]), (205, [float("nan"), 0.0, 0.0]), (206, None), (5, [9.0, 9.0, 9.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_vectors(spark, scratch).collect()}
    whole = [(k, [min(math.floor(256 * x), metric_search.LARGEST) for x in v]) for k, v in rows if k < 203]
    want = {}
    for q, x in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), k) for k, y in whole if k != q)[:5]
            want |= {(q, n + 1): (k, max(min(-s, 2**63 - 1), -(2**63))) for n, (s, k) in enumerate(best)}
    assert got == want


def test_queries_are_not_copied_for_each_tree(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 20)
    rows = spark.range(100).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("int"), F.lit(1)).alias("vector"))
    found = top_inner_products(rows, F.col("vec_id") % 10 == 0, 2)
    # The only rows that are multiplied are the results.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
    assert found.filter("rank = 1").count() == 10
