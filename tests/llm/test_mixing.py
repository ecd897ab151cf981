"""Budgets down the tree, and the documents each leaf gives."""

import pytest
from pyspark.sql import functions as F

from anais.llm.mixing import leaf_budgets, mix_documents, share_out
from anais.llm.queries import mixed_documents


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("web", "en"): 100, ("web", "fr"): 1000, ("books", "en"): 1000}
    weights = {("web",): 0.5, ("books",): 0.5, ("web", "en"): 0.8, ("web", "fr"): 0.2}
    got = leaf_budgets(tokens, 800, weights, 1)
    assert got == pytest.approx({("web", "en"): 100, ("web", "fr"): 300, ("books", "en"): 400})
    # When the whole branch is short, the other branch takes the rest.
    got = leaf_budgets({("web", "en"): 100, ("web", "fr"): 50, ("books", "en"): 1000}, 800, weights, 1)
    assert got == pytest.approx({("web", "en"): 100, ("web", "fr"): 50, ("books", "en"): 650})
    assert leaf_budgets({}, 0, {}, 1) == {}
    assert share_out(10, {"a": 0, "b": 1}, {"a": 5, "b": 3}) == {"a": 0, "b": 3}


def test_siblings_without_a_weight_share_what_is_left():
    tokens = {("en",): 9000, ("fr",): 600, ("de",): 400}
    got = leaf_budgets(tokens, 1000, {("en",): 0.5}, 1)
    assert got == pytest.approx({("en",): 500, ("fr",): 300, ("de",): 200})
    # Nothing is left over, so the third language only fills a shortage.
    weights = {("en",): 0.5, ("fr",): 0.5}
    assert leaf_budgets(tokens, 1000, weights, 1) == {("en",): 500, ("fr",): 500, ("de",): 0}
    assert leaf_budgets(tokens, 9900, weights, 1) == {("en",): 9000, ("fr",): 600, ("de",): 300}


def test_leaves_meet_their_budgets(spark):
    rows = [(k, "hot" if k % 3 else None, 1 + k % 7, "clash") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, epoch string")
    levels = {"source": F.col("source")}

    def mixed():
        found = mix_documents(docs, levels, F.col("size"), 0.8, weights, max_epochs=2)
        assert found.filter("doc.epoch != 'clash'").count() == 0
        return found.select("doc.doc_id", "doc.source", "doc.size", "epoch").collect()

    weights = {("hot",): 0.25, ("",): 0.75}
    got = mixed()
    total, rare = sum(r[2] for r in rows), sum(r[2] for r in rows if r[1] is None)
    taken = {s: sum(r["size"] for r in got if r["source"] == s) for s in ("hot", None)}
    assert 0 <= taken[None] - min(0.6 * total, 2 * rare) < 7
    assert 0 <= taken["hot"] - (0.8 * total - taken[None]) < 14 or 0 <= taken["hot"] - 0.2 * total < 7
    # The first epoch is used up before the second begins, and no epoch repeats a document.
    second = {r["doc_id"] for r in got if r["epoch"] == 2 and r["source"] is None}
    first = [r["doc_id"] for r in got if r["epoch"] == 1 and r["source"] is None]
    assert second and len(first) == len(set(first)) == 1000
    assert sorted(map(str, got)) == sorted(map(str, mixed()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size int")
    assert mix_documents(docs, {"source": F.col("source")}, F.col("size"), 0.8).count() == 0


def test_clashing_names_and_rows_without_ids(spark):
    # Made-up documents with columns named like the mix's own helpers.
    rows = [(k if k % 2 else None, "a b c", "en", "web", "mine", 7, -1) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, n_words int, epoch int")
    found = mixed_documents(docs, 1.0, max_epochs=1).select("doc.*")
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
