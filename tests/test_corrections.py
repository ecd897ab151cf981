"""Review answers, the one-step correction map, closure, clusters, rewrites."""

from __future__ import annotations

import pytest

from anais.operators import corrections as K
from anais.operators import names as N
from anais.sources.csv import review_sheet_load

# Answers made up for the tests: (usar, nome1, nome2, correto).
ANSWERS = [
    ("2", "a", "b", "nao"),
    ("1", "c", "b", "sim"),
    ("2", "c", "z", "sim"),
    ("2", "d", "e", "NAO"),
    ("2", "e", "f", None),
    ("0", "g", "h", None),
    ("?", "g", "h", None),
    ("1?", "g", "h", None),
    (None, "g", "h", None),
    (" 2", "g", "h", None),
]

SCHEMA = "perc_semelhanca int, usar string, dif_12 string, nome1 string, nome2 string, correto string, extra string"


def _sheet(spark, answers):
    return spark.createDataFrame([(90, u, None, a, b, c, "x") for u, a, b, c in answers], SCHEMA)


def test_review_sheet_load_drops_extra_and_trims_names(spark):
    df = spark.createDataFrame([(1, " 2 ", "M", "  ana ", "bia  ", "Não", "note")], SCHEMA)
    r = review_sheet_load(df).first()
    assert r.asDict() == {"perc_semelhanca": 1, "usar": " 2 ", "dif_12": "M", "nome1": "ana", "nome2": "bia", "correto": "Não"}


def test_edges_and_map(spark):
    edges = K.review_edges(review_sheet_load(_sheet(spark, ANSWERS)))
    assert sorted((r.from_name, r.to_name) for r in edges.collect()) == [
        ("a", "b"), ("b", "c"), ("c", "z"), ("d", "e"), ("e", "f")
    ]
    cmap = sorted(map(tuple, K.correction_map(edges).collect()))
    assert cmap == [("a", "c"), ("b", "c"), ("c", "z"), ("d", "e"), ("e", "f")]


def test_map_fails_on_two_onward_targets(spark):
    edges = K.review_edges(review_sheet_load(_sheet(spark, ANSWERS + [("2", "b", "y", "sim")])))
    with pytest.raises(Exception, match="two different targets"):
        K.correction_map(edges).collect()


def test_identical_onward_edges_count_once(spark):
    edges = K.review_edges(review_sheet_load(_sheet(spark, ANSWERS + [("1", "c", "b", "sim")])))
    assert ("a", "c") in set(map(tuple, K.correction_map(edges).collect()))


def test_answer_validity(spark):
    v = {(r.usar, r.correto): (r.n, r.counted, r.provisional) for r in K.answer_validity(_sheet(spark, ANSWERS)).collect()}
    assert v[("2", "nao")] == (1, True, True)
    assert v[("2", "NAO")] == (1, True, True)
    assert v[("0", None)] == (1, False, False)
    assert v[(None, None)] == (1, False, False)


def test_apply_corrections_keeps_order_and_skips_ambiguous(spark):
    records = spark.createDataFrame(
        [(1, "Ana Souza; Bia Lima; Ana Souza"), (2, "Caio Reis"), (3, ""), (4, None)], "codigo bigint, autores string"
    )
    cmap = spark.createDataFrame(
        [("ana souza", "Ana Sousa"), ("caio reis", "Caio Rei"), ("caio reis", "Caio Reiss")], "from_name string, to_name string"
    )
    out = {r.codigo: (r.autores, r.n_changed) for r in K.apply_corrections(N.author_mentions(records), cmap).collect()}
    assert out == {1: ("Ana Sousa; Bia Lima; Ana Sousa", 2), 2: ("Caio Reis", 0), 3: ("", 0)}
    amb = K.ambiguous_names(cmap).collect()
    assert [(r.key, r.targets) for r in amb] == [("caio reis", ["Caio Rei", "Caio Reiss"])]


def test_closure_chains_cycles_and_conflicts(spark):
    cmap = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("p", "q"), ("q", "r"), ("q", "s"), ("s", "s")],
        "from_name string, to_name string",
    )
    got = {r.from_name: (r.final_name, r.hops) for r in K.correction_closure(cmap).collect()}
    assert got["a"] == ("d", 3) and got["b"] == ("d", 2) and got["c"] == ("d", 1)
    assert got["x"] == (None, None) and got["y"] == (None, None)
    assert got["p"] == (None, None) and got["q"] == (None, None)
    assert "s" not in got


def test_name_clusters(spark):
    edges = spark.createDataFrame(
        [("Ána ", "ana b", None), ("ana b", "ana c", "nao"), ("x", "y", "sim"), ("z", "z", None)],
        "from_name string, to_name string, correto string",
    )
    got = {r.name: (r.cluster, r.size) for r in K.name_clusters(edges).collect()}
    assert got["ana"] == ("ana", 3) and got["ana c"] == ("ana", 3)
    assert got["y"] == ("x", 2)
    assert got["z"] == ("z", 1)
