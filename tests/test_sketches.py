"""Sketch-based queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from anais.operators.names import author_mentions
from anais.operators.stats import approx_authors_by_theme, length_quantiles
from anais.plans.common import load_current


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_length_quantiles_within_one_percent_of_rank(spark, request, folder):
    records = load_current(spark, request.getfixturevalue(folder))
    lengths: dict = {}
    for r in records.select("modalidade_aprovada", "resumo").collect():
        if r.resumo is not None:
            lengths.setdefault(r.modalidade_aprovada, []).append(len(r.resumo))
    got = {r.modalidade_aprovada: r for r in length_quantiles(records).collect()}
    assert set(got) == set(lengths)
    for key, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n and row.max_len == values[-1]
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a length of group {key!r}"
            assert min(abs(r - want_rank) for r in ranks) <= 0.01 * n


def test_small_groups_and_null_abstracts(spark):
    # Made-up records: one group with a single length, one with only a null abstract.
    rows = [(1, "a", "xx"), (2, "a", None), (3, "b", None), (4, None, "xyz")]
    df = spark.createDataFrame(rows, "codigo bigint, modalidade_aprovada string, resumo string")
    got = {r.modalidade_aprovada: tuple(r)[1:] for r in length_quantiles(df).collect()}
    assert got == {"a": (1, 2, 2, 2, 2), None: (1, 3, 3, 3, 3)}


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_distinct_authors_by_theme_within_bounds(spark, request, folder):
    records = load_current(spark, request.getfixturevalue(folder))
    mentions = author_mentions(records)
    theme = {r.codigo: r.temario for r in records.select("codigo", "temario").collect()}
    exact_names: dict = {}
    exact_mentions: dict = {}
    for r in mentions.select("codigo", "autor").collect():
        if r.autor:
            t = theme[r.codigo]
            exact_names.setdefault(t, set()).add(r.autor)
            exact_mentions[t] = exact_mentions.get(t, 0) + 1
    got = {r.temario: r for r in approx_authors_by_theme(mentions, records).collect()}
    assert set(got) == set(exact_names)
    errors = []
    for t, names in exact_names.items():
        assert got[t].n_mentions == exact_mentions[t]
        errors.append(abs(got[t].n_authors - len(names)) / len(names))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
