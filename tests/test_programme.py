"""Outline typing, heading fill and numbering, on shuffled input."""

from __future__ import annotations

import random

import pytest

from anais.operators import programme as G

# Outline rows made up for the tests: (line_no, sigla, tema, codigo).
OUTLINE = [
    (1, "X", "Alpha", None),
    (2, "X", None, "30"),
    (3, "X", None, "10\t"),
    (4, "X", "Other topics", None),
    (5, "X", None, "20"),
    (6, "Y", "LOUD TITLE", None),
    (7, "Y", None, "40"),
]
SCHEMA = "line_no bigint, sigla string, tema string, codigo string"


@pytest.fixture()
def outline(spark):
    rows = OUTLINE[:]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def groups(spark):
    return spark.createDataFrame([("X", "1.1"), ("Y", "2.1")], "key string, value string")


@pytest.mark.parametrize("bucket", [1, 2, 1 << 16])
def test_sequences(outline, groups, bucket):
    typed = G.typed_outline(outline)
    themes = {r.line_no: r for r in G.theme_sequence(typed, groups).collect()}
    assert (themes[1].tema_seq, themes[1].tema_id) == (1, 1)
    assert (themes[4].tema, themes[4].tema_seq, themes[4].tema_id) == ("Other topics", 2, 2)
    assert (themes[6].tema, themes[6].tema_seq, themes[6].tema_id) == ("Loud Title", 1, 3)
    items = {r.line_no: (r.seq, r.rnum, r.codigo) for r in G.item_sequence(G.outline_fill(typed, bucket), G.theme_sequence(typed, groups), bucket).collect()}
    assert items == {2: ("1.1.1", 1, 30), 3: ("1.1.1", 2, 10), 5: ("1.1.2", 3, 20), 7: ("2.1.1", 1, 40)}


def test_fill_drops_items_before_heading(spark):
    df = spark.createDataFrame([(1, "Z", None, "5"), (2, "Z", "T", None), (3, "Z", None, "6")], SCHEMA)
    got = [(r.line_no, r.tema) for r in G.outline_fill(G.typed_outline(df), 1).collect()]
    assert got == [(3, "T")]


def test_bad_id_fails_naming_line(spark):
    df = spark.createDataFrame([(1, "X", None, "12a"), (2, "X", None, " 7 ")], SCHEMA)
    with pytest.raises(Exception, match="line 1"):
        G.typed_outline(df).collect()


def test_blank_and_signed_ids(spark):
    df = spark.createDataFrame([(1, "X", None, " \t "), (2, "X", None, "+7"), (3, "X", None, "")], SCHEMA)
    got = {r.line_no: r.codigo for r in G.typed_outline(df).collect()}
    assert got == {1: None, 2: 7, 3: None}


def test_bucketed_scan_matches_whole_group(spark):
    from anais.operators.sequence import running_number

    rnd = random.Random(11)
    rows = [(i * rnd.randint(1, 5), rnd.choice("AB")) for i in range(1, 300)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "o bigint, g string")
    got = {r.o: r.rn for r in running_number(df, "g", "o", "rn", bucket=16).collect()}
    for g in "AB":
        ordered = sorted(o for o, gg in rows if gg == g)
        for i, o in enumerate(ordered, 1):
            assert got[o] == i


def test_recase_only_all_capitals(spark):
    from anais.functions.text import initcap_upper_only
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("SAÚDE MATERNO-INFANTIL",), ("Saúde digital",), ("DNA e RNA",)], "t string")
    got = [r[0] for r in df.select(initcap_upper_only(F.col("t"))).collect()]
    assert got == ["Saúde Materno-Infantil", "Saúde digital", "DNA e RNA"]
