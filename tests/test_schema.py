"""Header names to identifiers, and the typed load by position."""

from __future__ import annotations

import pytest

from anais.operators.schema import identifier, normalize_columns, typed_load


@pytest.mark.parametrize(
    "header,name",
    [
        ("Modalidade aprovada", "modalidade_aprovada"),
        ("E-mail", "e_mail"),
        ("Código", "codigo"),
        ("País", "pais"),
        (" Temário ", "_temario_"),
        ("a--b  c", "a_b_c"),
        ("already_fine", "already_fine"),
    ],
)
def test_identifier(header, name):
    assert identifier(header) == name


def test_normalize_keeps_rows_and_order(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "x"), (None, "ç")], "`Código` string, `Título Final` string")
    out = normalize_columns(df)
    assert out.columns == ["codigo", "titulo_final"]
    assert sorted(out.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_normalize_fails_on_clashing_headers(spark):
    df = spark.createDataFrame([("a", "b")], "`E-mail` string, `E mail` string")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_typed_load_trims_and_casts(spark):
    df = spark.createDataFrame([(" 12 ", " ana "), ("7", None)], "a string, b string")
    out = typed_load(df, ["codigo", "nome"], {"codigo": "bigint"})
    assert [tuple(r) for r in out.orderBy("codigo").collect()] == [(7, None), (12, "ana")]
