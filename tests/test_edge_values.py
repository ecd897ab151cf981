"""Values at the edge of what the operators accept, with the rows written out by hand."""

from __future__ import annotations

import pytest

from anais.operators.corrections import correction_closure, name_clusters
from anais.operators.institutions import institution_units
from anais.operators.programme import typed_outline
from anais.streaming.records import export_stream


def test_outline_id_with_a_line_end_is_no_integer(spark):
    rows = spark.createDataFrame([(1, "CO", None, "123\n")], "line_no long, sigla string, tema string, codigo string")
    with pytest.raises(Exception, match="record id is not an integer"):
        typed_outline(rows).collect()


def test_units_are_split_into_levels_before_trimming(spark):
    rows = spark.createDataFrame([(1, "USP / ;UNIFESP / Lab ; -")], "codigo long, instituicao string")
    got = [tuple(r) for r in institution_units(rows).orderBy("affiliation_pos", "level").collect()]
    assert got == [(1, 1, 1, "USP"), (1, 2, 1, "UNIFESP"), (1, 2, 2, "Lab")]


def test_names_with_a_null_partner_are_kept(spark):
    rows = spark.createDataFrame([("ana", None), ("bia", "bea"), (None, "caio")], "from_name string, to_name string")
    assert sorted(map(tuple, correction_closure(rows).collect())) == [("ana", None, None), ("bia", "bea", 1)]
    assert {r["name"] for r in name_clusters(rows).collect()} == {"ana", "bia", "bea", "caio"}


def test_exports_stream_from_a_folder_of_part_files(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/submissions.parquet")
    table.repartition(3).write.parquet(f"{scratch}/submissions.parquet")
    query = export_stream(spark, scratch).writeStream.format("memory").queryName("exports").trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch}/state").start().awaitTermination()
    assert spark.table("exports").count() == table.count()
