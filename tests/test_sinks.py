"""CSV dialect round trips, document files and table refresh."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from anais.plans.common import load_current
from anais.plans.names import author_rollup, phonetic_blocks, review_sheet
from anais.plans.records import merge_submission_exports
from anais.sources.csv import csv_report_sink, csv_scan
from anais.sources.documents import document_files_scan, stored_table, table_refresh, write_document_parts, write_documents
from anais.sources.tables import SUBMISSION_TEXT_COLUMNS

# Field values made up for the tests, chosen to need quoting.
ODD_VALUES = [None, "", " lead", "trail ", 'q"uote', "a,b", "line\nbreak", "plain", "tab\there", "ção", "\r\n", '""']


def test_csv_round_trip_keeps_nulls_quotes_spaces(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_VALUES)], "codigo bigint, s string").repartition(3)
    path = f"{scratch}/csv"
    n = csv_report_sink(df, path, [F.col("codigo")])
    assert n == len(ODD_VALUES)
    back = csv_scan(spark, path).select(F.col("codigo").cast("bigint"), "s").collect()
    assert sorted(map(tuple, back), key=lambda t: t[0]) == [(i, v) for i, v in enumerate(ODD_VALUES)]


def test_csv_quoting_rules(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " x"), (4, "a,b"), (5, "ok")], "id bigint, s string")
    path = f"{scratch}/q"
    csv_report_sink(df, path, [F.col("id")], single_file=True)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*")))
    assert text == 'id,s\n1,\n2,""\n3," x"\n4,"a,b"\n5,ok\n'


def test_csv_without_header_is_sorted(spark, scratch):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "domain string")
    path = f"{scratch}/d"
    csv_report_sink(df, path, [F.col("domain")], header=False)
    lines = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*"))).splitlines()
    assert lines == ["a", "b", "c"]


def test_documents_written_byte_exact_and_read_back(spark, scratch):
    frags = spark.createDataFrame(
        [("PG-01", 2, "second"), ("PG-01", 1, "\nfirst ção"), ("CO-01", 1, "only")], "doc string, ord bigint, content string"
    )
    path = f"{scratch}/md"
    manifest = {r.doc: (r.n_fragments, r.n_bytes) for r in write_documents(frags, path, ".md").collect()}
    (written,) = glob.glob(f"{path}/*/PG-01.md")
    assert open(written, encoding="utf-8").read() == "\nfirst ção\nsecond"
    assert manifest["PG-01"] == (2, len("\nfirst ção\nsecond".encode()))
    scanned = {r.doc: (r.content, r.n_bytes) for r in document_files_scan(spark, path).collect()}
    assert scanned["PG-01"] == ("\nfirst ção\nsecond", manifest["PG-01"][1])
    assert scanned["CO-01"] == ("only", 4)
    again = {r.doc: (r.n_fragments, r.n_bytes) for r in write_documents(frags, path, ".md").collect()}
    assert again == manifest


def test_document_parts_keep_order(spark, scratch):
    frags = spark.range(1, 2001).select(F.lit("body").alias("doc"), F.col("id").alias("ord"), F.col("id").cast("string").alias("content"))
    path = f"{scratch}/parts"
    m = write_document_parts(frags.repartition(5), path).collect()
    assert [(r.doc, r.n_fragments) for r in m] == [("body", 2000)]
    files = sorted(glob.glob(f"{path}/doc=body/part-*"))
    lines = "".join(open(f).read() for f in files).splitlines()
    assert lines == [str(i) for i in range(1, 2001)]
    assert m[0].n_bytes == sum(os.path.getsize(f) for f in files)


def test_table_refresh_leaves_one_copy(spark, scratch):
    df = spark.range(10)
    path = f"{scratch}/t"
    first = table_refresh(df.limit(3), path)
    back = table_refresh(df, path)
    assert sorted(r.id for r in back.collect()) == list(range(10))
    assert sorted(r.id for r in stored_table(spark, path).collect()) == list(range(10))
    # What an earlier run returned stays readable.
    assert first.count() == 3


def test_merge_exports_resumes_after_a_stop(spark, sf0001, scratch):
    from anais.operators.records import current_records
    from anais.plans.records import merge_submission_exports
    from anais.session import read_small_files

    from helpers import rows

    out = f"{scratch}/merged"
    merge_submission_exports(spark, sf0001, out=out, stop_after=2)
    assert len(read_small_files(spark, f"{out}/_log", ".json")) == 2
    # The restart applies only the remaining exports.
    result = merge_submission_exports(spark, sf0001, out=out)
    entries = read_small_files(spark, f"{out}/_log", ".json")
    raw = spark.read.parquet(f"{sf0001}/submissions.parquet")
    assert len(entries) == raw.select("exported_at").distinct().count()
    want = rows(current_records(raw).collect())
    assert rows(result.collect()) == want
    # A run with nothing left to apply returns the same table.
    assert rows(merge_submission_exports(spark, sf0001, out=out).collect()) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_and_quarantine_equal_the_separate_operators(spark, scratch, folder):
    from anais.operators.records import current_records, load_and_quarantine, quarantine
    from conftest import data_root

    from helpers import rows

    raw = spark.read.parquet(f"{data_root()}/{folder}/submissions.parquet")
    records = load_and_quarantine(raw, f"{scratch}/records", f"{scratch}/quarantine")
    assert rows(records.collect()) == rows(current_records(raw).collect())
    stored_q = spark.read.parquet(f"{scratch}/quarantine")
    assert rows(stored_q.collect()) == rows(quarantine(raw).select(*stored_q.columns).collect())


def test_an_empty_report_has_its_header(spark, scratch):
    path = f"{scratch}/empty"
    assert csv_report_sink(spark.createDataFrame([], "id int, name string"), path, [F.col("id")]) == 0
    assert [r[0] for r in spark.read.text(path).collect()] == ["id,name"]


def test_name_reports_are_written_and_returned(spark, scratch):
    row = {c: "x" for c in SUBMISSION_TEXT_COLUMNS} | {"autores": "Ana Lima; Ana Lyma"}
    rows = [(1, *row.values(), "2024-01-01")]
    raw = spark.createDataFrame(rows, ["codigo", *row, "day"])
    raw.select(*["codigo", *row], F.to_timestamp("day").alias("exported_at")).write.parquet(f"{scratch}/submissions.parquet")
    for name, report in (("authors", author_rollup), ("blocks", phonetic_blocks), ("sheet", review_sheet)):
        returned = report(spark, scratch, out=f"{scratch}/{name}")
        stored = csv_scan(spark, f"{scratch}/{name}")
        assert stored.columns == returned.columns
        assert stored.count() == returned.count()
    assert {r[0] for r in csv_scan(spark, f"{scratch}/authors").select("autor").collect()} == {"ana lima", "ana lyma"}


def test_the_load_shuffles_only_the_columns_asked_for(spark, sf0001):
    plan = load_current(spark, sf0001, "autores")._jdf.queryExecution().executedPlan().toString()
    exchanged = plan[: plan.index("Exchange")]
    assert "autores" in exchanged
    assert "resumo" not in exchanged


def test_merged_exports_keep_the_rows_they_reject(spark, scratch):
    row = {c: "x" for c in SUBMISSION_TEXT_COLUMNS}
    rows = [(1, *row.values(), "2024-01-01"), (2, *(row | {"titulo": ""}).values(), "2024-01-01"), (1, *row.values(), "2024-02-01")]
    raw = spark.createDataFrame(rows, ["codigo", *row, "day"])
    raw.select("codigo", *row, F.to_timestamp("day").alias("exported_at")).write.parquet(f"{scratch}/submissions.parquet")
    merged = merge_submission_exports(spark, scratch, out=f"{scratch}/merged")
    assert [r.codigo for r in merged.collect()] == [1]
    rejected = [spark.read.parquet(f"{scratch}/merged/quarantine/v{i:05d}").select("rule", "codigo").collect() for i in (0, 1)]
    assert [[tuple(r) for r in batch] for batch in rejected] == [[("missing_title", 2)], []]


def test_only_conflicting_rows_are_compared(spark, sf0001):
    from anais.operators.records import quarantine

    found = quarantine(spark.read.parquet(f"{sf0001}/submissions.parquet"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The plan is read from the top: rows are joined with the conflicts before equal ones are removed.
    assert plan.index("Aggregate") < plan.index("Join")
