"""Entry-point jobs that load the export and write several reports at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import categories as C
from anais.operators import emails as E
from anais.operators import names as N
from anais.operators import records as R
from anais.plans.records import out_dir
from anais.session import materialize
from anais.sources.csv import csv_report_sink
from anais.sources.tables import submissions


def _load(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    return R.load_and_quarantine(submissions(spark, data_dir), f"{base}/records", f"{base}/quarantine")


def _name_tables(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Author rollup, block report and review sheet, sharing the keyed names."""
    rollup = N.author_rollup(N.author_mentions(records)).cache()
    keyed = N.phonetic_keys(N.name_parts(rollup.select("autor"))).cache()
    # Dealt out in the order of the written report, so that its sort needs no second shuffle and no second grouping.
    blocks = N.phonetic_blocks(keyed.repartitionByRange("first", "last"))
    # Stored, because a sorted report reads its rows twice and comparing the names is the costliest step.
    sheet, _ = materialize(N.review_sheet(N.similar_pairs(N.block_members(keyed))), "review-sheet")
    return rollup, blocks, sheet


def run_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the export and write the metadata, domain, author, block and pair reports."""
    base = out_dir(spark, out, "run_reports")
    records = _load(spark, data_dir, base)
    rollup, blocks, sheet = _name_tables(records)
    counts = [
        ("metadata", csv_report_sink(C.metadata_report(records), f"{base}/metadata", [F.col("codigo")])),
        ("domains", csv_report_sink(E.email_domains(records), f"{base}/domains", [F.col("domain")], header=False)),
        ("authors", csv_report_sink(rollup, f"{base}/authors", [F.col("autor")])),
        ("blocks", csv_report_sink(blocks, f"{base}/blocks", [F.col("first"), F.col("last")])),
        ("pairs", csv_report_sink(sheet, f"{base}/pairs", N.sheet_order())),
    ]
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def author_review_round(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw rows to the author report, the block report and the review sheet; returns the sheet."""
    base = out_dir(spark, out, "author_review")
    records = _load(spark, data_dir, base)
    rollup, blocks, sheet = _name_tables(records)
    csv_report_sink(rollup, f"{base}/authors", [F.col("autor")])
    csv_report_sink(blocks, f"{base}/blocks", [F.col("first"), F.col("last")])
    csv_report_sink(sheet, f"{base}/review_sheet", N.sheet_order())
    return sheet
