"""Review round-trip queries: answers, edges, correction map, corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anais.operators import corrections as K
from anais.operators import names as N
from anais.plans.common import load_current
from anais.plans.records import out_dir, written_report
from anais.sources.csv import review_sheet_load as _load
from anais.sources.documents import table_refresh
from anais.sources.tables import read_table


def review_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(read_table(spark, data_dir, "review_answers"))


def review_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.review_edges(review_sheet_load(spark, data_dir))


def correction_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.correction_map(review_edges(spark, data_dir))


def answer_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.answer_validity(read_table(spark, data_dir, "review_answers"))


def apply_corrections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Corrected author lists; the ambiguous names are written alongside."""
    cmap = correction_map(spark, data_dir).cache()
    K.ambiguous_names(cmap).write.mode("overwrite").parquet(out_dir(spark, out, "corrections", "ambiguous"))
    mentions = N.author_mentions(load_current(spark, data_dir, "autores"))
    return K.apply_corrections(mentions, cmap)


def corrections_round(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load answers, build and store the map, store the corrected records table."""
    base = out_dir(spark, out, "corrections")
    cmap = table_refresh(correction_map(spark, data_dir), f"{base}/map")
    K.ambiguous_names(cmap).write.mode("overwrite").parquet(f"{base}/ambiguous")
    records = load_current(spark, data_dir)
    corrected = K.apply_corrections(N.author_mentions(records), cmap)
    return table_refresh(K.corrected_records(records, corrected), f"{base}/records")


def correction_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.correction_closure(correction_map(spark, data_dir))


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.name_clusters(review_edges(spark, data_dir))


def name_review_incremental(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sheet pairs no answered sheet has covered; written as the new sheet."""
    from anais.plans.names import similar_pairs

    sheet = N.review_sheet(similar_pairs(spark, data_dir))
    new = N.uncovered_pairs(sheet, read_table(spark, data_dir, "review_answers"))
    return written_report(new, out_dir(spark, out, "reports", "review_sheet_new"), N.sheet_order())
