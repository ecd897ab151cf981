"""Programme outline queries and the numbering job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anais.operators import programme as G
from anais.operators.categories import canonical_value
from anais.operators.names import author_mentions
from anais.plans.common import config_map, load_current
from anais.plans.records import out_dir
from anais.session import materialize
from anais.sources.csv import csv_report_sink
from anais.sources.documents import table_refresh
from anais.sources.tables import read_table


def typed_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.typed_outline(read_table(spark, data_dir, "outline"))


def outline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.outline_fill(typed_outline(spark, data_dir)).select("line_no", "sigla", "tema", "codigo")


def theme_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.theme_sequence(typed_outline(spark, data_dir), config_map(spark, data_dir, "sigla_seq"))


def item_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_outline(spark, data_dir)
    themes = G.theme_sequence(typed, config_map(spark, data_dir, "sigla_seq"))
    return G.item_sequence(G.outline_fill(typed), themes)


def outline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.outline_reconciliation(typed_outline(spark, data_dir), load_current(spark, data_dir))


def outline_modality_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.modality_mismatch(
        G.outline_fill(typed_outline(spark, data_dir)), load_current(spark, data_dir),
        config_map(spark, data_dir, "modalidade"),
    )


def programme_numbering(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type the outline (failing on a bad id), store the theme and item tables and the problem report."""
    base = out_dir(spark, out, "programme")
    typed = table_refresh(typed_outline(spark, data_dir), f"{base}/typed_outline")
    themes = table_refresh(G.theme_sequence(typed, config_map(spark, data_dir, "sigla_seq")), f"{base}/theme_sequence")
    items = table_refresh(G.item_sequence(G.outline_fill(typed), themes), f"{base}/item_sequence")
    problems = G.outline_reconciliation(typed, load_current(spark, data_dir))
    csv_report_sink(problems, f"{base}/outline_problems", ["issue", "codigo"])
    return items


def theme_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, authors and presentation types per programme group and theme, to balance the sessions."""
    records, _ = materialize(load_current(spark, data_dir, "modalidade_aprovada", "autores"), "balance-records")
    kinds = canonical_value(records, "modalidade_aprovada", config_map(spark, data_dir, "modalidade").select("key"), "modalidade")
    return G.theme_balance(outline_fill(spark, data_dir), kinds.select("codigo", "modalidade"), author_mentions(records))


def programme_notices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each contact address with the places of its records in the programme.

    Stores the notices, and beside them the programme's records that have no usable address. A rerun
    replaces both.
    """
    base = out_dir(spark, out, "programme")
    records, _ = materialize(load_current(spark, data_dir, "titulo", "e_mail"), "notice-records")
    items, _ = materialize(item_sequence(spark, data_dir), "notice-items")
    notices, silent = G.programme_notices(records, items, read_table(spark, data_dir, "mx_snapshot"))
    table_refresh(silent, f"{base}/without_address")
    return table_refresh(notices, f"{base}/notices")
