"""Readers for the stored input tables.

Each input is one Parquet table per name inside a data folder. Reading through
these helpers keeps column pruning and filter push-down: callers select the
columns they need and Catalyst pushes that down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBMISSION_TEXT_COLUMNS = [
    "titulo", "resumo", "temario", "modalidade_aprovada", "e_mail",
    "instituicao", "cidade", "estado", "pais", "autores",
]
SUBMISSION_COLUMNS = ["codigo", *SUBMISSION_TEXT_COLUMNS, "exported_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def pub_config_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single publishing configuration row as a DataFrame of one row."""
    return read_table(spark, data_dir, "pub_config")
