"""Inputs shared by the query functions: current records and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from anais.operators.records import current_records
from anais.sources.tables import SUBMISSION_TEXT_COLUMNS, read_table, submissions


def load_current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current records derived from the raw export rows.

    Name the text columns that the caller needs, so that the load shuffles no others.
    """
    return current_records(submissions(spark, data_dir), list(columns) or SUBMISSION_TEXT_COLUMNS)


def config_map(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    """One section of the publishing configuration as (key, value) rows.

    The configuration is a single JSON row, so the result is as small as the
    configuration itself and joins to record-sized data as a broadcast.
    """
    conf = read_table(spark, data_dir, "pub_config")
    m = F.from_json(F.get_json_object("conf", f"$.{section}"), MapType(StringType(), StringType()))
    return conf.select(F.explode(m).alias("key", "value"))


def config_value(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """A scalar setting of the configuration as a one-column, one-row DataFrame."""
    conf = read_table(spark, data_dir, "pub_config")
    return conf.select(F.get_json_object("conf", f"$.{key}").alias(key))
