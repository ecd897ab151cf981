"""Name-check queries over a data folder: mentions, blocks, pairs, sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import names as N
from anais.plans.common import load_current
from anais.plans.records import out_dir, written_report
from anais.session import materialize


def author_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.author_mentions(load_current(spark, data_dir, "autores"))


def author_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mentions and record ids per author name; also written as CSV sorted by name."""
    rollup = N.author_rollup(author_mentions(spark, data_dir))
    return written_report(rollup, out_dir(spark, out, "reports", "authors"), [F.col("autor")])


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.name_parts(N.author_rollup(author_mentions(spark, data_dir)).select("autor"))


def phonetic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored, because the names are read once for their words and once to take the codes.
    parts, _ = materialize(name_parts(spark, data_dir), "name-parts")
    return N.phonetic_keys(parts)


def phonetic_blocks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Names that sound alike, by key; also written as CSV sorted by key."""
    blocks = N.phonetic_blocks(phonetic_keys(spark, data_dir))
    return written_report(blocks, out_dir(spark, out, "reports", "blocks"), [F.col("first"), F.col("last")])


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.similar_pairs(N.block_members(phonetic_keys(spark, data_dir)))


def pair_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.pair_diffs(similar_pairs(spark, data_dir))


def review_sheet(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ranked sheet of look-alike names; also written as CSV for the reviewer."""
    sheet = N.review_sheet(similar_pairs(spark, data_dir))
    return written_report(sheet, out_dir(spark, out, "reports", "review_sheet"), N.sheet_order())


def explode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    nested = N.nested_pairs(similar_pairs(spark, data_dir))
    return N.explode_nested(nested, "pairs")
