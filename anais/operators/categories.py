"""Category audits: counts, shares and spelling repair of coded text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anais.functions.text import fold_key


def metadata_report(records: DataFrame) -> DataFrame:
    """Id, title, e-mail, institution and city of every record."""
    return records.select("codigo", "titulo", "e_mail", "instituicao", "cidade")


def category_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value as stored (null its own value) and each value's share.

    The total is a scalar subquery over the grouped result, evaluated once
    and inlined as a value; no rows are gathered in one task.
    """
    g = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = g.select(F.sum("n")).scalar()
    return g.select("value", "n", (F.col("n").cast("double") / total.cast("double")).alias("share"))


def canonical_value(df: DataFrame, col: str, canonical: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the canonical value with the same folded form as ``col``, else null.

    ``canonical`` has one column ``key``, a configuration list. Keys that fold alike count as the first.
    """
    keys = canonical.groupBy(fold_key(F.col("key")).alias("_f")).agg(F.min("key").alias(out))
    return df.withColumn("_f", fold_key(F.col(col))).join(F.broadcast(keys), "_f", "left").drop("_f")


def cross_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per combination of values, nulls as their own values."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def spelling_cleanup(df: DataFrame, col: str, canonical: DataFrame) -> DataFrame:
    """Map each stored spelling to the canonical value with the same folded form.

    ``canonical`` has one column ``key``; folding removes accents and case
    and collapses whitespace. It is a configuration list, a few rows long.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    keys = canonical.select(F.col("key").alias("canonical"), fold_key(F.col("key")).alias("_f"))
    j = counts.withColumn("_f", fold_key(F.col("value"))).join(F.broadcast(keys), "_f", "left")
    return j.select("value", "canonical", (F.col("value") == F.col("canonical")).alias("exact"), "n").select(
        "value", "canonical", F.coalesce(F.col("exact"), F.lit(False)).alias("exact"), "n"
    )
