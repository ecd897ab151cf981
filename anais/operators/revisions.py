"""What changed in a text from one export to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anais.functions.edits import DELETED, INSERTED, shortest_edit_column
from anais.functions.text import trim_spaces


def marked_characters(ops: Column, mark: str) -> Column:
    """Number of characters in the runs with a mark."""
    own = F.filter(ops, lambda op: op.startswith(mark))
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda n, op: n + F.length(op) - len(mark))


def text_revisions(versions: DataFrame, text: str) -> DataFrame:
    """(codigo, exported_at, previous_exported_at, ops, n_deleted, n_inserted) of each changed text.

    ``versions`` holds (codigo, exported_at, text). Exports in which a record has several
    different texts are compared with none. Nulls count as empty, outer spaces don't count.
    """
    value = F.coalesce(trim_spaces(F.col(text)), F.lit(""))
    # Smallest and largest text instead of a set, so that rows are combined before the shuffle.
    exports = versions.groupBy("codigo", "exported_at").agg(F.min(value).alias("low"), F.max(value).alias("high"))
    exports = exports.select("codigo", "exported_at", F.when(F.col("low") == F.col("high"), F.col("low")).alias("now"))
    order = Window.partitionBy("codigo").orderBy("exported_at")
    before = F.lag(F.struct("exported_at", "now")).over(order)
    changed = exports.withColumn("before", before).filter(F.col("before.now") != F.col("now"))
    marked = changed.select(
        "codigo", "exported_at", F.col("before.exported_at").alias("previous_exported_at"),
        shortest_edit_column(F.col("before.now"), F.col("now")).alias("ops"),
    )
    deleted, inserted = (marked_characters(F.col("ops"), mark) for mark in (DELETED, INSERTED))
    return marked.withColumns({"n_deleted": deleted, "n_inserted": inserted})


def later_texts(records: DataFrame, revisions: DataFrame, text: str) -> DataFrame:
    """(codigo, revised_at, low, high): smallest and largest text in each export later than the record's own.

    ``low`` and ``high`` differ if the export contradicts itself. Nulls and blank texts are left out, and outer
    spaces don't count.
    """
    handed_in = revisions.select("codigo", F.col("exported_at").alias("revised_at"), trim_spaces(F.col(text)).alias("new"))
    exports = handed_in.filter("new != ''").groupBy("codigo", "revised_at").agg(F.min("new").alias("low"), F.max("new").alias("high"))
    return exports.join(records.select("codigo", "exported_at"), "codigo").filter("revised_at > exported_at").drop("exported_at")


def with_latest_text(records: DataFrame, later: DataFrame, text: str) -> DataFrame:
    """The records with the text of their latest export in ``later`` that has just one, and its time ``revised_at``."""
    newest = later.filter("low = high").groupBy("codigo").agg(F.max(F.struct("revised_at", "low")).alias("new"))
    revised = records.join(newest, "codigo", "left").withColumn(text, F.coalesce("new.low", text))
    return revised.select(*records.columns, "new.revised_at")


def contradictory_texts(revisions: DataFrame, later: DataFrame, text: str) -> DataFrame:
    """(codigo, exported_at, text): the distinct texts of exports in ``later`` that contradict themselves."""
    clashes = later.filter("low != high").select("codigo", F.col("revised_at").alias("exported_at"))
    texts = revisions.select("codigo", "exported_at", trim_spaces(F.col(text)).alias(text)).filter(F.col(text) != "").distinct()
    return texts.join(clashes, ["codigo", "exported_at"], "left_semi")
