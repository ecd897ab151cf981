"""Current submission records from raw export rows.

The submission system is exported several times; a record may be revised in a
later export, re-exported unchanged, or (rarely) appear twice with different
content in one export. The current table holds, per ``codigo``, the single row
of its latest export; a record whose latest export is ambiguous or lacks a
title is quarantined rather than replaced by an older version.

All per-record decisions come out of one hash aggregation keyed by ``codigo``.
Its partial (map-side) step collapses identical copies before the shuffle, so
a record exported thousands of times costs one row per map task. The whole row
is hashed before the shuffle, which carries only the hashes and the columns asked for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anais.functions.text import trim_spaces
from anais.session import materialize
from anais.sources.documents import table_refresh
from anais.sources.tables import SUBMISSION_COLUMNS, SUBMISSION_TEXT_COLUMNS

TEXT = SUBMISSION_TEXT_COLUMNS


def trim_rows(raw: DataFrame) -> DataFrame:
    """Trim outer U+0020 spaces from every text column; nothing else changes."""
    return raw.select(
        F.col("codigo").cast("bigint").alias("codigo"),
        *[trim_spaces(F.col(c)).alias(c) for c in TEXT],
        F.col("exported_at"),
    )


def _row_hashes(cols: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of the row content, null-aware.

    Nulls are replaced by '' and recorded in a bit mask, so moving a value
    between columns or turning '' into null changes the hash.
    """
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    vals = [F.coalesce(F.col(c), F.lit("")) for c in cols]
    h1 = F.xxhash64(mask, *vals)
    h2 = F.xxhash64(F.lit("anais-row"), *[F.length(v) for v in vals], *reversed(vals), mask)
    return [h1.alias("_h1"), h2.alias("_h2")]


def with_row_hash(df: DataFrame, cols: list[str] = TEXT) -> DataFrame:
    return df.select("*", *_row_hashes(cols))


def _latest_summary(trimmed: DataFrame, keys: list[str], columns: list[str] = TEXT) -> DataFrame:
    """Per key group: the latest export's row and whether it is the only one.

    ``top`` is the greatest (exported_at, h1, h2, row) and ``bot`` the greatest
    (exported_at, ~h1, ~h2); both land in the latest export, and they point at
    the same row exactly when that export holds one distinct row. Of the row,
    ``top`` has only ``columns`` and ``titled``, whether it has a title.
    """
    h = with_row_hash(trimmed).withColumn("titled", _title_ok(F.col("titulo")))
    agg = h.groupBy(*keys).agg(
        F.max(F.struct("exported_at", "_h1", "_h2", "titled", *columns)).alias("top"),
        F.max(
            F.struct(
                F.col("exported_at"),
                F.bitwise_not("_h1").alias("n1"),
                F.bitwise_not("_h2").alias("n2"),
            )
        ).alias("bot"),
    )
    single = (F.col("top._h1") == F.bitwise_not(F.col("bot.n1"))) & (
        F.col("top._h2") == F.bitwise_not(F.col("bot.n2"))
    )
    return agg.select(*keys, "top", single.alias("single"))


def _title_ok(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def current_records(raw: DataFrame, columns: list[str] = TEXT) -> DataFrame:
    """Typed, validated current records: one row per kept ``codigo``, with the text ``columns`` asked for."""
    return _current_from(_latest_summary(trim_rows(raw), ["codigo"], columns), columns)


def _current_from(s: DataFrame, columns: list[str] = TEXT) -> DataFrame:
    kept = s.filter(F.col("single") & F.col("top.titled"))
    return kept.select(
        "codigo", *[F.col(f"top.{c}").alias(c) for c in columns], F.col("top.exported_at").alias("exported_at")
    )


def load_and_quarantine(raw: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Write the quarantine and the current records from one aggregation.

    Both outputs come from the same per-record summary, so it is persisted
    for the two writes (a lost executor recomputes its share from the raw
    rows) and released afterwards. Every run stores a new version of the records
    table and returns it as read back.
    """
    trimmed = trim_rows(raw)
    s = _latest_summary(trimmed, ["codigo"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _quarantine_from(trimmed, s).write.mode("overwrite").parquet(quarantine_path)
        return table_refresh(_current_from(s), records_path)
    finally:
        s.unpersist()


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct latest-export rows of every rejected ``codigo`` with its rule.

    'conflicting_versions' when the latest export holds two or more distinct
    rows (each is listed); otherwise 'missing_title' when its title is null or
    empty. Earlier exports are never listed.
    """
    trimmed = trim_rows(raw)
    return _quarantine_from(trimmed, _latest_summary(trimmed, ["codigo"]))


def _quarantine_from(trimmed: DataFrame, s: DataFrame) -> DataFrame:
    missing = s.filter(F.col("single") & ~F.col("top.titled")).select(
        F.lit("missing_title").alias("rule"),
        "codigo",
        *[F.col(f"top.{c}").alias(c) for c in TEXT],
        F.col("top.exported_at").alias("exported_at"),
    )
    conflicts = s.filter(~F.col("single")).select("codigo", F.col("top.exported_at").alias("_latest"))
    # Stored first, so that the planner knows how few they are and the other rows stay where they are.
    # What is left of a record id repeated across a large share of the rows collapses in the map-side
    # step of the de-duplication.
    conflicts, _ = materialize(conflicts, "conflicting-records")
    conflicting = (
        trimmed.join(conflicts, "codigo")
        .filter(F.col("exported_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
        .select(F.lit("conflicting_versions").alias("rule"), *SUBMISSION_COLUMNS)
    )
    return conflicting.unionByName(missing)


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Key and required-title breaks of the raw rows, checked per export.

    One aggregation by (exported_at, codigo) yields all three rules.
    """
    g = raw.groupBy("exported_at", "codigo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~_title_ok(trim_spaces(F.col("titulo")))).alias("n_no_title"),
    )
    dup = g.filter(F.col("codigo").isNotNull() & (F.col("n_rows") > 1)).select(
        F.lit("duplicate_key").alias("rule"), F.lit("codigo").alias("column"),
        "exported_at", "codigo", F.col("n_rows").alias("n"),
    )
    null_key = g.filter(F.col("codigo").isNull()).select(
        F.lit("null_key").alias("rule"), F.lit("codigo").alias("column"),
        "exported_at", F.col("codigo").cast("bigint").alias("codigo"), F.col("n_rows").alias("n"),
    )
    no_title = g.filter(F.col("n_no_title") > 0).select(
        F.lit("not_null").alias("rule"), F.lit("titulo").alias("column"),
        "exported_at", "codigo", F.col("n_no_title").alias("n"),
    )
    return dup.unionByName(null_key).unionByName(no_title).select(
        "rule", "column", "exported_at", F.col("codigo").cast("bigint").alias("codigo"), "n"
    )


def export_changes(raw: DataFrame) -> DataFrame:
    """Columns changed between each record's consecutive single-row exports."""
    s = _latest_summary(trim_rows(raw), ["codigo", "exported_at"])
    w = Window.partitionBy("codigo").orderBy("exported_at")
    s = s.select(
        "codigo", "exported_at", "single", "top",
        F.lag("exported_at").over(w).alias("previous_exported_at"),
        F.lag("single").over(w).alias("prev_single"),
        F.lag("top").over(w).alias("prev"),
    )
    pair = s.filter(F.col("single") & F.col("prev_single"))
    changed = F.array(
        *[F.when(~F.col(f"top.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c)) for c in TEXT]
    )
    return pair.select(
        "codigo", "exported_at", "previous_exported_at",
        F.array_sort(F.filter(changed, lambda x: x.isNotNull())).alias("changed"),
    )


def records_as_of(raw: DataFrame, as_of) -> DataFrame:
    """The current records as they stood at export time ``as_of``."""
    return current_records(raw.filter(F.col("exported_at") <= F.lit(as_of)))


def apply_batch(stored: DataFrame | None, batch: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the table that one export makes of the stored records, and the export's rejected rows.

    Valid batch rows replace or insert their ``codigo``; a ``codigo`` whose
    batch rows disagree or lack a title loses its stored row. Nothing else
    is deleted. Both outputs come from one aggregation of the batch.
    """
    trimmed = trim_rows(batch)
    s = _latest_summary(trimmed, ["codigo"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _quarantine_from(trimmed, s).write.mode("overwrite").parquet(quarantine_path)
        new = _current_from(s)
        if stored is not None:
            # Stored first, so that the planner can leave the stored records where they are.
            touched, _ = materialize(s.select("codigo"), "touched-records")
            new = stored.join(touched, "codigo", "left_anti").unionByName(new)
        new.write.mode("overwrite").parquet(table_path)
    finally:
        s.unpersist()
