"""Order-dependent scans over a line-numbered table, without a hot window.

A window partitioned only by a group key puts each group in one task, and a
programme group can hold most of the outline. These helpers cut each group
into buckets of consecutive line numbers, scan within (group, bucket), and
carry the bucket totals or last values forward through a small table with one
row per (group, bucket). The result equals a whole-group scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anais.session import materialize

DEFAULT_BUCKET = 1 << 16


def running_number(df: DataFrame, group: str, order: str, out: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group by ``order``.

    ``order`` must be unique within a group.
    """
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket)))
    local = F.row_number().over(Window.partitionBy(group, "_b").orderBy(order))
    b = b.withColumn("_rn", local)
    sizes = b.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        group, "_b",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    j = b.join(offsets, [group, "_b"])
    return j.withColumn(out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long")).drop("_b", "_rn", "_off")


def fill_forward(
    df: DataFrame, group: str, order: str, is_source, values: list[str], bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Give every row the ``values`` of the nearest source row at or before it.

    A row with no earlier source row in its group gets nulls. The carried
    values come from the last source row of each earlier bucket.
    """
    src = F.struct(F.col(order).alias("_o"), *[F.col(v).alias(v) for v in values])
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket))).withColumn(
        "_src", F.when(is_source, src)
    )
    upto = Window.partitionBy(group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_local", F.last("_src", ignorenulls=True).over(upto))
    # For each bucket, the last source of any earlier bucket of its group.
    earlier = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    last_per_bucket = b.groupBy(group, "_b").agg(F.max("_src").alias("_last"))
    carry = last_per_bucket.select(group, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    j = b.join(carry, [group, "_b"], "left")
    chosen = F.coalesce(F.col("_local"), F.col("_carry"))
    out = j.select(*df.columns, chosen.alias("_chosen"))
    return out.select(
        *df.columns,
        *[F.col(f"_chosen.{v}").alias(f"filled_{v}") for v in values],
        F.col("_chosen._o").alias(f"filled_{order}"),
    )


def sorted_number(
    df: DataFrame, order: list[str], out: str, within: list[str] | None = None, size: str | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row in the whole table, sorted by the columns ``order``.

    With ``within``, the first few of these columns, each group of equal values there is counted
    on its own, and rows with a null there are left out. ``size`` names a column for the number of
    rows counted together.

    The rows are sorted over many tasks, each with a range of keys, and stored. The positions are
    counted on from range to range through a table with one row for each task and group. Rows that
    tie in all of ``order`` stand in any order.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # Numbered rows are stored, because a second run may cut the ranges elsewhere.
    rows, _ = materialize(spread, "sorted-rows")
    # The high bits of the id name the task, the low 33 count its rows.
    rows, groups = rows.withColumn("_task", F.shiftright("_id", 33)), within or []
    runs = rows.groupBy(*groups, "_task").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    runs = runs.select(
        *groups, "_task", "_first",
        (F.sum("_n").over(group.orderBy("_task")) - F.col("_n")).alias("_before"),
        *([F.sum("_n").over(group).alias(size)] if size else []),
    )
    place = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return rows.join(runs, [*groups, "_task"]).withColumn(out, place).drop("_id", "_task", "_first", "_before")
