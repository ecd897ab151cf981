"""Streaming upsert of export rows into the records table.

Of every record (``codigo``) two things are kept: its newest row with the greatest
hash, and the smallest hash among its newest rows. Both are maxima, so they can be
taken over one batch, over several, or over the stored table and new batches:

* a late row (older than what the record already holds) never wins the maximum;
* a repeated row changes neither;
* two different rows in the newest export make the two hashes disagree, and
  the record is left out until a newer export settles it.

So the stream itself needs no state. Each micro-batch writes its own maxima to a
change log, one folder per epoch, and a replayed epoch writes the same files again.
``fold_changes`` merges the epochs that the stored table lacks into a new version of it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators.records import TEXT, trim_rows, with_row_hash
from anais.session import is_folder, read_small_files, write_small_file


def export_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """The raw export rows of ``data_dir`` as a file stream, from one file or a folder of part files."""
    table, names = f"{data_dir}/submissions.parquet", {"pathGlobFilter": "submissions*.parquet"}
    source, options = (table, {}) if is_folder(spark, table) else (data_dir, names)
    schema = spark.read.options(**options).parquet(source).schema
    stream = spark.readStream.schema(schema).options(**options).option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source)


def newest_rows(rows: DataFrame, columns: list[str] = TEXT) -> DataFrame:
    """One row per record of ``rows``, which are hashed export rows or results of this function.

    Of the text, it has only ``columns``; they must include the title.
    """
    newest = rows.groupBy("codigo").agg(
        F.max(F.struct("exported_at", "_h1", "_h2", *columns)).alias("top"),
        F.max(F.struct("exported_at", "_not1", "_not2")).alias("low"),
    )
    return newest.select("codigo", "top.*", "low._not1", "low._not2")


def is_valid() -> Column:
    """Whether a record has a single newest row, and that row has a title."""
    single = (F.col("_h1") == F.bitwise_not("_not1")) & (F.col("_h2") == F.bitwise_not("_not2"))
    return F.coalesce(single & (F.col("titulo") != ""), F.lit(False))


def run_upsert_stream(
    spark: SparkSession, data_dir: str, log_path: str, checkpoint: str, files_per_trigger: int = 1000, columns: list[str] = TEXT
):
    """Log the changes of every available file, then stop; returns the query.

    Rows are compared as a whole, but only the text ``columns`` are sorted, moved and kept.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        hashed = with_row_hash(trim_rows(batch))
        inverted = hashed.withColumns({"_not1": F.bitwise_not("_h1"), "_not2": F.bitwise_not("_h2")})
        newest_rows(inverted, columns).write.mode("overwrite").parquet(f"{log_path}/epoch={epoch_id}")

    q = (
        export_stream(spark, data_dir, files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def fold_changes(spark: SparkSession, log_path: str, table_path: str, columns: list[str] = TEXT) -> DataFrame:
    """Bring the stored table up to date with the change log and return the valid records.

    Each version of the table is a folder of its own, so rows returned earlier stay readable. It counts
    from the moment its entry is written; a run that fails before leaves the last version in force.
    """
    entries = [json.loads(e) for e in read_small_files(spark, f"{table_path}/_versions", ".json")]
    last = max(entries, key=lambda e: e["epoch"], default={"epoch": -1})
    changes = spark.read.parquet(log_path).filter(F.col("epoch") > last["epoch"])
    epoch = changes.agg(F.max("epoch")).first()[0]
    if epoch is not None:
        rows = changes.drop("epoch")
        if entries:
            rows = rows.unionByName(spark.read.parquet(last["table"]).drop("valid"))
        last = {"epoch": epoch, "table": f"{table_path}/upto-{epoch}"}
        newest_rows(rows, columns).withColumn("valid", is_valid()).write.mode("overwrite").partitionBy("valid").parquet(last["table"])
        write_small_file(spark, f"{table_path}/_versions/{epoch}.json", json.dumps(last))
    return spark.read.parquet(last["table"]).filter(F.col("valid").cast("boolean")).select("codigo", *columns, "exported_at")
