"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from anais.llm.mixing import share_out


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hash of ``doc_id``; the same ones on every run.

    Only the ids are ranked, and one number reaches the driver. Rows that tie with the first one beyond
    the bound stay out.
    """
    order = F.xxhash64("doc_id")
    ranked = rows.select(order.alias("h")).orderBy("h").limit(most + 1)
    n, beyond = ranked.agg(F.count(F.lit(1)), F.max("h")).first()
    return rows if n <= most else rows.filter(order < beyond)


def sample_per_label(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """At most ``most`` rows, dealt evenly over the labels, and the part of each label's rows that was drawn.

    A label with fewer rows than its share gives them all, and the others share what is left. Every label
    gives at least one row, also when there are more labels than ``most``. Within a label, the rows with the
    smallest hashes of all their columns are drawn, so they are the same ones on every run.
    """
    order = F.xxhash64(*rows.columns)
    found = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first")).collect()
    sizes = {r[label]: r["n"] for r in found}
    shares = share_out(most, dict.fromkeys(sizes, 1), sizes)
    drawn = {k: max(1, int(share + 1e-6)) for k, share in shares.items()}
    # Hashes are spread evenly, so twice the share lies below this cut; only those rows are numbered.
    part = {k: min(1, (2 * drawn[k] + 50) / n) for k, n in sizes.items()}
    cuts = [(r[label], max(r["first"], min(int(part[r[label]] * 2**64) - 2**63, 2**63 - 1)), drawn[r[label]]) for r in found]
    schema = rows.select(label).schema.add("_cut", LongType()).add("_most", LongType())
    low = rows.withColumn("_order", order).join(F.broadcast(rows.sparkSession.createDataFrame(cuts, schema)), label)
    place = F.row_number().over(Window.partitionBy(label).orderBy("_order"))
    sample = low.filter("_order <= _cut").withColumn("_place", place).filter("_place <= _most").select(rows.columns)
    return sample, {k: drawn[k] / n for k, n in sizes.items()}


def sparse_rows(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """(bucket, n) of each row as one Arrow column of struct<bucket:array<int>,n:array<float>>."""
    ends = np.cumsum([0, *(len(b) for b, _ in rows)]).astype(np.int32)
    buckets = np.concatenate([*(b for b, _ in rows), np.zeros(0)]).astype(np.int32)
    numbers = np.concatenate([*(n for _, n in rows), np.zeros(0)]).astype(np.float32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (buckets, numbers)]
    return pa.StructArray.from_arrays(lists, ["bucket", "n"])


def read_sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and number of every entry in a column made by ``sparse_rows``."""
    x = column.combine_chunks()
    if isinstance(x, pa.ChunkedArray):
        x = pa.concat_arrays(x.chunks) if x.num_chunks else sparse_rows([])
    bucket, n = x.field("bucket"), x.field("n")
    lengths = np.array(bucket.value_lengths().fill_null(0), dtype=np.int64)
    return np.repeat(np.arange(len(x)), lengths), bucket.flatten().to_numpy(), n.flatten().to_numpy()
