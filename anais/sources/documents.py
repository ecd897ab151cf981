"""Rendered documents as ordered fragments, and the files they become.

A document is a set of rows ``(doc, ord, content)``; its text is the contents
in ``ord`` order joined by one line break. Two writers are offered:

* ``write_documents`` writes one file per document, byte-exact, from the task
  that holds the document's group. Use it for bounded documents, such as
  Markdown parts of at most ``part_size`` records.
* ``write_document_parts`` writes each document as a folder of ordered part
  files through Spark's text writer, so a corpus-sized document is spread over
  many tasks and never gathered in one.
"""

from __future__ import annotations

import sys
import time
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.session import read_small_files, write_small_file

# Ship this module's code inside the UDFs, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = "doc string, n_fragments bigint, n_bytes bigint"


def _open_fs(path: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(path)


def write_documents(fragments: DataFrame, path: str, ext: str = ".md", sep: str = "\n") -> DataFrame:
    """Write one file per doc into a new folder under ``path``; return the manifest.

    Each run has a folder of its own, which counts once all its files are written, so
    ``document_files_scan`` never meets the file of a doc that no longer exists. The manifest
    (doc, n_fragments, n_bytes) is computed by the writing tasks, so it describes exactly what was written.
    """
    name = version_name()
    root = f"{path.rstrip('/')}/{name}"

    def write_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ord", kind="stable")
        doc = pdf["doc"].iloc[0]
        text = sep.join("" if c is None else c for c in pdf["content"].tolist())
        data = text.encode("utf-8")
        fs, base = _open_fs(root)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/{doc}{ext}") as out:
            out.write(data)
        return pd.DataFrame({"doc": [doc], "n_fragments": [len(pdf)], "n_bytes": [len(data)]})

    manifest = fragments.select("doc", "ord", "content").groupBy("doc").applyInPandas(write_one, MANIFEST_SCHEMA)
    # Computing the manifest performs the writes; cache it so they run once.
    # A recomputation after a lost executor rewrites the same bytes.
    rows = manifest.cache()
    rows.count()
    write_small_file(fragments.sparkSession, f"{path}/_versions/{name}.txt", name)
    return rows


def write_document_parts(fragments: DataFrame, path: str) -> DataFrame:
    """Write each doc as ordered part files in ``path/doc=<doc>``; return the manifest.

    The global sort by (doc, ord) range-partitions the fragments, so a large
    document spans several tasks and its part files follow one another. The
    text writer ends every fragment with one line break, so a doc's written
    size is the sum of its fragments' UTF-8 lengths plus one byte each; the
    manifest computes it in the same aggregation as the fragment count.
    """
    value = F.coalesce(F.col("content"), F.lit(""))
    (
        fragments.orderBy("doc", "ord")
        .select("doc", value.alias("value"))
        .write.mode("overwrite")
        .partitionBy("doc")
        .option("lineSep", "\n")
        .text(path)
    )
    return fragments.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_fragments"),
        F.sum(F.octet_length(value) + F.lit(1)).cast("bigint").alias("n_bytes"),
    )


def document_files_scan(spark: SparkSession, path: str, ext: str = ".md") -> DataFrame:
    """Read a folder of documents back, one row per file: (doc, content, n_bytes).

    Of a folder that ``write_documents`` has written, these are the files of the last run.
    """
    versions = read_small_files(spark, f"{path}/_versions", ".txt")
    if versions:
        path = f"{path}/{versions[-1]}"
    df = spark.read.option("pathGlobFilter", f"*{ext}").text(path, wholetext=True)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.select(
        name.alias("doc"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").cast("bigint").alias("n_bytes"),
    )


def version_name() -> str:
    """A new name that sorts behind all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_refresh(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return it read back.

    Each version is a folder of its own and counts once its entry is written. So rows
    read from an earlier version stay readable, and a run that fails leaves the last
    good version in force.
    """
    spark, name = df.sparkSession, version_name()
    df.write.parquet(f"{path}/{name}")
    write_small_file(spark, f"{path}/_versions/{name}.txt", name)
    return spark.read.parquet(f"{path}/{name}")


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that ``table_refresh`` stored at ``path``."""
    return spark.read.parquet(f"{path}/{read_small_files(spark, f'{path}/_versions', '.txt')[-1]}")
