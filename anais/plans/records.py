"""Record-loading queries and jobs over a data folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import records as R
from anais.operators.categories import metadata_report as _metadata
from anais.operators.revisions import contradictory_texts, later_texts, text_revisions, with_latest_text
from anais.session import materialize, read_small_files, work_path, write_small_file
from anais.sources.csv import csv_report_sink, csv_scan
from anais.sources.documents import stored_table, table_refresh
from anais.sources.tables import SUBMISSION_COLUMNS, read_table, submissions


def out_dir(spark: SparkSession, out: str | None, *parts: str) -> str:
    return out.rstrip("/") if out else work_path(spark, *parts)


def written_report(df: DataFrame, path: str, order_by: list, header: bool = True) -> DataFrame:
    """Compute a report once, write it as sorted CSV at ``path`` and return its stored rows."""
    stored, _ = materialize(df, "report")
    csv_report_sink(stored, path, order_by, header=header)
    return stored


def data_key(data_dir: str) -> str:
    """Short stable name of an input folder, for state that belongs to it."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def load_submissions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate the raw rows, store the quarantine and the records table, return the table."""
    base = out_dir(spark, out, "records", data_key(data_dir))
    return R.load_and_quarantine(submissions(spark, data_dir), f"{base}/current", f"{base}/quarantine")


def submission_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    q = R.quarantine(submissions(spark, data_dir))
    return q.select("rule", "codigo", "titulo", "temario", "modalidade_aprovada", "autores", "instituicao", "exported_at")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.constraint_violations(submissions(spark, data_dir))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_changes(submissions(spark, data_dir))


def nth_export_time(raw: DataFrame, n: int):
    """The n-th smallest distinct export time (one value to the driver)."""
    rows = raw.select("exported_at").distinct().orderBy("exported_at").limit(n).collect()
    if len(rows) < n:
        raise ValueError(f"fewer than {n} exports")
    return rows[n - 1][0]


def records_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Records as they stood at ``as_of`` (default: the third export)."""
    raw = submissions(spark, data_dir)
    t = as_of if as_of is not None else nth_export_time(raw, 3)
    return R.records_as_of(raw, t)


def refresh_records_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the current records twice in a row and read the stored table back."""
    path = out_dir(spark, out, "records", data_key(data_dir), "refreshed")
    raw = submissions(spark, data_dir)
    for _ in range(2):
        table_refresh(R.current_records(raw), path)
    return stored_table(spark, path)


def metadata_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the metadata report (CSV with header, by codigo) and return its rows."""
    from anais.plans.common import load_current

    df = _metadata(load_current(spark, data_dir, "titulo", "e_mail", "instituicao", "cidade"))
    return written_report(df, out_dir(spark, out, "reports", "metadata"), [F.col("codigo")])


def csv_report_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the metadata rows as CSV and read them back with every column as text."""
    from anais.plans.common import load_current

    df = _metadata(load_current(spark, data_dir, "titulo", "e_mail", "instituicao", "cidade"))
    path = out_dir(spark, out, "reports", "metadata_roundtrip")
    csv_report_sink(df, path, [F.col("codigo")])
    back = csv_scan(spark, path)
    return back.select(F.col("codigo").cast("bigint").alias("codigo"), *[c for c in df.columns if c != "codigo"])


def merge_submission_exports(
    spark: SparkSession, data_dir: str, out: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Apply each export as an upsert batch, in export order, resumable.

    Each batch writes its rejected rows to a quarantine of its own and a new
    version of the stored table, then records the
    applied export in a small commit log; a restart reads the log and skips
    batches already applied. ``stop_after`` ends the run early (to exercise a
    restart).
    """
    base = out_dir(spark, out, "records", "merged", data_key(data_dir))
    log_path = f"{base}/_log"
    raw = submissions(spark, data_dir)
    times = [r[0] for r in raw.select("exported_at").distinct().orderBy("exported_at").collect()]
    applied = _read_log(spark, log_path)
    last = applied[-1] if applied else None
    stored = spark.read.parquet(last["table"]) if last else None
    done = 0
    for i, t in enumerate(times):
        if last is not None and t.isoformat() <= last["exported_at"]:
            continue
        if stop_after is not None and done >= stop_after:
            break
        batch = raw.filter(F.col("exported_at") == F.lit(t))
        path = f"{base}/v{i:05d}"
        R.apply_batch(stored, batch, path, f"{base}/quarantine/v{i:05d}")
        _append_log(spark, log_path, i, {"exported_at": t.isoformat(), "table": path})
        stored = spark.read.parquet(path)
        done += 1
    if stored is None:
        return spark.createDataFrame([], raw.select(*SUBMISSION_COLUMNS).schema)
    return stored


def _read_log(spark: SparkSession, path: str) -> list[dict]:
    """The applied exports, in the order they were applied."""
    entries = [json.loads(t) for t in read_small_files(spark, path, ".json")]
    return sorted(entries, key=lambda e: e["seq"])


def _append_log(spark: SparkSession, path: str, seq: int, entry: dict) -> None:
    """Commit one batch: a one-line file per applied export, written after its table."""
    write_small_file(spark, f"{path}/{seq:05d}.json", json.dumps({"seq": seq, **entry}))


def abstract_revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest character edit for each abstract that differs from the export before."""
    tables = (read_table(spark, data_dir, t).select("codigo", "exported_at", "resumo") for t in ("submissions", "abstract_revisions"))
    return text_revisions(DataFrame.unionByName(*tables), "resumo")


def revised_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The current records with the latest abstracts that authors handed in after acceptance.

    Stores the revised table, and beside it the revisions that nobody can use because one export
    holds two different texts. A rerun replaces both.
    """
    base = out_dir(spark, out, "records", data_key(data_dir))
    records, _ = materialize(R.current_records(submissions(spark, data_dir)), "current-records")
    revisions = read_table(spark, data_dir, "abstract_revisions")
    later, _ = materialize(later_texts(records, revisions, "resumo"), "later-texts")
    table_refresh(contradictory_texts(revisions, later, "resumo"), f"{base}/contradictory_revisions")
    return table_refresh(with_latest_text(records, later, "resumo"), f"{base}/revised")
