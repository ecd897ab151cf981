"""Session settings and the shared working folder.

Jobs that must cut lineage or leave files behind work under the folder that the
cluster names in ``spark.checkpoint.dir``. That setting is read from the
session; ``ensure_checkpoint_dir`` sets one only when it is missing, which is
meant for tests and local runs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session key holding the working folder of a local run without a checkpoint folder.
LOCAL_BASE_KEY = "anais.local.workdir"

# Settings the jobs are written for; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "anais") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it
    (a test or a laptop run) gets a fresh folder of its own, since there the
    local disk is the only disk.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_BASE_KEY, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="anais-")
        spark.conf.set(LOCAL_BASE_KEY, base)
    base = base.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/rdd")
    return base


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when there is none."""
    if not spark.sparkContext.getConf().get("spark.checkpoint.dir", None) and not spark.conf.get(LOCAL_BASE_KEY, None):
        spark.conf.set(LOCAL_BASE_KEY, fallback.rstrip("/"))
    return checkpoint_base(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, for outputs replaced on rerun."""
    return "/".join([checkpoint_base(spark), "anais", *parts])


# Lists that note the scratch paths made while ``noted_scratch`` is open.
_NOTED: list[list[str]] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run's intermediate data."""
    path = work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")
    for noted in _NOTED:
        noted.append(path)
    return path


@contextmanager
def noted_scratch() -> Iterator[list[str]]:
    """The scratch paths made inside the block, for a caller that removes them when nothing reads them any more."""
    noted: list[str] = []
    _NOTED.append(noted)
    try:
        yield noted
    finally:
        _NOTED[:] = [n for n in _NOTED if n is not noted]


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at a path."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, size) of the files directly inside a folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().toString()
        if st.isFile() and name.endswith(suffix):
            out.append((name, int(st.getLen())))
    return sorted(out)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a commit-log entry) from the driver.

    The file is written under a temporary name and renamed into place, so a
    reader sees either no entry or the whole entry. An existing entry is never
    replaced: the rename then fails and so does the call.
    """
    p, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit {path}: an entry is already there")


def read_small_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Contents of the small metadata files directly inside ``folder``, by name."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix) and not name.endswith(".tmp"):
            stream = fs.open(st.getPath())
            try:
                out.append(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return out


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside the block remove their shuffle files at once.

    Otherwise the files stay until the driver happens to collect garbage, so the steps of a long
    job add up on the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as a table under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (an unpersisted ``checkpoint()`` runs it twice: once to count,
    once to save), and the re-read table gives the planner exact sizes.
    Returns the table and its path, so an iterative job can remove the
    rounds it no longer needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with freed_shuffles(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def local_dir(path: str) -> str:
    os.makedirs(local_fs_path(path), exist_ok=True)
    return path
