"""The streaming upsert equals the batch load, with split input and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from anais.operators.records import current_records
from anais.streaming.records import fold_changes, run_upsert_stream

from helpers import rows


@pytest.mark.parametrize("name", ["submissions-{}.parquet", "submissions.parquet/part-{}.parquet"])
def test_stream_split_in_any_order_and_restart(spark, sf001, scratch, name):
    raw = spark.read.parquet(f"{sf001}/submissions.parquet")
    # Newest export first, so every older row arrives late.
    raw.repartitionByRange(4, F.desc("exported_at"), F.xxhash64("codigo", "titulo")).write.parquet(f"{scratch}/parts")
    files = sorted(glob.glob(f"{scratch}/parts/part-*.parquet"))
    assert len(files) == 4
    stream_dir, log, table, ck = (f"{scratch}/{x}" for x in ("stream_in", "log", "table", "ck"))
    os.makedirs(os.path.dirname(f"{stream_dir}/{name}"))

    def arrive(numbers):
        for i in numbers:
            shutil.copy(files[i], f"{stream_dir}/{name.format(i)}")
        run_upsert_stream(spark, stream_dir, log, ck, files_per_trigger=1)

    arrive([0, 1])
    early = fold_changes(spark, log, table)
    before = rows(early.collect())
    # A restart from the same checkpoint picks up only the new files.
    arrive([2, 3])
    arrive([])
    want = rows(current_records(raw).collect())
    assert rows(fold_changes(spark, log, table).collect()) == want
    assert rows(fold_changes(spark, log, table).collect()) == want
    # What was returned earlier can still be read.
    assert rows(early.collect()) == before
