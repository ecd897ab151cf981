"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        # DuckDB gives a struct as a dict, Spark as a row.
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows(df_rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return rows(con.execute(sql).fetchall())
