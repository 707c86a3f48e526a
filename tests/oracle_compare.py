"""Run a DuckDB statement over Parquet tables and compare rows with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "car_listings",
    "listing_feed",
    "price_requests",
    "model_bundles",
    "model_nodes",
    "training_runs",
    "training_log",
]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and raw rows (NULL as None, NaN as float nan)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if v is pd.NaT:
        return None
    return v


def _rows(records, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row):
    parts = []
    for x in row:
        if isinstance(x, float):
            parts.append((1, f"{x:.6g}"))
        elif x is None:
            parts.append((0, ""))
        else:
            parts.append((2, str(x)))
    return parts


def _close(a, b, rtol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rtol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, duck: tuple[list[str], list[tuple]], rtol: float = 1e-9) -> str | None:
    """None when the Spark DataFrame and the DuckDB rows match (any order), else a description."""
    cols, duck_rows = duck
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return f"columns missing in Spark result: {missing}"
    spark_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a = sorted(_rows(spark_rows, cols), key=_key)
    b = sorted(_rows(duck_rows, cols), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rtol) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} duckdb {rb}"
    return None
