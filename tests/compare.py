"""Helpers to compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("qos_log", "grid_readings", "fault_training", "grid_points", "bandwidth_forecasts", "fault_scaler", "fault_model", "grid_store")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (np.floating, decimal.Decimal)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ma.MaskedArray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-6) -> int:
    """Assert that a Spark DataFrame and a DuckDB query hold the same rows; return the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(a, b, tol), (a, b)
    return len(g)


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
