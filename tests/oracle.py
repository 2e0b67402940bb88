"""Compare a Spark result with SQL of the same result, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fhvhv_trips", "yellow_trips", "taxi_zones", "zone_shapes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00.000000"
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, rtol=1e-9, atol=1e-9, check_columns=True):
    """Order-insensitive comparison with a float tolerance.

    Rows are matched by sorting on ``key`` (or on every column); floats compare with
    ``rtol``/``atol``; NULL equals NULL only.
    """
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rtol, atol), f"column {c}: {a!r} != {b!r}\n got row {rg}\n want {re_}"
