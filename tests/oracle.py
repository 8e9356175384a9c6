"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars", "index_levels", "companies", "requests", "prediction_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2:
            return tuple(sorted((k, _norm_value(x)) for k, x in items))
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}" if abs(v) > 1e-12 else "0")
    return (1, str(v))


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    rows = [tuple(_norm_value(r[c]) for c in cols) for _, r in df.iterrows()]
    return rows


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rtol=1e-6, atol=1e-9, ordered=False, max_report=5):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    problems = []
    if list(got.columns) != list(exp.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(exp.columns)}")
        common = [c for c in got.columns if c in exp.columns]
    else:
        common = list(got.columns)
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    g, e = _rows(got, common), _rows(exp, common)
    if not ordered:
        g.sort(key=lambda r: [_sort_key(x) for x in r])
        e.sort(key=lambda r: [_sort_key(x) for x in r])
    bad = 0
    for a, b in zip(g, e):
        if not all(_close(x, y, rtol, atol) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs:\n  spark {a}\n  duck  {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
