"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "bar_fetches",
    "market_payloads",
    "indicator_quotes",
    "eval_runs",
    "model_predictions",
    "forecast_requests",
)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ma.MaskedArray):
        return [None if masked else _norm(x) for x, masked in zip(v.data, np.ma.getmaskarray(v))]
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns, key):
    records = [[_norm(v) for v in rec] for rec in df[list(columns)].itertuples(index=False, name=None)]
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    return sorted(records, key=lambda r: _sort_key([r[i] for i in idx]))


def assert_same(spark_df, sql: str, tables_dir: str, key=None, rel=1e-9, abs_=1e-9, max_report=5):
    """Spark result equals the SQL result: same columns, same rows (floats within tolerance)."""
    left = spark_df.toPandas()
    right = duckdb_result(sql, tables_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    columns = list(left.columns)
    a, b = rows_of(left, columns, key), rows_of(right, columns, key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y, rel, abs_):
                bad.append((c, ra[: len(key or [])], x, y))
                break
        if len(bad) >= max_report:
            break
    assert not bad, f"mismatches: {bad}"
