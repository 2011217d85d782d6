"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["game_activity", "score_requests", "user_params", "game_params", "model_info"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, np.ndarray):
        return [_normal(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _normal(v.item())
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return [_normal(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_normal(x) for x in rec))
    return out


def _close(a, b, tol):
    if a == b or (a is None and b == "nan") or (b is None and a == "nan"):
        return True
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key, tol: float = 1e-9):
    """Spark rows equal DuckDB rows, matched by ``key`` columns."""
    expected = duckdb_frame(sql, data_dir)
    actual = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    exp = {tuple(r[columns.index(k)] for k in key): r for r in rows(expected, columns)}
    act = {tuple(r[columns.index(k)] for k in key): r for r in rows(actual, columns)}
    assert len(act) == len(actual), "duplicate keys in the Spark result"
    assert len(exp) == len(expected), "duplicate keys in the SQL result"
    missing = set(exp) - set(act)
    extra = set(act) - set(exp)
    assert not missing and not extra, (list(missing)[:5], list(extra)[:5])
    bad = [(k, exp[k], act[k]) for k in exp if not all(_close(x, y, tol) for x, y in zip(exp[k], act[k]))]
    assert not bad, bad[:5]
