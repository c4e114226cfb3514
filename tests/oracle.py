"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["occupation_seed", "refresh_runs", "fetch_requests", "api_attempts",
               "salary_facts", "refresh_log"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: (repr(coarse(r)), repr(r)))


def close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(root: str, sql: str):
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(df, root: str, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets with equal column names, else a report."""
    cols, expected = sql_rows(root, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    a, b = norm_rows(spark_rows(df)), norm_rows(expected)
    if len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
