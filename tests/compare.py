"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duckdb_result(sql: str, data_dir: str) -> list[dict]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def spark_result(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, tuple):
        return [_norm(x) for x in v]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row, keys):
    return tuple((row[k] is None, str(row[k])) for k in keys)


def assert_same(spark_rows: list[dict], sql_rows: list[dict], keys: list[str], tol: float = 1e-9):
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    if spark_rows:
        assert set(spark_rows[0]) == set(sql_rows[0]), f"columns differ: {set(spark_rows[0])} vs {set(sql_rows[0])}"
    a = sorted(spark_rows, key=lambda r: _sort_key(r, keys))
    b = sorted(sql_rows, key=lambda r: _sort_key(r, keys))
    for x, y in zip(a, b):
        for col in x:
            assert _close(x[col], y[col], tol), f"{col} differs at {[x[k] for k in keys]}: {x[col]!r} vs {y[col]!r}"
