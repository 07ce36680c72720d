"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("markets", "ohlc_rows", "landed_lines", "trades")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float) and math.isnan(v):
                vals.append("NaN")
            elif isinstance(v, list):
                vals.append(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return cols, out


def _plain(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert a Spark DataFrame and a DuckDB query give the same columns and rows."""
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duck_rows(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    if not ordered:
        rows_s = sorted(rows_s, key=_sort_key)
        rows_d = sorted(rows_d, key=_sort_key)
    for a, b in zip(rows_s, rows_d):
        assert _close(a, b, rel), (a, b)
    return len(rows_s)
