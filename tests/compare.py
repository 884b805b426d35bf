"""Compares a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLE_NAMES = [
    "machine_status_log",
    "order_status_log",
    "material_log",
    "operator_log",
    "schedule_log",
    "topic_messages",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records):
    return sorted(
        (tuple(_norm(v) for v in r) for r in records),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, ordered: bool = False):
    got = [tuple(_norm(v) for v in r) for r in spark_rows(df)]
    want_raw = duck_rows(con, sql)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert got == want
    else:
        g, w = _rows(got), _rows(want)
        for a, b in zip(g, w):
            assert a == b, f"{a} != {b}"
