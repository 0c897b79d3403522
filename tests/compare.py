"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e15 else v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9):
    rel = con.sql(sql)
    out = []
    for row in rel.fetchall():
        vals = []
        for v in row:
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return Counter(out), rel.columns


def assert_same(df, con, sql: str, digits: int = 9):
    got = rows_of_spark(df, digits)
    want, cols = rows_of_duck(con, sql, digits)
    assert list(df.columns) == list(cols), (df.columns, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
