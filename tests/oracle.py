"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def rows(values, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    got = rows(spark_df.collect(), digits)
    want = rows(duck(data_dir, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows, oracle has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def strip_sql(sql: str) -> str:
    return re.sub(r"\s+", " ", sql).strip()
