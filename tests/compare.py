"""Order-insensitive comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, Row


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        scale = digits - int(math.floor(math.log10(abs(v))))
        return round(v, scale)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df: DataFrame, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df: DataFrame, con, sql: str, digits: int = 9):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
