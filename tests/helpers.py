"""Comparison helpers: a Spark result against DuckDB SQL or plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same_rows(df, expected: Counter) -> None:
    got = rows_of(df)
    normalized = Counter()
    for row, n in expected.items():
        normalized[tuple(_norm(v) for v in row)] += n
    expected = normalized
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
                             f"missing {missing}; extra {extra}")
