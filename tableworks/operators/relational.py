"""Projections, filters, field mappings, views and ordered previews.

These are thin on purpose: they state the plan declaratively so Catalyst can push
the predicates and the projection into the Parquet or JDBC scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def select_where(df: DataFrame, columns: Sequence[str], predicate: Column) -> DataFrame:
    """Rows matching ``predicate`` projected to ``columns`` (pushed into the scan)."""
    return df.where(predicate).select(*columns)


def range_scan(df: DataFrame, col: str, lower, upper=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``lower <= col < upper`` (no upper bound when ``upper`` is None)."""
    cond = F.col(col) >= F.lit(lower)
    if upper is not None:
        cond = cond & (F.col(col) < F.lit(upper))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def map_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only mapped columns, renamed source -> target in mapping order; values unchanged."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def query_views(spark: SparkSession, sql: str, cache: bool = False, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view (optionally cached) and run ``sql``."""
    for name, df in tables.items():
        if cache:
            df = df.cache()
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def fence(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before any later filter.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the predicate; for a parse whose columns share one costly
    split that would repeat the split once per reference.  Filters cannot pass a
    generator, so the row goes through ``inline`` of a one-element array.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
