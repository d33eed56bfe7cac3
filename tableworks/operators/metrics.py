"""Grouped sums, counts and table profiles.

All aggregates are Spark built-ins, so each runs as a partial aggregate before the
shuffle and a final aggregate after it: a hot group costs one row per map task in
the shuffle, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Group by ``keys`` and sum each measure as BIGINT.

    ``measures`` maps output name to input column.  NULLs are skipped; a group whose
    values are all NULL sums to NULL.  NULL keys form their own group.
    """
    aggs = [F.sum(F.col(src).cast("bigint")).alias(dst) for dst, src in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def sales_totals(df: DataFrame, keys: Sequence[str], with_count: bool = False) -> DataFrame:
    """total_num = sum(quantity), total_mny = sum(amount) per group, BIGINT."""
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_sales"))
    aggs += [F.sum(F.col("quantity").cast("bigint")).alias("total_num"),
             F.sum(F.col("amount").cast("bigint")).alias("total_mny")]
    return df.groupBy(*keys).agg(*aggs)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, n_rows, n_nulls), from a single scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c.lower()}', n_{i}" for i, c in enumerate(df.columns))
    return one.selectExpr("n_rows", f"stack({len(df.columns)}, {pairs}) as (column_name, n_nulls)") \
        .select("column_name", F.col("n_rows").cast("bigint"), F.col("n_nulls").cast("bigint"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """(n_rows, n_distinct, n_duplicates) over whole rows; NULLs compare equal.

    Grouping on every column (rather than ``count(distinct ...)``, which skips rows
    holding a NULL) keeps rows with NULLs; copies collapse in the partial aggregate.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("n_distinct")) \
        .select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_distinct",
                (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_duplicates"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own
    top k and only those reach the final merge, so no full sort happens.  The rank is
    numbered over the k survivors only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``.

    Uses a window ``row_number`` with a rank-limit filter; Spark plans this as a
    WindowGroupLimit that trims each group to k rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


# Age bands: 'child' 1-17, 'young' 18-27, 'old' everything else (0, negatives, -1 included).
AGE_BANDS = ["child", "young", "old"]


def age_band(age: Column) -> Column:
    return (F.when(age.between(1, 17), F.lit("child"))
            .when(age.between(18, 27), F.lit("young"))
            .otherwise(F.lit("old")))


def age_band_counts(df: DataFrame, age_col: str, by: Sequence[str]) -> DataFrame:
    """Per group, the number of rows in each age band, zero counts included.

    One aggregate with three conditional counts, then ``stack`` into three rows, so
    every band appears for every group without a join against a band list.
    """
    age = F.col(age_col)
    counts = df.groupBy(*by).agg(
        F.count_if(age.between(1, 17)).alias("_child"),
        F.count_if(age.between(18, 27)).alias("_young"),
        F.count_if(~age.between(1, 27) | age.isNull()).alias("_old"))
    return counts.selectExpr(*[f"`{c}`" for c in by],
                             "stack(3, 'child', _child, 'young', _young, 'old', _old) as (band, n)") \
        .withColumn("n", F.col("n").cast("bigint"))


WHITESPACE_RUNS = r"[ \t\n\r\f]+"


def word_counts(df: DataFrame, col: str, pattern: str = WHITESPACE_RUNS) -> DataFrame:
    """(word, n): split on whitespace runs, drop empty pieces, keep case and punctuation."""
    words = df.select(F.explode(F.split(F.col(col), pattern)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def single_space_words(text: Column) -> Column:
    """Split on each single space; leading and inner empty pieces stay, trailing
    empty pieces are dropped (as a Java ``String.split`` would)."""
    trimmed = F.regexp_replace(text, r" +\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
