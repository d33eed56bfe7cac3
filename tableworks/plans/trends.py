"""How sales, customers and the sales records themselves develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.operators.keyed import current_sales
from tableworks.sources.catalog import SALES_COLUMNS, SALES_STRING_COLUMNS, read_table


def _dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with a readable date, and the first day of its ``month``."""
    sales = current_sales(read_table(spark, data_dir, "erp_saleinfo"))
    return (sales.withColumn("month", F.trunc(parse_date_text(F.col("sale_date")).cast("date"), "month"))
            .where("month IS NOT NULL"))


def _month_number(date: str):
    return F.year(date) * 12 + F.month(date)


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first bought in a month buy again in each later month."""
    active = (_dated_sales(spark, data_dir).where("customer_code IS NOT NULL")
              .select("customer_code", "month").distinct())
    first = active.groupBy("customer_code").agg(F.min("month").alias("cohort"))
    counts = (active.join(first, "customer_code")
              .groupBy("cohort", (_month_number("month") - _month_number("cohort")).alias("months_since"))
              .agg(F.count("*").alias("n_active")))
    # Every customer is active in the month of its first purchase.
    sizes = counts.where("months_since = 0").select("cohort", F.col("n_active").alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_since", "n_active", "cohort_size",
                                               (F.col("n_active") / F.col("cohort_size")).alias("share"))


def sales_trend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amount per institution beside the month before, the same month last year and the year to date.

    Windows run over the monthly totals, so each holds one row per month.
    """
    totals = (_dated_sales(spark, data_dir).groupBy("institution_code", "month")
              .agg(F.sum("amount").cast("bigint").alias("total_mny")).withColumn("_m", _month_number("month")))
    by_month = Window.partitionBy("institution_code").orderBy("_m")
    this_year = Window.partitionBy("institution_code", F.year("month")).orderBy("_m")
    return totals.select(
        "institution_code", "month", "total_mny",
        F.sum("total_mny").over(by_month.rangeBetween(-1, -1)).alias("previous_mny"),
        F.sum("total_mny").over(by_month.rangeBetween(-12, -12)).alias("last_year_mny"),
        F.sum("total_mny").over(this_year).alias("year_to_date_mny"))


def sales_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every sale with the period in which it was valid."""
    order = ["created_at", "amount", "quantity", "dr", *SALES_STRING_COLUMNS]
    versions = (read_table(spark, data_dir, "erp_saleinfo").groupBy("sale_id", "ts")
                .agg(F.max(F.struct(*order)).alias("_row")).select("sale_id", "ts", "_row.*"))
    by_sale = Window.partitionBy("sale_id").orderBy(F.col("ts").asc_nulls_first())
    kept = [c for c in SALES_COLUMNS if c not in ("sale_id", "ts")]
    return versions.select("sale_id", F.row_number().over(by_sale).alias("version_no"), F.col("ts").alias("valid_from"),
                           F.lead("ts").over(by_sale).alias("valid_to"), *kept)


_KEPT = ", ".join(c for c in SALES_COLUMNS if c not in ("sale_id", "ts"))
_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", "amount", "quantity", "dr", *SALES_STRING_COLUMNS])

SALES_VERSION_HISTORY_SQL = f"""
WITH picked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id, ts ORDER BY {_NEWEST}) AS pick FROM erp_saleinfo)
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version_no, ts AS valid_from, lead(ts) OVER w AS valid_to, {_KEPT}
FROM picked WHERE pick = 1 WINDOW w AS (PARTITION BY sale_id ORDER BY ts ASC NULLS FIRST)
"""
