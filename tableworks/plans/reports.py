"""Operational reports over rejected input: what the loaders and the order stream
refused, and why, so data owners can fix the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.operators.keyed import current_sales
from tableworks.plans.dates import parsed_dates_sql
from tableworks.plans.sales import CURRENT_SALES_SQL
from tableworks.sources.catalog import read_table
from tableworks.sources.landing import parse_landing_lines
from tableworks.streaming.orders import DEDUP_KEYS, decode_orders


def order_reject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_day, reason, n): distinct order-topic messages that are not orders,
    per broker day and reject reason."""
    messages = read_table(spark, data_dir, "order_messages").dropDuplicates(DEDUP_KEYS)
    rejected = decode_orders(messages).where(F.col("reason").isNotNull())
    return rejected.groupBy(F.to_date("msg_time").alias("msg_day"), "reason").agg(
        F.count(F.lit(1)).alias("n"))


def landing_reject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, reason, n): landing lines that cannot be loaded, per file and reason."""
    parsed = parse_landing_lines(read_table(spark, data_dir, "landed_lines", spread=True))
    return parsed.where(F.col("reason").isNotNull()).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n"))


def sales_late_rows_job(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """(institution_code, n_late, max_days_late): current sales whose record was
    created more than ``min_days`` calendar days after the parsed sale date, per
    institution (NULL institution its own group).  Late rows are missed by an
    extract that trusts creation time, so they show where to widen the look-back."""
    cur = current_sales(read_table(spark, data_dir, "erp_saleinfo", spread=True))
    lag = F.datediff(F.col("created_at").cast("date"), parse_date_text(F.col("sale_date")).cast("date"))
    late = cur.select("institution_code", lag.alias("days_late")).where(F.col("days_late") > min_days)
    return late.groupBy("institution_code").agg(F.count(F.lit(1)).alias("n_late"),
                                                F.max("days_late").alias("max_days_late"))


# DuckDB statement of the late-row report at the default of 30 days.
SALES_LATE_ROWS_SQL = f"""
SELECT institution_code, count(*) AS n_late, max(days_late) AS max_days_late
FROM (SELECT institution_code, date_diff('day', CAST(parsed AS DATE), CAST(created_at AS DATE)) AS days_late
      FROM ({parsed_dates_sql(f"({CURRENT_SALES_SQL})")}))
WHERE days_late > 30
GROUP BY institution_code
"""
