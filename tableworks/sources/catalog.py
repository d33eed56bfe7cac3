"""Named tables laid out as ``<data_dir>/<name>.parquet``.

The jobs of this library read their inputs from a folder of Parquet tables; the
folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of the sales source table; "table order" in tie-breaks means this order.
SALES_COLUMNS = [
    "sale_id", "sale_year", "sale_month", "sale_date", "institution_code",
    "customer_code", "product_code", "brand", "product_level", "city_code",
    "province_code", "quantity", "amount", "ts", "created_at", "dr",
]
# The 15 columns an extract carries (everything but dr), in landing-file order.
EXTRACT_COLUMNS = SALES_COLUMNS[:15]
SALES_STRING_COLUMNS = SALES_COLUMNS[1:11]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Scan one named Parquet table; filters and projections push into the scan.

    A file holding one large row group is read by a single task, leaving every
    other core idle for heavy per-row work that follows (parsing, regexes).  Jobs
    doing such work pass ``spread``: a narrow scan is then round-robin
    repartitioned to the session's default parallelism.  Large inputs already scan
    in at least that many splits and are left alone, so the extra exchange never
    appears at scale.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_narrow_scan(spark, df) if spread else df


def spread_narrow_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
