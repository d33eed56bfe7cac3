"""Sales metric and profiling jobs over the ERP sales table.

Each ``*_job(spark, data_dir, ...)`` reads ``erp_saleinfo`` from ``data_dir`` and
returns its result as a DataFrame.  Jobs with a storage step (keyed tables,
bucketed tables, compacted copies) write under the session's shared work folder
and return the stored table as read back.

"Current sales" means one row per sale_id: the version with the latest ts, ties
broken by created_at, amount, quantity, dr and the string columns (NULL lowest).
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.keyed import current_sales
from tableworks.operators.metrics import distinct_profile, null_profile, sales_totals, top_k
from tableworks.operators.relational import map_fields, preview, query_views, range_scan, select_where
from tableworks.session import run_folder
from tableworks.sources.catalog import SALES_COLUMNS, read_table, table_path
from tableworks.sources.files import read_parquet_glob, write_bucketed, write_parquet
from tableworks.sources.tables import upsert_keyed

log = logging.getLogger(__name__)

MONTHLY_KEYS = ["institution_code", "sale_year", "sale_month", "product_code", "product_level"]


def sales(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """The sales source; ``spread`` for jobs with heavy per-row work."""
    return read_table(spark, data_dir, "erp_saleinfo", spread=spread)


def monthly_metrics(current: DataFrame, after_year: str = "2016") -> DataFrame:
    """Quantity and amount sums of sales after ``after_year`` (string compare) by
    institution, year, month, product and level."""
    recent = current.where(F.col("sale_year") > F.lit(after_year))
    return sales_totals(recent, MONTHLY_KEYS)


def sales_monthly_metrics_job(spark: SparkSession, data_dir: str, after_year: str = "2016",
                              table_root: str | None = None) -> DataFrame:
    """Flagship: monthly metrics of current sales, upserted into a table keyed on the
    five group columns.

    Plan: scan -> partial max(struct) per sale_id -> shuffle on sale_id -> final
    max -> year filter -> partial sums -> shuffle on the five keys -> final sums.
    Two shuffles in all, both after map-side combining.
    """
    metrics = monthly_metrics(current_sales(sales(spark, data_dir)), after_year)
    root = table_root or run_folder(spark, "sales_monthly_metrics")
    return upsert_keyed(metrics, spark, root, MONTHLY_KEYS, changes_unique=True)


def sales_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and amount per product code over every row as given."""
    return sales_totals(sales(spark, data_dir).select("product_code", "quantity", "amount"),
                        ["product_code"])


def sales_by_institution_year_job(spark: SparkSession, data_dir: str, buckets: int = 10,
                                  table: str = "sales_by_institution_year",
                                  path: str | None = None) -> DataFrame:
    """Sums of current sales by (sale_year, institution_code), saved as a table
    bucketed on that composite key, replacing an older one."""
    totals = sales_totals(current_sales(sales(spark, data_dir)), ["sale_year", "institution_code"])
    location = path or run_folder(spark, "sales_by_institution_year")
    return write_bucketed(spark, totals, table, location, ["sale_year", "institution_code"], buckets)


def sales_top_products_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` product codes by total amount of current sales."""
    cur = current_sales(sales(spark, data_dir)).where(F.col("product_code").isNotNull())
    totals = cur.groupBy("product_code").agg(F.sum(F.col("amount").cast("bigint")).alias("total_mny"))
    ranked = top_k(totals, [F.col("total_mny").desc_nulls_last(), F.col("product_code").asc()], k)
    return ranked.select("rank", "product_code", "total_mny")


def sales_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULL count of every column, from one scan."""
    return null_profile(sales(spark, data_dir))


def sales_distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows against distinct whole rows; the data is left as it is."""
    return distinct_profile(sales(spark, data_dir))


def sales_filter_project_job(spark: SparkSession, data_dir: str, min_quantity: int = 300,
                             after_year: str = "2016") -> DataFrame:
    """Rows with quantity above ``min_quantity`` and year after ``after_year``.

    Both predicates and the six-column projection reach the Parquet scan.
    """
    pred = (F.col("quantity") > F.lit(min_quantity)) & (F.col("sale_year") > F.lit(after_year))
    return select_where(sales(spark, data_dir),
                        ["sale_id", "sale_year", "institution_code", "product_code", "quantity", "amount"],
                        pred)


def sales_key_range_scan_job(spark: SparkSession, data_dir: str, lower: str = "1001A00000000500",
                             upper: str | None = "1001A00000001000") -> DataFrame:
    """Rows with ``lower <= sale_id < upper`` (binary string order), pushed to the scan."""
    return range_scan(sales(spark, data_dir), "sale_id", lower, upper,
                      ["sale_id", "product_code", "quantity", "amount", "ts"])


DEFAULT_FIELD_MAPPING = {
    "sale_id": "pk", "institution_code": "org_code", "product_code": "inventory_code",
    "quantity": "nnum", "amount": "nmny",
}


def sales_field_mapping_job(spark: SparkSession, data_dir: str,
                            mapping: dict[str, str] | None = None) -> DataFrame:
    """Mapped columns only, renamed by the source-to-target mapping, values unchanged."""
    return map_fields(sales(spark, data_dir), mapping or DEFAULT_FIELD_MAPPING)


def sales_preview_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows by sale_id, ts, created_at, then the other columns (NULL first)."""
    rest = [c for c in SALES_COLUMNS if c not in ("sale_id", "ts", "created_at")]
    order = [F.col(c).asc_nulls_first() for c in ["sale_id", "ts", "created_at"] + rest]
    return preview(sales(spark, data_dir), n, order)


DEFAULT_VIEW_SQL = (
    "SELECT sale_year, count(*) AS n_rows, sum(quantity) AS total_num, sum(amount) AS total_mny "
    "FROM sales GROUP BY sale_year")


def sales_sql_view_job(spark: SparkSession, data_dir: str, sql: str = DEFAULT_VIEW_SQL,
                       view: str = "sales", cache: bool = False) -> DataFrame:
    """Register the sales table as ``view`` (optionally cached) and run ``sql`` over it."""
    return query_views(spark, sql, cache=cache, **{view: sales(spark, data_dir)})


def keyed_table_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the keyed sales table (one row per distinct sale_id), timed.

    Counting distinct keys needs only the key column, so the scan reads one column.
    The elapsed time of the scan is logged.
    """
    keys = sales(spark, data_dir).select("sale_id").where(F.col("sale_id").isNotNull()).distinct()
    counted = keys.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    start = time.perf_counter()
    n = counted.first()["n_rows"]
    log.warning("keyed table scan: %d rows in %.3f s", n, time.perf_counter() - start)
    return spark.createDataFrame([(n,)], "n_rows bigint")


def parquet_glob_count_job(spark: SparkSession, data_dir: str, glob: str | None = None) -> DataFrame:
    """Row count and column count of the Parquet files a glob matches; prints the schema."""
    df = read_parquet_glob(spark, glob or table_path(data_dir, "erp_saleinfo"))
    df.printSchema()
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")) \
        .withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def parquet_compact_write_job(spark: SparkSession, data_dir: str, target: str | None = None,
                              num_files: int = 1) -> DataFrame:
    """Rewrite the sales table into ``target`` as ``num_files`` Parquet files."""
    path = target or run_folder(spark, "parquet_compact_write")
    write_parquet(sales(spark, data_dir), path, num_files=num_files, mode="overwrite")
    return spark.read.parquet(path)


# DuckDB statements (tables as views under their names) of what the
# jobs above return; the test suite compares each job with its statement.

CURRENT_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY ts DESC NULLS LAST, created_at DESC NULLS LAST, amount DESC NULLS LAST,
             quantity DESC NULLS LAST, dr DESC NULLS LAST, sale_year DESC NULLS LAST,
             sale_month DESC NULLS LAST, sale_date DESC NULLS LAST,
             institution_code DESC NULLS LAST, customer_code DESC NULLS LAST,
             product_code DESC NULLS LAST, brand DESC NULLS LAST,
             product_level DESC NULLS LAST, city_code DESC NULLS LAST,
             province_code DESC NULLS LAST) AS rn
  FROM erp_saleinfo) WHERE rn = 1
"""

MONTHLY_METRICS_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT institution_code, sale_year, sale_month, product_code, product_level,
       CAST(sum(quantity) AS BIGINT) AS total_num, CAST(sum(amount) AS BIGINT) AS total_mny
FROM cur WHERE sale_year > '2016'
GROUP BY institution_code, sale_year, sale_month, product_code, product_level
"""

SALES_BY_PRODUCT_SQL = """
SELECT product_code, CAST(sum(quantity) AS BIGINT) AS total_num, CAST(sum(amount) AS BIGINT) AS total_mny
FROM erp_saleinfo GROUP BY product_code
"""

SALES_BY_INSTITUTION_YEAR_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT sale_year, institution_code,
       CAST(sum(quantity) AS BIGINT) AS total_num, CAST(sum(amount) AS BIGINT) AS total_mny
FROM cur GROUP BY sale_year, institution_code
"""

CURRENT_PRODUCT_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT product_code, CAST(sum(quantity) AS BIGINT) AS total_num, CAST(sum(amount) AS BIGINT) AS total_mny
FROM cur GROUP BY product_code
"""

TOP_PRODUCTS_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
t AS (SELECT product_code, CAST(sum(amount) AS BIGINT) AS total_mny FROM cur
      WHERE product_code IS NOT NULL GROUP BY product_code)
SELECT CAST(row_number() OVER (ORDER BY total_mny DESC NULLS LAST, product_code) AS INTEGER) AS rank,
       product_code, total_mny
FROM t ORDER BY rank LIMIT 10
"""

NULL_PROFILE_SQL = """
SELECT column_name, n_rows, n_nulls FROM (
  SELECT count(*) AS n_rows,
""" + ",\n".join(f"    CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in SALES_COLUMNS) + """
  FROM erp_saleinfo)
UNPIVOT (n_nulls FOR column_name IN (""" + ", ".join(SALES_COLUMNS) + """))
"""

DISTINCT_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM erp_saleinfo)) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_saleinfo)) AS BIGINT) AS n_duplicates
FROM erp_saleinfo
"""

FILTER_PROJECT_SQL = """
SELECT sale_id, sale_year, institution_code, product_code, quantity, amount
FROM erp_saleinfo WHERE quantity > 300 AND sale_year > '2016'
"""

KEY_RANGE_SCAN_SQL = """
SELECT sale_id, product_code, quantity, amount, ts FROM erp_saleinfo
WHERE sale_id >= '1001A00000000500' AND sale_id < '1001A00000001000'
"""

FIELD_MAPPING_SQL = """
SELECT sale_id AS pk, institution_code AS org_code, product_code AS inventory_code,
       quantity AS nnum, amount AS nmny FROM erp_saleinfo
"""

PREVIEW_SQL = """
SELECT * FROM erp_saleinfo
ORDER BY sale_id NULLS FIRST, ts NULLS FIRST, created_at NULLS FIRST, sale_year NULLS FIRST,
         sale_month NULLS FIRST, sale_date NULLS FIRST, institution_code NULLS FIRST,
         customer_code NULLS FIRST, product_code NULLS FIRST, brand NULLS FIRST,
         product_level NULLS FIRST, city_code NULLS FIRST, province_code NULLS FIRST,
         quantity NULLS FIRST, amount NULLS FIRST, dr NULLS FIRST
LIMIT 20
"""

KEYED_COUNT_SQL = "SELECT CAST(count(DISTINCT sale_id) AS BIGINT) AS n_rows FROM erp_saleinfo"

GLOB_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(16 AS INTEGER) AS n_columns FROM erp_saleinfo"

WHOLE_TABLE_SQL = "SELECT * FROM erp_saleinfo"
