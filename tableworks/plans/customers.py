"""What customers are worth, and which products they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.operators.keyed import current_sales
from tableworks.operators.metrics import top_k_per_group
from tableworks.operators.mining import common_groups
from tableworks.operators.ranking import quantile_scores
from tableworks.plans.dates import parsed_dates_sql
from tableworks.plans.sales import CURRENT_SALES_SQL, sales


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, scores from 1 to 5 for how recently, how often and for how much money it bought.

    A score compares the customer with all others: 1 + floor(5 x share of customers with a lower value).
    Sales without a customer or a readable date are left out.
    """
    day = parse_date_text(F.col("sale_date")).cast("date")
    totals = (current_sales(sales(spark, data_dir)).select("customer_code", day.alias("day"), "amount")
              .where("customer_code IS NOT NULL AND day IS NOT NULL").groupBy("customer_code")
              .agg(F.max("day").alias("last_day"), F.count("*").alias("n_sales"),
                   F.coalesce(F.sum("amount"), F.lit(0)).alias("total_mny")))
    return quantile_scores(totals, {"recency_score": F.unix_date("last_day"), "frequency_score": F.col("n_sales"),
                                    "money_score": F.col("total_mny")}, 5)


def similar_products_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products that share most of its customers.

    The similarity of two products is the share of the customers of either that bought both.
    """
    bought = (current_sales(sales(spark, data_dir)).select("customer_code", "product_code")
              .where("customer_code IS NOT NULL AND product_code IS NOT NULL"))
    pairs = common_groups(bought, "customer_code", "product_code")
    similarity = F.col("n_common") / (F.col("n_item") + F.col("n_other") - F.col("n_common"))
    order = [F.desc("similarity"), F.desc("n_common"), F.asc("other")]
    best = top_k_per_group(pairs.withColumn("similarity", similarity), ["item"], order, k)
    return best.select(F.col("item").alias("product_code"), "rank", F.col("other").alias("similar_code"),
                       "n_common", "similarity")


# DuckDB statements of what the jobs return.
CUSTOMER_VALUE_SCORES_SQL = f"""
WITH totals AS (
  SELECT customer_code, max(CAST(parsed AS DATE)) AS last_day, count(*) AS n_sales,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_mny
  FROM ({parsed_dates_sql(f"({CURRENT_SALES_SQL})")})
  WHERE customer_code IS NOT NULL AND parsed IS NOT NULL GROUP BY customer_code)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_mny) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM totals
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_code, product_code FROM ({CURRENT_SALES_SQL})
                WHERE customer_code IS NOT NULL AND product_code IS NOT NULL),
sizes AS (SELECT product_code, count(*) AS n FROM bought GROUP BY product_code),
pairs AS (SELECT a.product_code, b.product_code AS similar_code, count(*) AS n_common
          FROM bought a JOIN bought b ON a.customer_code = b.customer_code AND a.product_code <> b.product_code
          GROUP BY ALL),
scored AS (SELECT p.*, p.n_common / (s.n + t.n - p.n_common) AS similarity
           FROM pairs p JOIN sizes s ON s.product_code = p.product_code JOIN sizes t ON t.product_code = p.similar_code),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_code
                          ORDER BY similarity DESC, n_common DESC, similar_code) AS INTEGER) AS rank FROM scored)
SELECT product_code, rank, similar_code, n_common, similarity FROM ranked WHERE rank <= 10
"""
