"""Basket mining jobs: frequent item sets, association rules and the products
bought together by one customer on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.operators.keyed import current_sales
from tableworks.operators.mining import (
    association_rules, baskets_from_lines, fit_itemsets, frequent_itemsets, recommend)
from tableworks.plans.sales import sales
from tableworks.sources.catalog import read_table


def basket_frequent_itemsets_job(spark: SparkSession, data_dir: str, min_support: float = 0.3,
                                 min_size: int = 2) -> DataFrame:
    """Item sets of at least ``min_size`` products found in at least min_support of baskets."""
    baskets = baskets_from_lines(read_table(spark, data_dir, "basket_lines"))
    return frequent_itemsets(fit_itemsets(baskets, min_support), min_size)


def basket_association_rules_job(spark: SparkSession, data_dir: str, min_support: float = 0.3,
                                 min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules from the frequent basket item sets."""
    baskets = baskets_from_lines(read_table(spark, data_dir, "basket_lines"))
    return association_rules(fit_itemsets(baskets, min_support, min_confidence), min_confidence)


def basket_recommendations_job(spark: SparkSession, data_dir: str, min_support: float = 0.3,
                               min_confidence: float = 0.5) -> DataFrame:
    """Per basket, the products it lacks that rules over all baskets suggest, with the best confidence."""
    baskets = baskets_from_lines(read_table(spark, data_dir, "basket_lines").select("basket_id", "line"))
    model = fit_itemsets(baskets, min_support, min_confidence)
    return recommend(baskets, model, association_rules(model, min_confidence))


def customer_day_baskets(current: DataFrame) -> DataFrame:
    """One basket per (customer_code, sale day) of the parsed sale date: the distinct
    non-NULL product codes (possibly none)."""
    day = parse_date_text(F.col("sale_date")).cast("date")
    keyed = current.select("customer_code", day.alias("sale_day"), "product_code") \
        .where(F.col("customer_code").isNotNull() & F.col("sale_day").isNotNull())
    return keyed.groupBy("customer_code", "sale_day").agg(F.collect_set("product_code").alias("items"))


def sales_product_itemsets_job(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets bought together by one customer on one day in the current sales."""
    baskets = customer_day_baskets(current_sales(sales(spark, data_dir, spread=True))).select("items")
    return frequent_itemsets(fit_itemsets(baskets, min_support), 2)
