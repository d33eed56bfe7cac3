"""Date-cleaning jobs over the mixed-style ``sale_date`` column.

Detection, parsing, reformatting, shifting, calendar enrichment and record ageing
are all single-pass projections built from native expressions
(``tableworks.functions.dates``); only the profile aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import (
    DASH_STYLES, HAN_STYLES, SLASH_STYLES, STYLES, WEEKDAY_CN, WEEKDAY_EN, WEEKDAY_SHORT, age_label,
    date_style, format_in_style, parse_date_text, weekday_name, weekday_number)
from tableworks.operators.keyed import current_sales
from tableworks.operators.metrics import sales_totals
from tableworks.plans.sales import CURRENT_SALES_SQL, sales
from tableworks.session import checkpointed, run_folder

SHIFT_UNITS = {"year": "YEAR", "month": "MONTH", "day": "DAY",
               "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def profile_dates(df: DataFrame, col: str) -> DataFrame:
    """(style, is_date, n, min_value, max_value): one row per style found plus one
    row (style NULL) for NULLs and non-dates."""
    raw = F.col(col)
    parsed = parse_date_text(raw)
    style = F.when(parsed.isNotNull(), date_style(raw))
    tagged = df.select(style.alias("style"), parsed.alias("parsed"))
    return tagged.groupBy("style").agg(
        F.count(F.lit(1)).alias("n"), F.min("parsed").alias("min_value"),
        F.max("parsed").alias("max_value")) \
        .select("style", F.col("style").isNotNull().alias("is_date"), "n", "min_value", "max_value")


def normalize_dates(df: DataFrame, col: str, keep: list[str], pattern: str | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: rows gain ``parsed``; rejects are rows whose non-NULL
    value did not parse."""
    rows = df.select(*keep, col, parse_date_text(F.col(col), pattern).alias("parsed"))
    rejects = rows.where(F.col(col).isNotNull() & F.col("parsed").isNull()) \
        .select(*keep, col, F.lit("not_a_date").alias("reason"))
    return rows, rejects


def sale_date_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Styles found in sale_date with their counts and parsed ranges."""
    return profile_dates(sales(spark, data_dir, spread=True).select("sale_date"), "sale_date")


def sale_date_normalize_job(spark: SparkSession, data_dir: str, pattern: str | None = None,
                            rejects_path: str | None = None) -> DataFrame:
    """sale_date parsed into a timestamp; unparsable non-NULL values are written to rejects."""
    rows, rejects = normalize_dates(sales(spark, data_dir, spread=True), "sale_date", ["sale_id"], pattern)
    rows = checkpointed(rows)
    rejects = rows.where(F.col("sale_date").isNotNull() & F.col("parsed").isNull()) \
        .select("sale_id", "sale_date", F.lit("not_a_date").alias("reason"))
    rejects.write.mode("overwrite").parquet(rejects_path or run_folder(spark, "sale_date_rejects"))
    return rows.select("sale_id", "sale_date", "parsed")


def sale_date_reformat_job(spark: SparkSession, data_dir: str,
                           to_style: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """sale_date rewritten in one target style, NULL when it does not parse."""
    if to_style not in STYLES:
        raise ValueError(f"unknown style {to_style!r}")
    parsed = parse_date_text(F.col("sale_date"))
    return sales(spark, data_dir, spread=True).select(
        "sale_id", "sale_date", format_in_style(parsed, to_style).alias("formatted"))


def sale_date_shift_job(spark: SparkSession, data_dir: str, unit: str = "month",
                        amount: int = 1) -> DataFrame:
    """Add a signed amount of a unit to each date, written back in its own style.

    ``timestampadd`` clamps month ends for years and months and keeps the time of day.
    """
    if unit not in SHIFT_UNITS:
        raise ValueError(f"unit must be one of {sorted(SHIFT_UNITS)}")
    raw = F.col("sale_date")
    staged = sales(spark, data_dir, spread=True).select(
        "sale_id", "sale_date", parse_date_text(raw).alias("_parsed"), date_style(raw).alias("_style"))
    shifted = F.expr(f"timestampadd({SHIFT_UNITS[unit]}, {int(amount)}, _parsed)")
    return staged.select(
        "sale_id", "sale_date",
        F.when(F.col("_parsed").isNotNull(), format_in_style(shifted, F.col("_style"))).alias("shifted"))


def sale_date_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and weekday names of each parsed sale date."""
    p = parse_date_text(F.col("sale_date"))
    return sales(spark, data_dir, spread=True).select(
        "sale_id",
        F.year(p).alias("year"), F.month(p).alias("month"), F.dayofmonth(p).alias("day"),
        F.hour(p).alias("hour"), F.minute(p).alias("minute"), F.second(p).alias("second"),
        weekday_number(p).alias("weekday"),
        weekday_name(p, WEEKDAY_EN).alias("weekday_en"),
        weekday_name(p, WEEKDAY_SHORT).alias("weekday_short"),
        weekday_name(p, WEEKDAY_CN).alias("weekday_cn"))


def sale_record_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between sale date and record creation, with an age label."""
    start = parse_date_text(F.col("sale_date")).cast("date")
    end = F.col("created_at").cast("date")
    days = F.abs(F.datediff(end, start)).cast("int")
    return sales(spark, data_dir, spread=True).select("sale_id", days.alias("days"), age_label(days).alias("age_label"))


def sales_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sums of current sales per calendar day of the parsed sale date."""
    cur = current_sales(sales(spark, data_dir, spread=True))
    day = parse_date_text(F.col("sale_date")).cast("date").alias("sale_day")
    return sales_totals(cur.select(day, "quantity", "amount"), ["sale_day"], with_count=True) \
        .select("sale_day", "n_sales", "total_num", "total_mny")


def sales_weekday_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount of current sales per weekday (1 Monday .. 7 Sunday)."""
    cur = current_sales(sales(spark, data_dir, spread=True))
    parsed = parse_date_text(F.col("sale_date"))
    keyed = cur.select(weekday_number(parsed).alias("weekday"),
                       weekday_name(parsed, WEEKDAY_CN).alias("weekday_cn"), "amount")
    return keyed.groupBy("weekday", "weekday_cn").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum(F.col("amount").cast("bigint")).alias("total_mny"))



# DuckDB statements for the date jobs.  The parse is restated with RE2
# and try_strptime; style names map to strftime patterns by a fixed rule.

def _strftime_pattern(style: str) -> str:
    return (style.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
            .replace("HH", "%H").replace("mm", "%M").replace("ss", "%S"))


_SHAPE_RE2 = (r"[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?)?"
              r"|/[0-9]{1,2}(?:/[0-9]{1,2}(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?)?"
              r"|年[0-9]{1,2}月(?:[0-9]{1,2}日(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?)?)")

_STYLE_BY_KEY = "\n".join(
    f"      WHEN '{sep}{n}' THEN '{style}'"
    for sep, family in (("-", DASH_STYLES), ("/", SLASH_STYLES), ("年", HAN_STYLES))
    for n, style in zip((2, 3, 5, 6), family))

_FORMAT_BY_STYLE = "\n".join(f"      WHEN '{s}' THEN strftime(x, '{_strftime_pattern(s)}')" for s in STYLES)

def parsed_dates_sql(source: str) -> str:
    """Rows of ``source`` (a table or subquery) with ``parsed`` and ``style`` added."""
    return _PARSED_TEMPLATE.replace("__SOURCE__", source)


_PARSED_TEMPLATE = f"""
SELECT *, CASE WHEN parsed IS NOT NULL THEN CASE style_key
{_STYLE_BY_KEY}
    END END AS style
FROM (
  SELECT *,
         CASE WHEN shape_ok AND coalesce(TRY_CAST(g[5] AS INT), 0) <= 59
                   AND coalesce(TRY_CAST(g[6] AS INT), 0) <= 59
              THEN try_strptime(printf('%s-%s-%s %s:%s:%s', g[1], g[2], coalesce(g[3], '1'), coalesce(g[4], '0'),
                                       coalesce(g[5], '0'), coalesce(g[6], '0')), '%Y-%m-%d %H:%M:%S') END AS parsed,
         substr(sale_date, 5, 1) || len(g) AS style_key
  FROM (SELECT *, regexp_extract_all(sale_date, '[0-9]+') AS g,
               regexp_full_match(sale_date, '{_SHAPE_RE2}') AS shape_ok
        FROM __SOURCE__))
"""

PARSED_DATES_SQL = parsed_dates_sql("erp_saleinfo")


SALE_DATE_PROFILE_SQL = f"""
SELECT style, style IS NOT NULL AS is_date, count(*) AS n, min(parsed) AS min_value, max(parsed) AS max_value
FROM ({PARSED_DATES_SQL}) GROUP BY style
"""

SALE_DATE_NORMALIZE_SQL = f"SELECT sale_id, sale_date, parsed FROM ({PARSED_DATES_SQL})"

SALE_DATE_REFORMAT_SQL = f"""
SELECT sale_id, sale_date, strftime(parsed, '%Y-%m-%d %H:%M:%S') AS formatted FROM ({PARSED_DATES_SQL})
"""

SALE_DATE_SHIFT_SQL = f"""
SELECT sale_id, sale_date, CASE style
{_FORMAT_BY_STYLE.replace("strftime(x,", "strftime(parsed + INTERVAL 1 MONTH,")}
  END AS shifted
FROM ({PARSED_DATES_SQL})
"""

SALE_DATE_CALENDAR_SQL = f"""
SELECT sale_id, year(parsed) AS year, month(parsed) AS month, day(parsed) AS day, hour(parsed) AS hour,
       minute(parsed) AS minute, second(parsed) AS second, isodow(parsed) AS weekday,
       {"CASE isodow(parsed) " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(WEEKDAY_EN, 1)) + " END"}
         AS weekday_en,
       {"CASE isodow(parsed) " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(WEEKDAY_SHORT, 1)) + " END"}
         AS weekday_short,
       {"CASE isodow(parsed) " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(WEEKDAY_CN, 1)) + " END"}
         AS weekday_cn
FROM ({PARSED_DATES_SQL})
"""

SALE_RECORD_AGE_SQL = f"""
SELECT sale_id, days,
       CASE WHEN days IS NOT NULL THEN
         CASE WHEN days // 365 > 0 THEN (days // 365) || '岁' ELSE '' END
         || CASE WHEN (days % 365) // 30 > 0 THEN ((days % 365) // 30) || '个月' ELSE '' END
         || ((days % 365) % 31) || '天' END AS age_label
FROM (SELECT sale_id, CAST(abs(date_diff('day', CAST(parsed AS DATE), CAST(created_at AS DATE))) AS INT) AS days
      FROM ({PARSED_DATES_SQL}))
"""

SALES_DAILY_TOTALS_SQL = f"""
SELECT CAST(parsed AS DATE) AS sale_day, count(*) AS n_sales,
       CAST(sum(quantity) AS BIGINT) AS total_num, CAST(sum(amount) AS BIGINT) AS total_mny
FROM ({parsed_dates_sql(f"({CURRENT_SALES_SQL})")}) GROUP BY 1
"""

SALES_WEEKDAY_TOTALS_SQL = f"""
SELECT isodow(parsed) AS weekday,
       {"CASE isodow(parsed) " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(WEEKDAY_CN, 1)) + " END"}
         AS weekday_cn,
       count(*) AS n_sales, CAST(sum(amount) AS BIGINT) AS total_mny
FROM ({parsed_dates_sql(f"({CURRENT_SALES_SQL})")}) GROUP BY 1, 2
"""
