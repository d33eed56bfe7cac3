"""Date-cleaning jobs against an independent Python parser of the same styles."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.plans import dates as jobs
from tableworks.plans import sales as sales_jobs
from tests.helpers import assert_same_rows, duck_rows
from tests.independent_dates import add_months, parse, render

WEEK_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEK_SHORT = ["Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun."]
WEEK_CN = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, pq.read_table(os.path.join(d, "erp_saleinfo.parquet")).to_pylist()


def test_profile(spark, case):
    d, rows = case
    groups = defaultdict(list)
    for r in rows:
        ts, style = parse(r["sale_date"])
        groups[style].append(ts)
    exp = Counter((s, s is not None, len(v), min(v) if s else None, max(v) if s else None)
                  for s, v in groups.items())
    assert_same_rows(jobs.sale_date_profile_job(spark, d), exp)


def test_normalize_reformat_shift_calendar_age(spark, case):
    d, rows = case
    assert_same_rows(jobs.sale_date_normalize_job(spark, d),
                     Counter((r["sale_id"], r["sale_date"], parse(r["sale_date"])[0]) for r in rows))
    fmt = Counter()
    shifted = Counter()
    cal = Counter()
    age = Counter()
    for r in rows:
        ts, style = parse(r["sale_date"])
        fmt[(r["sale_id"], r["sale_date"], render(ts, "yyyy-MM-dd HH:mm:ss") if ts else None)] += 1
        shifted[(r["sale_id"], r["sale_date"], render(add_months(ts, 1), style) if ts else None)] += 1
        if ts:
            wd = ts.weekday()
            cal[(r["sale_id"], ts.year, ts.month, ts.day, ts.hour, ts.minute, ts.second, wd + 1,
                 WEEK_EN[wd], WEEK_SHORT[wd], WEEK_CN[wd])] += 1
        else:
            cal[(r["sale_id"],) + (None,) * 10] += 1
        if ts and r["created_at"]:
            days = abs((r["created_at"].date() - ts.date()).days)
            y, m, dd = days // 365, (days % 365) // 30, (days % 365) % 31
            label = (f"{y}岁" if y else "") + (f"{m}个月" if m else "") + f"{dd}天"
            age[(r["sale_id"], days, label)] += 1
        else:
            age[(r["sale_id"], None, None)] += 1
    assert_same_rows(jobs.sale_date_reformat_job(spark, d), fmt)
    assert_same_rows(jobs.sale_date_shift_job(spark, d), shifted)
    assert_same_rows(jobs.sale_date_calendar_job(spark, d), cal)
    assert_same_rows(jobs.sale_record_age_job(spark, d), age)


def test_daily_and_weekday_totals(spark, case):
    d, _ = case
    cur = duck_rows(d, f"SELECT sale_date, quantity, amount FROM ({sales_jobs.CURRENT_SALES_SQL})", ["erp_saleinfo"])
    daily = defaultdict(lambda: [0, None, None])
    weekly = defaultdict(lambda: [0, None])
    for (sale_date, q, a), n in cur.items():
        ts, _ = parse(sale_date)
        day = ts.date() if ts else None
        for _ in range(n):
            e = daily[day]
            e[0] += 1
            e[1] = q if e[1] is None else (e[1] + q if q is not None else e[1])
            e[2] = a if e[2] is None else (e[2] + a if a is not None else e[2])
            wd = ts.weekday() + 1 if ts else None
            w = weekly[wd]
            w[0] += 1
            w[1] = a if w[1] is None else (w[1] + a if a is not None else w[1])
    assert_same_rows(jobs.sales_daily_totals_job(spark, d),
                     Counter((k, v[0], v[1], v[2]) for k, v in daily.items()))
    assert_same_rows(jobs.sales_weekday_totals_job(spark, d),
                     Counter((k, WEEK_CN[k - 1] if k else None, v[0], v[1]) for k, v in weekly.items()))


@pytest.mark.parametrize("text,expected", [
    ("2019-5-7", dt.datetime(2019, 5, 7)), ("2019年05月", dt.datetime(2019, 5, 1)),
    ("2019-02-30", None), ("2019-05-07 x", None), ("10:20", None), ("2019-05-07\n", None),
    ("2019/01/31 10:11", dt.datetime(2019, 1, 31, 10, 11)), ("2019-05-07 24:00", None),
    ("2019-05-07 23:59:60", None), ("2019-05/07", None), ("１９９０-01-01", None),
])
def test_parse_cases(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_date_text(F.col("t")).alias("p")).first().p
    assert got == expected
    assert parse(text)[0] == expected
