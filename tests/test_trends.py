"""Retention, trend and version jobs against SQL and plain Python."""

from collections import defaultdict

from tableworks.plans import matrices, trends
from tests.helpers import assert_same_rows, duck_rows


def test_versions_match_sql(spark, sf01):
    assert_same_rows(trends.sales_version_history_job(spark, sf01),
                     duck_rows(sf01, trends.SALES_VERSION_HISTORY_SQL, ["erp_saleinfo"]))


def test_columns_stack_matches_sql(spark, sf001):
    assert_same_rows(matrices.matrix_stack_columns_job(spark, sf001),
                     duck_rows(sf001, matrices.MATRIX_STACK_COLUMNS_SQL, ["matrix_cells"]))


def test_trends_and_cohorts_match_plain_python(spark, sf001):
    sales = trends._dated_sales(spark, sf001).select("institution_code", "customer_code", "month", "amount").collect()
    totals, months = {}, defaultdict(set)
    for s in sales:
        key = (s.institution_code, s.month)
        known = totals.setdefault(key, None)
        totals[key] = known if s.amount is None else (known or 0) + s.amount
        if s.customer_code is not None:
            months[s.customer_code].add(s.month)
    report = {(r.institution_code, r.month): r for r in trends.sales_trend_report_job(spark, sf001).collect()}
    assert report.keys() == totals.keys()
    for (code, month), row in report.items():
        before = month.replace(year=month.year - (month.month == 1), month=(month.month - 2) % 12 + 1)
        year = [v for (c, m), v in totals.items() if c == code and m.year == month.year and m <= month and v is not None]
        assert (row.total_mny, row.previous_mny, row.last_year_mny, row.year_to_date_mny) == (
            totals[code, month], totals.get((code, before)), totals.get((code, month.replace(year=month.year - 1))),
            sum(year) if year else None)
    active, sizes = defaultdict(int), defaultdict(int)
    for seen in months.values():
        first = min(seen)
        sizes[first] += 1
        for m in seen:
            active[first, (m.year - first.year) * 12 + m.month - first.month] += 1
    got = {(r.cohort, r.months_since): (r.n_active, r.cohort_size) for r in trends.customer_retention_job(spark, sf001).collect()}
    assert got == {k: (n, sizes[k[0]]) for k, n in active.items()}
