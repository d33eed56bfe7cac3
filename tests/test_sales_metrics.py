"""Sales metric jobs against DuckDB statements of the same results."""

from __future__ import annotations

import os

import pytest

from tableworks.plans import sales as jobs
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (jobs.sales_monthly_metrics_job, jobs.MONTHLY_METRICS_SQL),
    (jobs.sales_by_product_job, jobs.SALES_BY_PRODUCT_SQL),
    (jobs.sales_by_institution_year_job, jobs.SALES_BY_INSTITUTION_YEAR_SQL),
    (jobs.sales_top_products_job, jobs.TOP_PRODUCTS_SQL),
    (jobs.sales_null_profile_job, jobs.NULL_PROFILE_SQL),
    (jobs.sales_distinct_profile_job, jobs.DISTINCT_PROFILE_SQL),
    (jobs.sales_filter_project_job, jobs.FILTER_PROJECT_SQL),
    (jobs.sales_key_range_scan_job, jobs.KEY_RANGE_SCAN_SQL),
    (jobs.sales_field_mapping_job, jobs.FIELD_MAPPING_SQL),
    (jobs.sales_preview_job, jobs.PREVIEW_SQL),
    (jobs.keyed_table_count_job, jobs.KEYED_COUNT_SQL),
    (jobs.parquet_glob_count_job, jobs.GLOB_COUNT_SQL),
    (jobs.parquet_compact_write_job, jobs.WHOLE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck_rows(sf01, sql, ["erp_saleinfo"]))


def test_flagship_on_odd_rows(spark, data_root):
    """The odd-rows tables hold NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same_rows(jobs.sales_monthly_metrics_job(spark, odd),
                     duck_rows(odd, jobs.MONTHLY_METRICS_SQL, ["erp_saleinfo"]))
