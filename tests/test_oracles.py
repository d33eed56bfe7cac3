"""Jobs compared with the SQL statements kept beside them."""

from __future__ import annotations

import pytest

import os

from tableworks.plans import dates, loading, people, reports, streams, text
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("job,sql", [(people.people_parse_job, people.PEOPLE_PARSE_SQL),
                                     (people.people_age_bands_job, people.PEOPLE_AGE_BANDS_SQL)])
def test_people_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck_rows(odd, sql, ["people_lines"]))


ORDER_CASES = [
    (streams.order_message_decode_job, streams.ORDER_DECODE_SQL),
    (streams.order_batch_totals_job, streams.ORDER_BATCH_TOTALS_SQL),
    (streams.order_running_totals_job, streams.ORDER_RUNNING_TOTALS_SQL),
    (streams.order_latest_totals_job, streams.ORDER_LATEST_TOTALS_SQL),
    (streams.order_grand_total_job, streams.ORDER_GRAND_TOTAL_SQL),
    (streams.order_totals_job, streams.ORDER_TOTALS_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_jobs_match_sql(spark, data_root, scratch, folder):
    d = os.path.join(data_root, folder)
    for job, sql in ORDER_CASES:
        assert_same_rows(job(spark, d, root=os.path.join(scratch, job.__name__)),
                         duck_rows(d, sql, ["order_messages"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_time_totals_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(streams.order_event_time_totals_job(spark, d),
                     duck_rows(d, streams.ORDER_EVENT_TIME_SQL, ["timed_order_messages"]))


DATE_CASES = [
    (dates.sale_date_profile_job, dates.SALE_DATE_PROFILE_SQL),
    (dates.sale_date_normalize_job, dates.SALE_DATE_NORMALIZE_SQL),
    (dates.sale_date_reformat_job, dates.SALE_DATE_REFORMAT_SQL),
    (dates.sale_date_shift_job, dates.SALE_DATE_SHIFT_SQL),
    (dates.sale_date_calendar_job, dates.SALE_DATE_CALENDAR_SQL),
    (dates.sale_record_age_job, dates.SALE_RECORD_AGE_SQL),
    (dates.sales_daily_totals_job, dates.SALES_DAILY_TOTALS_SQL),
    (dates.sales_weekday_totals_job, dates.SALES_WEEKDAY_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", DATE_CASES, ids=[c[0].__name__ for c in DATE_CASES])
def test_date_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql, ["erp_saleinfo"]))


LOADING_CASES = [
    (loading.sales_bulk_load_job, loading.LOADED_SQL),
    (loading.sales_keyed_upsert_job, loading.KEYED_UPSERT_SQL),
    (loading.keyed_insert_job, loading.KEYED_INSERT_SQL),
    (loading.keyed_update_job, loading.KEYED_UPDATE_SQL),
    (loading.keyed_delete_job, loading.KEYED_DELETE_SQL),
    (loading.loaded_key_semi_join_job, loading.SEMI_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", LOADING_CASES, ids=[c[0].__name__ for c in LOADING_CASES])
def test_loading_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql, ["landed_lines", "erp_saleinfo"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_rows_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(reports.sales_late_rows_job(spark, d), duck_rows(d, reports.SALES_LATE_ROWS_SQL, ["erp_saleinfo"]))
