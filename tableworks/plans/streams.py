"""Streaming jobs over the order topic, the sales records and the comment posts.

Each job starts its Structured Streaming query with an ``availableNow`` trigger
(drain what is there, then stop), waits for it, and returns the published result
read back as a batch DataFrame.  Run again with the same folder, a job resumes from
its checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.sales import MONTHLY_METRICS_SQL, sales
from tableworks.session import run_folder
from tableworks.streaming import orders as order_stream
from tableworks.streaming.sales import (
    KeyedStreamSinks, current_keyed_table, current_metrics, publish_messages, run_sales_metrics_stream,
    run_sales_upsert_stream, sales_messages)
from tableworks.streaming.sessions import current_sessions, run_session_stream
from tableworks.streaming.source import read_table_stream
from tableworks.streaming.words import current_word_counts, run_word_count_stream


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from None


def run_order_service_job(spark: SparkSession, data_dir: str, root: str | None = None) -> order_stream.OrderSinks:
    """Drain the order topic through the order-totals service; returns its sink folders."""
    sinks = order_stream.OrderSinks(root or run_folder(spark, "order_service"))
    messages = read_table_stream(spark, data_dir, "order_messages")
    _finish(order_stream.run_order_service(messages, sinks))
    return sinks


def order_message_decode_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accepted order messages as (topic, msg_partition, msg_offset, msg_time, id, price)."""
    sinks = run_order_service_job(spark, data_dir, root)
    return order_stream.current_orders(spark, sinks)


def order_batch_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Order count and revenue per product and five-second window."""
    sinks = run_order_service_job(spark, data_dir, root)
    return order_stream.current_batch_totals(spark, sinks).select("batch_start", "id", "n", "amount")


def order_running_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accumulated revenue per product."""
    sinks = run_order_service_job(spark, data_dir, root)
    return order_stream.current_running_totals(spark, sinks).select("id", "amount")


def order_latest_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per product, its revenue in the last window in which it appeared."""
    sinks = run_order_service_job(spark, data_dir, root)
    return order_stream.latest_totals(order_stream.current_batch_totals(spark, sinks))


def order_grand_total_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Order count and revenue over the whole stream."""
    sinks = run_order_service_job(spark, data_dir, root)
    return order_stream.current_grand_total(spark, sinks)


def order_totals_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per product: order count, running revenue, and the latest window's revenue."""
    sinks = run_order_service_job(spark, data_dir, root)
    running = order_stream.current_running_totals(spark, sinks)
    latest = order_stream.latest_totals(order_stream.current_batch_totals(spark, sinks))
    joined = running.alias("r").join(latest.alias("l"), "id", "left")
    return joined.select("id", F.col("r.n_orders").alias("n_orders"), F.col("r.amount").alias("running_amount"),
                         F.col("l.batch_start").alias("latest_batch_start"),
                         F.col("l.amount").alias("latest_amount"))


def order_event_time_totals_job(spark: SparkSession, data_dir: str, lateness: str = "60 seconds",
                                root: str | None = None) -> DataFrame:
    """Count and revenue per product and five seconds of the orders' own time, late orders apart."""
    sinks = order_stream.OrderSinks(root or run_folder(spark, "order_event_time"))
    messages = read_table_stream(spark, data_dir, "timed_order_messages")
    _finish(order_stream.run_event_time_totals(messages, sinks, lateness))
    return order_stream.current_event_time_totals(spark, sinks)


def sales_stream_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the sales records, read as a stream, to a keyed table (latest version per sale_id)."""
    sinks = KeyedStreamSinks(root or run_folder(spark, "sales_stream_upsert"))
    records = read_table_stream(spark, data_dir, "erp_saleinfo")
    _finish(run_sales_upsert_stream(records, sinks))
    return current_keyed_table(spark, sinks, records.schema)


def sales_stream_metrics_job(spark: SparkSession, data_dir: str, after_year: str = "2016",
                             root: str | None = None) -> DataFrame:
    """Monthly metrics of sales after a year, kept current while new and corrected sales stream in."""
    folder = root or run_folder(spark, "sales_stream_metrics")
    for query in run_sales_metrics_stream(read_table_stream(spark, data_dir, "erp_saleinfo"), folder, after_year):
        _finish(query)
    return current_metrics(spark, folder)


def stream_word_count_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Word counts per hourly window of comment posts, words split on single spaces."""
    folder = root or run_folder(spark, "stream_word_count")
    posts = read_table_stream(spark, data_dir, "comment_posts")
    _finish(run_word_count_stream(posts, folder))
    return current_word_counts(spark, folder)


def user_sessions_job(spark: SparkSession, data_dir: str, idle: str = "30 minutes", root: str | None = None) -> DataFrame:
    """The visits of all users: events of one user that follow each other within ``idle``."""
    folder = root or run_folder(spark, "user_sessions")
    _finish(run_session_stream(read_table_stream(spark, data_dir, "events"), folder, idle))
    return current_sessions(spark, folder, idle)


def sales_message_publish_job(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish every sales row as a keyed JSON message; returns the published messages."""
    path = topic_path or run_folder(spark, "sales_topic")
    publish_messages(sales_messages(sales(spark, data_dir)), topic_path=path)
    return spark.read.parquet(path)


# DuckDB statements for the order jobs: the same decoding rules over the
# topic read as a table, each delivery counted once.

ORDER_DECODE_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) *
           FROM order_messages ORDER BY topic, msg_partition, msg_offset),
obj AS (SELECT *, CASE WHEN msg_value IS NOT NULL AND trim(msg_value) <> '' AND json_valid(msg_value)
                        AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS j FROM m),
typed AS (SELECT topic, msg_partition, msg_offset, msg_time,
                 json_type(j, '$.id') AS id_t, json_type(j, '$.price') AS p_t,
                 json_extract_string(j, '$.id') AS id_s, json_extract_string(j, '$.price') AS p_s
          FROM obj WHERE j IS NOT NULL)
SELECT topic, msg_partition, msg_offset, msg_time, id_s AS id, TRY_CAST(p_s AS BIGINT) AS price
FROM typed
WHERE id_t IN ('BIGINT', 'UBIGINT', 'VARCHAR')
  AND TRY_CAST(p_s AS BIGINT) IS NOT NULL
  AND (p_t IN ('BIGINT', 'UBIGINT') OR (p_t = 'VARCHAR' AND regexp_full_match(p_s, '-?[0-9]+')))
"""

STREAM_METRICS_SQL = MONTHLY_METRICS_SQL.replace(
    "FROM erp_saleinfo", "FROM erp_saleinfo WHERE sale_year IS NOT NULL")

ORDER_EVENT_TIME_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) *,
                  CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS j
           FROM timed_order_messages ORDER BY topic, msg_partition, msg_offset),
typed AS (SELECT msg_time, json_extract_string(j, '$.id') AS id, TRY_CAST(j->>'$.price' AS BIGINT) AS price,
                 epoch_ms(TRY_CAST(j->>'$.order_time' AS BIGINT)) AS order_time
          FROM m
          WHERE json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
            AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
            AND json_type(j, '$.order_time') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
            AND regexp_full_match(j->>'$.price', '-?[0-9]+') AND TRY_CAST(j->>'$.price' AS BIGINT) IS NOT NULL
            AND regexp_full_match(j->>'$.order_time', '[0-9]+')
            AND TRY_CAST(j->>'$.order_time' AS BIGINT) <= 253402300799999),
marked AS (SELECT *, msg_time > order_time + INTERVAL 60 SECOND AS late FROM typed)
SELECT time_bucket(INTERVAL 5 SECOND, order_time) AS window_start, id, count(*) FILTER (NOT late) AS n,
       coalesce(sum(price) FILTER (NOT late), 0) AS amount, count(*) FILTER (late) AS late_n,
       coalesce(sum(price) FILTER (late), 0) AS late_amount
FROM marked GROUP BY ALL
"""

ORDER_BATCH_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, msg_time) AS batch_start, id, count(*) AS n, sum(price) AS amount
FROM ({ORDER_DECODE_SQL}) GROUP BY 1, 2
"""

ORDER_RUNNING_TOTALS_SQL = f"SELECT id, sum(price) AS amount FROM ({ORDER_DECODE_SQL}) GROUP BY id"

ORDER_LATEST_TOTALS_SQL = f"""
SELECT id, max(batch_start) AS batch_start, arg_max(amount, batch_start) AS amount
FROM ({ORDER_BATCH_TOTALS_SQL}) GROUP BY id
"""

ORDER_GRAND_TOTAL_SQL = f"SELECT count(*) AS n, coalesce(sum(price), 0) AS amount FROM ({ORDER_DECODE_SQL})"

ORDER_TOTALS_JOB_SQL = f"""
SELECT r.id, r.n_orders, r.running_amount, l.batch_start AS latest_batch_start, l.amount AS latest_amount
FROM (SELECT id, count(*) AS n_orders, sum(price) AS running_amount FROM ({ORDER_DECODE_SQL}) GROUP BY id) r
LEFT JOIN ({ORDER_LATEST_TOTALS_SQL}) l ON r.id = l.id
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT user_id, ts, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS fresh
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM numbered GROUP BY user_id, number
"""
