"""Visits of users, cut from a stream of their events.

Each micro-batch drops events that were delivered before, joins the others into sessions of
its own and writes these.  Sessions of different micro-batches that lie close enough are one;
readers and folding join them.  So an event may arrive at any time and still
counts, and the result does not depend on how the stream was cut into micro-batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.sources.tables import path_exists
from tableworks.streaming.batches import read_folded, write_folded

SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"


def event_sessions(events: DataFrame, idle: str) -> DataFrame:
    """The sessions of some events: each comes at most ``idle`` after the one before."""
    # A session window ends before the gap is over, so one microsecond makes it inclusive.
    gap = F.session_window("ts", F.lit(f"{idle} 1 microsecond"))
    return events.groupBy("user_id", gap).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_events")).select(
            F.col("user_id").cast("bigint"), "session_start", "session_end", "n_events")


def join_sessions(sessions: DataFrame, idle: str) -> DataFrame:
    """Sessions of the same user that overlap or lie at most ``idle`` apart, as one."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > before + F.expr(f"INTERVAL {idle}"), F.lit(True))
    numbered = sessions.withColumn("_new", apart.cast("int")).withColumn("_number", F.sum("_new").over(by_start))
    return numbered.groupBy("user_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events")).drop("_number")


def _new_events(events: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Events that no earlier micro-batch stored; only the days that the batch touches are read."""
    days = [r["day"] for r in events.select("day").distinct().collect()]
    folders = [f for f in (f"{path}/day={d}" for d in days) if path_exists(events.sparkSession, f)]
    if not folders:
        return events
    stored = (events.sparkSession.read.option("basePath", path).parquet(*folders)
              .where(F.col("batch_id") < batch_id).withColumn("day", F.col("day").cast("string")))
    same = reduce(lambda a, b: a & b, [events[c].eqNullSafe(stored[c]) for c in events.columns])
    return events.join(stored, same, "left_anti")


def run_session_stream(events: DataFrame, root: str, idle: str = "30 minutes", available_now: bool = True):
    """Start the query that keeps the sessions of ``events`` (``user_id``, ``ts`` and any other columns).

    Rows that are equal in every column are one event.  Events without a user or time are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = batch.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
        dated = usable.withColumn("day", F.date_format("ts", "yyyyMMdd")).persist()
        fresh = _new_events(dated, f"{root}/events", batch_id).persist()
        try:
            (fresh.withColumn("batch_id", F.lit(batch_id)).repartitionByRange("day", "user_id", "ts")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(f"{root}/events"))
            write_folded(event_sessions(fresh, idle), f"{root}/sessions", batch_id, lambda s: join_sessions(s, idle))
        finally:
            fresh.unpersist()
            dated.unpersist()

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def current_sessions(spark: SparkSession, root: str, idle: str = "30 minutes") -> DataFrame:
    """Every session so far, with the ``idle`` time that the stream was started with."""
    return join_sessions(read_folded(spark, f"{root}/sessions", SESSION_SCHEMA), idle)
