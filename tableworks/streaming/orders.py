"""Live order totals from a topic of JSON order messages.

Pipeline, one Structured Streaming query with an idempotent ``foreachBatch`` sink:

* decode: ``{"id": .., "price": ..}`` messages become (id, price); everything else
  (log records on the same topic, broken JSON, bad prices) goes to a quarantine
  with a reason.
* de-duplicate: a message delivered twice (same topic, partition, offset) counts
  once.  Within a micro-batch that is a ``dropDuplicates``; across micro-batches
  the batch is anti-joined with the orders already written, read only from the
  quarter days (of broker time) that the batch touches, so the check costs the size
  of those and no late message is ever dropped, unlike a watermark.
* batch totals: each micro-batch writes its own per-(5-second window, id) partial
  sums into a folder named by the micro-batch id.  A replayed micro-batch
  overwrites its folder, and late orders simply add a partial for an old
  window, so none is dropped.  Readers sum the partials, which are folded
  together from time to time.
* running and grand totals: each micro-batch writes the totals of the products it touched, in
  the same way, so it never rewrites the others.
* latest totals: per id, the window total of the latest window in which it appeared.

* event-time totals: orders that carry the time at which they were made are summed by
  that time, those that arrived late beside the others.

A micro-batch lists and reads only the quarter days it touches, so its cost does not grow with the age of the stream.

Everything is restart-safe: offsets and state are in the checkpoint and every sink
write is idempotent per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.tables import list_children, path_exists
from tableworks.streaming.batches import read_folded, write_batch, write_folded

DEDUP_KEYS = ["topic", "msg_partition", "msg_offset"]
WINDOW = "5 seconds"
# The last millisecond of the year 9999.
MAX_ORDER_TIME = 253402300799999


def decode_orders(messages: DataFrame, timed: bool = False) -> DataFrame:
    """Add ``id``, ``price`` and ``reason`` (NULL when the message is an order).

    With ``timed`` an order must also say when it was made, in milliseconds since 1970,
    as an integer or a string of digits; it is added as the wall-clock ``order_time``.

    The value is parsed once into a VARIANT so JSON types stay visible: id must be
    an integer or a string (kept as text), price an integer or a string of an
    optional minus and digits within BIGINT.  The parser ignores what follows a complete
    value, so the value is parsed as the first element of a list with a known end.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("msg_value"), F.lit(',"#end"]')))
    staged = messages.withColumn("_list", listed).withColumn("_j", F.variant_get("_list", "$[0]", "variant"))
    whole = ((F.try_variant_get("_list", "$[1]", "string") == "#end")
             & F.variant_get("_list", "$[2]", "variant").isNull())
    v = F.col("_j")
    id_kind = F.schema_of_variant(F.variant_get(v, "$.id", "variant"))
    price_kind = F.schema_of_variant(F.variant_get(v, "$.price", "variant"))
    id_text = F.try_variant_get(v, "$.id", "string")
    price_text = F.try_variant_get(v, "$.price", "string")
    price_ok = ((price_kind == "BIGINT")
                | ((price_kind == "STRING") & price_text.rlike(r"^-?[0-9]+\z")
                   & price_text.try_cast("bigint").isNotNull()))
    reason = (F.when(F.col("msg_value").isNull() | (F.trim(F.col("msg_value")) == ""), F.lit("empty"))
              .when(~F.coalesce(whole, F.lit(False)), F.lit("malformed"))
              .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_an_object"))
              .when(id_kind.isNull() | (id_kind == "VOID"), F.lit("missing_id"))
              .when(~id_kind.rlike(r"^(BIGINT|STRING|DECIMAL\([0-9]+,0\))$"), F.lit("bad_id"))
              .when(price_kind.isNull() | (price_kind == "VOID"), F.lit("missing_price"))
              .when(~price_ok, F.lit("bad_price")))
    made = []
    if timed:
        time_kind = F.schema_of_variant(F.variant_get(v, "$.order_time", "variant"))
        time_text = F.try_variant_get(v, "$.order_time", "string")
        millis = F.when((time_kind == "BIGINT") | ((time_kind == "STRING") & time_text.rlike(r"^[0-9]+\z")),
                        time_text.try_cast("bigint"))
        reason = reason.when(~F.coalesce(millis.between(0, MAX_ORDER_TIME), F.lit(False)), F.lit("bad_order_time"))
        since = F.make_dt_interval(secs=(millis / 1000).cast("decimal(18,6)"))
        made = [F.when(reason.isNull(), F.lit("1970-01-01").cast("timestamp_ntz") + since).alias("order_time")]
    return staged.select(*messages.columns, F.when(reason.isNull(), id_text).alias("id"),
                         F.when(reason.isNull(), price_text.try_cast("bigint")).alias("price"), *made,
                         reason.alias("reason"))


def _period() -> Column:
    """Day and quarter of the day of the broker time: the unit in which stored orders are listed."""
    return F.concat(F.date_format("msg_time", "yyyyMMdd"), F.floor(F.hour("msg_time") / 6).cast("string"))


def drop_delivered(spark: SparkSession, orders: DataFrame, orders_path: str, batch_id: int) -> DataFrame:
    """Orders of this micro-batch not already written by an earlier micro-batch.

    A repeated delivery carries the same broker time and offset as the first, so
    only earlier orders in the batch's quarter days and within its offset range can
    collide: only their folders are listed, and the offset range is pushed
    into the Parquet row-group statistics (orders are written sorted by offset).
    """
    if batch_id == 0:
        return orders
    stats = orders.agg(F.collect_set(_period()).alias("periods"), F.min("msg_offset").alias("lo"),
                       F.max("msg_offset").alias("hi")).first()
    folders = [f"{orders_path}/msg_period={p}" for p in stats["periods"]]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return orders
    earlier = (spark.read.option("basePath", orders_path).parquet(*folders)
               .where((F.col("batch_id") < batch_id) & F.col("msg_offset").between(stats["lo"], stats["hi"]))
               .select(*DEDUP_KEYS))
    return orders.join(earlier, DEDUP_KEYS, "left_anti")


def window_totals(orders: DataFrame) -> DataFrame:
    """(batch_start, id, n, amount) per 5-second tumbling window of msg_time."""
    return orders.groupBy(F.window("msg_time", WINDOW).start.alias("batch_start"), "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("amount"))


def _add_up(partials: DataFrame, n_keys: int) -> DataFrame:
    """The sums of partial totals per combination of the first ``n_keys`` columns."""
    keys, sums = partials.columns[:n_keys], partials.columns[n_keys:]
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def _add_windows(partials: DataFrame) -> DataFrame:
    return _add_up(partials, 2)


def _add_products(partials: DataFrame) -> DataFrame:
    return _add_up(partials, 1)


def latest_totals(batch_totals: DataFrame) -> DataFrame:
    """Per id, its total in the latest window in which it had any order."""
    best = batch_totals.groupBy("id").agg(F.max(F.struct("batch_start", "amount")).alias("_b"))
    return best.select("id", F.col("_b.batch_start").alias("batch_start"), F.col("_b.amount").alias("amount"))


def event_time_totals(orders: DataFrame, lateness: str) -> DataFrame:
    """Count and revenue per 5-second window of ``order_time`` and id, those of late orders apart.

    An order is late when the broker got it more than ``lateness`` after it was made.
    """
    late = F.col("msg_time") > F.col("order_time") + F.expr(f"INTERVAL {lateness}")
    return orders.groupBy(F.window("order_time", WINDOW).start.alias("window_start"), "id").agg(
        F.count_if(~late).alias("n"), F.sum(F.when(late, 0).otherwise(F.col("price"))).alias("amount"),
        F.count_if(late).alias("late_n"), F.sum(F.when(late, F.col("price")).otherwise(0)).alias("late_amount"))


def _write_orders(orders: DataFrame, path: str, batch_id: int) -> None:
    # Ranges keep a period's orders in few files and still split a busy one over tasks.
    (orders.withColumn("msg_period", _period()).withColumn("batch_id", F.lit(batch_id))
     .repartitionByRange("msg_period", "msg_offset").sortWithinPartitions("msg_period", "msg_offset")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("msg_period", "batch_id").parquet(path))


def read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of every micro-batch partition written so far (empty before the first)."""
    if not list_children(spark, path, dirs_only=True):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id", "msg_period")


class OrderSinks:
    """Folders of the published order tables under one root."""

    def __init__(self, root: str):
        self.root = root
        self.orders = f"{root}/orders"
        self.rejects = f"{root}/rejects"
        self.window_partials = f"{root}/window_partials"
        self.running = f"{root}/running_totals"
        self.checkpoint = f"{root}/_checkpoint"


ORDER_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, "
                "id string, price bigint")
WINDOW_SCHEMA = "batch_start timestamp_ntz, id string, n bigint, amount bigint"
EVENT_TIME_SCHEMA = ("window_start timestamp_ntz, id string, n bigint, amount bigint, late_n bigint, "
                     "late_amount bigint")


RUNNING_SCHEMA = "id string, n_orders bigint, amount bigint"


def _write_totals(orders: DataFrame, sinks: OrderSinks, batch_id: int) -> None:
    write_folded(window_totals(orders), sinks.window_partials, batch_id, _add_windows)
    per_id = orders.groupBy("id").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("amount"))
    write_folded(per_id, sinks.running, batch_id, _add_products)


def _start(messages: DataFrame, sinks: OrderSinks, timed: bool,
           publish: Callable[[DataFrame, OrderSinks, int], None], available_now: bool):
    """A query that stores each new order and each reject once and has ``publish`` write the totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_orders(batch.dropDuplicates(DEDUP_KEYS), timed).persist()
        try:
            write_batch(decoded.where(F.col("reason").isNotNull()).select(*batch.columns, "reason"),
                        sinks.rejects, batch_id)
            fresh = decoded.where(F.col("reason").isNull()).drop("msg_key", "msg_value", "reason")
            orders = drop_delivered(batch.sparkSession, fresh, sinks.orders, batch_id).persist()
            _write_orders(orders, sinks.orders, batch_id)
            publish(orders, sinks, batch_id)
            orders.unpersist()
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", sinks.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def run_order_service(messages: DataFrame, sinks: OrderSinks, available_now: bool = True):
    """Start the order-totals query; with ``available_now`` it stops once the topic is drained."""
    return _start(messages, sinks, False, _write_totals, available_now)


def run_event_time_totals(messages: DataFrame, sinks: OrderSinks, lateness: str = "60 seconds",
                          available_now: bool = True):
    """Start the query that sums orders by the time at which they were made."""
    def publish(orders: DataFrame, sinks: OrderSinks, batch_id: int) -> None:
        write_folded(event_time_totals(orders, lateness), sinks.window_partials, batch_id, _add_windows)

    return _start(messages, sinks, True, publish, available_now)


def current_orders(spark: SparkSession, sinks: OrderSinks) -> DataFrame:
    """Accepted orders, each message once."""
    return read_partials(spark, sinks.orders, ORDER_SCHEMA)


def current_running_totals(spark: SparkSession, sinks: OrderSinks) -> DataFrame:
    return _add_products(read_folded(spark, sinks.running, RUNNING_SCHEMA))


def current_grand_total(spark: SparkSession, sinks: OrderSinks) -> DataFrame:
    """One row (n, amount); zeros before any order arrived."""
    return read_folded(spark, sinks.running, RUNNING_SCHEMA).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in (("n_orders", "n"), ("amount", "amount"))])


def current_batch_totals(spark: SparkSession, sinks: OrderSinks) -> DataFrame:
    return _add_windows(read_folded(spark, sinks.window_partials, WINDOW_SCHEMA))


def current_event_time_totals(spark: SparkSession, sinks: OrderSinks) -> DataFrame:
    return _add_windows(read_folded(spark, sinks.window_partials, EVENT_TIME_SCHEMA))
