"""Sales records as a stream: keyed upserts, live metrics and JSON message publishing.

The stream upsert is merge-on-read: every micro-batch writes its accepted records,
reduced to one row per sale_id, into a change folder named by the micro-batch id
(overwritten when a batch is replayed), so a write costs the size of a micro-batch.
The keyed table is the latest version per sale_id over the latest base and the
changes after it.  ``compact_changes``, run beside the stream, writes a new base.  The
total order on versions makes the result independent of how records fall into
micro-batches.

The live metrics keep the accepted sales of every micro-batch in the same way.  A newer
version takes the older one out of its group and adds itself to its own, and each
micro-batch writes only these changes of the sums.  The sales of earlier micro-batches
are read for it, but only those with a new version are sent on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableworks.operators.keyed import current_sales
from tableworks.sources.tables import list_children, path_exists
from tableworks.streaming.batches import read_batch, read_folded, write_batch, write_folded

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


class KeyedStreamSinks:
    def __init__(self, root: str):
        self.root = root
        self.changes = f"{root}/changes"
        self.rejects = f"{root}/rejects"
        self.base = f"{root}/base"
        self.checkpoint = f"{root}/_checkpoint"


def _upsert_batch(sinks: KeyedStreamSinks):
    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("_reject", F.col("sale_year").isNull()).persist()
        try:
            write_batch(marked.where("_reject").drop("_reject").withColumn("reason", F.lit("null_sale_year")),
                        sinks.rejects, batch_id)
            accepted = marked.where(~F.col("_reject")).drop("_reject")
            write_batch(current_sales(accepted), sinks.changes, batch_id)
        finally:
            marked.unpersist()
    return handle


def run_sales_upsert_stream(records: DataFrame, sinks: KeyedStreamSinks, available_now: bool = True):
    """Start the stream that quarantines records without sale_year and writes the changes."""
    writer = (records.writeStream.foreachBatch(_upsert_batch(sinks))
              .option("checkpointLocation", sinks.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _base_versions(spark: SparkSession, sinks: KeyedStreamSinks) -> list[int]:
    """Micro-batches up to which a base was completely written."""
    return sorted(int(v.split("=", 1)[1]) for v in list_children(spark, sinks.base, dirs_only=True)
                  if v.startswith("upto=") and path_exists(spark, f"{sinks.base}/{v}/_SUCCESS"))


def current_keyed_table(spark: SparkSession, sinks: KeyedStreamSinks, schema: StructType,
                        upto: int | None = None) -> DataFrame:
    """The keyed table as of the last committed micro-batch (or as of ``upto``):
    the latest base before it plus the changes written after that."""
    columns = schema.fieldNames()
    bases = [b for b in _base_versions(spark, sinks) if upto is None or b < upto]
    parts = []
    after = -1
    if bases:
        after = bases[-1]
        parts.append(spark.read.parquet(f"{sinks.base}/upto={after}").select(*columns))
    if list_children(spark, sinks.changes, dirs_only=True):
        changes = spark.read.parquet(sinks.changes).where(F.col("batch_id") > after)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        parts.append(changes.select(*columns))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return current_sales(out)


def compact_changes(spark: SparkSession, sinks: KeyedStreamSinks, schema: StructType, upto: int) -> str:
    """Fold the latest base and the changes up to micro-batch ``upto`` into a new base.

    Run it beside the stream, with a micro-batch that is complete.  Doing so again
    starts from an earlier base, so it never reads the one that it writes.
    """
    table = current_keyed_table(spark, sinks, schema, upto=upto)
    target = f"{sinks.base}/upto={upto}"
    table.write.mode("overwrite").parquet(target)
    return target


METRIC_KEYS = ["institution_code", "sale_year", "sale_month", "product_code", "product_level"]
_SUMS = ["n_sales", "n_num", "total_num", "n_mny", "total_mny"]


def _add_sums(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*METRIC_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in _SUMS])


def _sum_changes(spark: SparkSession, sales: str, batch_id: int, schema: StructType) -> DataFrame:
    """How one micro-batch, already written to ``sales``, changes the sums: each sale it touched counts
    once with its version from now on, and is taken off once with its version until then."""
    measured = [*METRIC_KEYS, "quantity", "amount"]
    fresh = read_batch(spark, sales, batch_id, schema)
    if not batch_id:
        return fresh.select(F.lit(1).alias("sign"), *measured)
    touched = fresh.select(F.col("sale_id").alias("_touched"))
    earlier = read_folded(spark, sales, schema, upto=batch_id - 1)
    replaced = current_sales(earlier.join(touched, F.col("sale_id").eqNullSafe(F.col("_touched")), "left_semi"))
    return (current_sales(replaced.unionByName(fresh)).select(F.lit(1).alias("sign"), *measured)
            .unionByName(replaced.select(F.lit(-1).alias("sign"), *measured)))


def run_sales_metrics_stream(records: DataFrame, root: str, after_year: str = "2016", available_now: bool = True):
    """Start two queries: one keeps the monthly metrics under ``root``, one quarantines records without sale_year."""
    def add(batch: DataFrame, batch_id: int) -> None:
        sales = f"{root}/sales"
        write_folded(current_sales(batch), sales, batch_id, current_sales)
        changes = _sum_changes(batch.sparkSession, sales, batch_id, batch.schema)
        sign = F.col("sign")
        sums = changes.where(F.col("sale_year") > after_year).groupBy(*METRIC_KEYS).agg(
            F.sum(sign).alias("n_sales"),
            F.sum(F.when(F.col("quantity").isNotNull(), sign).otherwise(0)).alias("n_num"),
            F.coalesce(F.sum(sign * F.col("quantity").cast("bigint")), F.lit(0)).alias("total_num"),
            F.sum(F.when(F.col("amount").isNotNull(), sign).otherwise(0)).alias("n_mny"),
            F.coalesce(F.sum(sign * F.col("amount").cast("bigint")), F.lit(0)).alias("total_mny"))
        write_folded(sums, f"{root}/sums", batch_id, _add_sums)

    trigger = {"availableNow": True} if available_now else {"processingTime": "5 seconds"}
    metrics = (records.where("sale_year IS NOT NULL").writeStream.foreachBatch(add)
               .option("checkpointLocation", f"{root}/_sums_checkpoint").trigger(**trigger).start())
    rejects = (records.where("sale_year IS NULL").withColumn("reason", F.lit("null_sale_year"))
               .writeStream.format("parquet").option("path", f"{root}/rejects")
               .option("checkpointLocation", f"{root}/_rejects_checkpoint").trigger(**trigger).start())
    return metrics, rejects


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The monthly metrics after the last micro-batch; a group that lost all its sales has no row."""
    schema = ", ".join([f"{c} string" for c in METRIC_KEYS] + [f"{c} bigint" for c in _SUMS])
    sums = _add_sums(read_folded(spark, f"{root}/sums", schema)).where("n_sales > 0")
    return sums.select(*METRIC_KEYS, F.when(F.col("n_num") > 0, F.col("total_num")).alias("total_num"),
                       F.when(F.col("n_mny") > 0, F.col("total_mny")).alias("total_mny"))


def sales_messages(df: DataFrame, key_col: str = "sale_id") -> DataFrame:
    """(msg_key, msg_value): the key and a JSON object of every non-NULL column.

    Strings are JSON strings, integers JSON numbers and timestamps
    ``yyyy-MM-dd HH:mm:ss`` strings; NULL columns are left out.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT,
                       "ignoreNullFields": "true"})
    return df.select(F.col(key_col).cast("string").alias("msg_key"), value.alias("msg_value"))


def publish_messages(messages: DataFrame, topic_path: str | None = None,
                     kafka_options: dict[str, str] | None = None) -> None:
    """Write messages to a Kafka topic (``kafka_options`` with bootstrap servers and
    topic) or, without a broker, append them to a topic folder of Parquet files."""
    if kafka_options:
        (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**kafka_options).save())
        return
    if not topic_path:
        raise ValueError("give a topic folder or Kafka options")
    messages.write.mode("append").parquet(topic_path)
