"""Streaming inputs: message topics and table files read as streams.

Message sources expose one envelope: (topic, msg_partition, msg_offset, msg_key,
msg_value, msg_time).  A Kafka topic maps onto it directly; in tests and batch
replays a folder of files with those columns plays the topic, one file per trigger.
Offsets and progress live in the query's ``checkpointLocation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.catalog import table_path

ENVELOPE = ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_time"]


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Stream one named table, ``<data_dir>/<name>.parquet``: a single file or a folder of part files.

    A backlog is worked off in micro-batches of about ``max_bytes_per_trigger``.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A file source accepts a single file only as the match of a pattern.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def read_file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = 1,
                     fmt: str = "parquet") -> DataFrame:
    """Stream a folder of files, by default one file per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str, **options: str) -> DataFrame:
    """Subscribe to Kafka topics and return the message envelope.

    Needs the Kafka connector on the cluster's classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics).options(**options).load())
    return raw.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as a stream (``value``); for demos and testing
    against a line server, as the socket source keeps no replayable offsets."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
