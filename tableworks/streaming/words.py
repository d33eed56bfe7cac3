"""Word counts per event-time window of a text stream.

Each micro-batch writes its own per-(window, word) counts into a folder named
by the micro-batch id, overwritten on replay and folded together from time to time.
The published counts sum those partials per window, so a window's count covers exactly its own posts however
they were split into micro-batches, and no late post is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.metrics import single_space_words
from tableworks.streaming.batches import read_folded, write_folded

WORD_SCHEMA = "batch_start timestamp_ntz, word string, n bigint"


def window_word_counts(posts: DataFrame, time_col: str, text_col: str, window: str = "1 hour") -> DataFrame:
    """(batch_start, word, n) with words split on single spaces."""
    usable = posts.where(F.col(time_col).isNotNull() & F.col(text_col).isNotNull())
    words = usable.select(F.window(time_col, window).start.alias("batch_start"),
                          F.explode(single_space_words(F.col(text_col))).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count_stream(posts: DataFrame, root: str, time_col: str = "posted_at", text_col: str = "content",
                          window: str = "1 hour", available_now: bool = True):
    partials = f"{root}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_folded(window_word_counts(batch, time_col, text_col, window), partials, batch_id, _add_counts)

    writer = posts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def _add_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def current_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return _add_counts(read_folded(spark, f"{root}/partials", WORD_SCHEMA))
