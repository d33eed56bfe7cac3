"""Tables that a stream extends by one folder per micro-batch.

A replayed micro-batch replaces its folder.  After every ``FOLD`` micro-batches their rows are
combined into one folder, after ``FOLD`` of those again, and so on.  A reader thus
opens at most ``FOLD`` folders of each width, however long the stream has run, and every
row is rewritten only once per width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableworks.sources.tables import list_children, path_exists

FOLD = 100


def _folder(path: str, last: int, width: int = 1) -> str:
    """The folder of the ``width`` micro-batches up to ``last``."""
    return f"{path}/batch_id={last}" if width == 1 else f"{path}/folded={width}/batch_id={last}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what one micro-batch adds to a table; a replay replaces it."""
    df.write.mode("overwrite").parquet(_folder(path, batch_id))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str | StructType) -> DataFrame:
    """What one micro-batch added to a table."""
    return spark.read.schema(schema).parquet(_folder(path, batch_id))


def write_folded(df: DataFrame, path: str, batch_id: int, combine: Callable[[DataFrame], DataFrame],
                 fold: int | None = None) -> None:
    """``write_batch``, and ``combine`` the rows of the last ``fold`` (``FOLD``) micro-batches when so many are complete."""
    write_batch(df, path, batch_id)
    fold = fold or FOLD
    width = fold
    while (batch_id + 1) % width == 0:
        step = width // fold
        parts = [_folder(path, last, step) for last in range(batch_id - width + step, batch_id + 1, step)]
        combine(df.sparkSession.read.schema(df.schema).parquet(*parts)).write.mode("overwrite").parquet(
            _folder(path, batch_id, width))
        width *= fold


def read_folded(spark: SparkSession, path: str, schema: str | StructType, fold: int | None = None,
                upto: int | None = None) -> DataFrame:
    """The rows of all micro-batches so far (or those up to ``upto``), from the widest folders that hold them;
    empty before the first."""
    fold = fold or FOLD
    numbers = sorted(int(name.split("=")[1]) for name in list_children(spark, path, dirs_only=True)
                     if name.startswith("batch_id=") and (upto is None or int(name.split("=")[1]) <= upto))
    last = next((n for n in reversed(numbers) if path_exists(spark, f"{_folder(path, n)}/_SUCCESS")), -1)
    folders = []
    while last >= 0:
        width = 1
        while (last + 1) % (width * fold) == 0 and path_exists(spark, f"{_folder(path, last, width * fold)}/_SUCCESS"):
            width *= fold
        folders.append(_folder(path, last, width))
        last -= width
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
