"""Saving keyed tables and listing folders through Spark's Hadoop file system.

Parquet tables cannot be rewritten in place while being read, so a keyed table is a
root folder of immutable versions ``v00000001``, ``v00000002`` ...; a merge reads the
latest version and writes the next one.  Readers always see a complete version.
Folder listings go through the Hadoop FileSystem API, so any shared store that
Spark can reach (HDFS, S3A, ABFS, local) works the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableworks.operators.keyed import latest_rows, upsert_rows


def fs_and_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as one of its own."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a path this library created in the current run."""
    fs, hpath = fs_and_path(spark, path)
    fs.delete(hpath, True)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version whose write finished; one that broke off is passed over."""
    versions = [v for v in list_children(spark, root, dirs_only=True) if v.startswith("v")]
    return next((f"{root}/{v}" for v in reversed(versions) if path_exists(spark, f"{root}/{v}/_SUCCESS")), None)


def next_version(spark: SparkSession, root: str) -> str:
    versions = [v for v in list_children(spark, root, dirs_only=True) if v.startswith("v")]
    n = int(versions[-1][1:]) + 1 if versions else 1
    return f"{root}/v{n:08d}"


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    latest = latest_version(spark, root)
    return spark.read.parquet(latest) if latest else None


def write_keyed(df: DataFrame, spark: SparkSession, root: str, keys: Sequence[str],
                num_partitions: int | None = None) -> str:
    """Write ``df`` as the next version of the keyed table at ``root``.

    Merges and aggregates on the key already leave rows hash-partitioned on it, so
    no extra shuffle is added unless ``num_partitions`` asks for a re-split.
    """
    target = next_version(spark, root)
    out = df.repartition(num_partitions, *keys) if num_partitions else df
    out.write.mode("errorifexists").parquet(target)
    return target


def upsert_keyed(changes: DataFrame, spark: SparkSession, root: str, keys: Sequence[str],
                 order_by: Sequence[str] | None = None, changes_unique: bool = False) -> DataFrame:
    """Merge ``changes`` into the keyed table at ``root`` and return the new version.

    ``changes_unique`` says the changes already hold one row per key (for example
    an aggregate grouped on the key), which skips choosing a latest row per key.
    """
    current = read_keyed(spark, root)
    if current is None:
        merged = changes if changes_unique else latest_rows(changes, list(keys), list(order_by or []))
    else:
        merged = upsert_rows(current, changes, keys, order_by, changes_unique=changes_unique)
    path = write_keyed(merged, spark, root, keys)
    return spark.read.parquet(path)
