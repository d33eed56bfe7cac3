"""Session helpers: a tuned local/cluster session and the shared work folder.

Jobs that must persist state (keyed tables, archives, stream checkpoints, rejects)
write under the folder that the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors; nothing here writes to a machine-local temp dir.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tableworks",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions coalesce at small scale and skewed join
    partitions are split at large scale; the Spark UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the cluster names none, the SQL warehouse folder is used instead, never a
    folder that only one machine can see.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # The warehouse folder is the other location a cluster always names.
        value = spark.conf.get("spark.sql.warehouse.dir") + "/_tableworks_work"
        logging.getLogger(__name__).warning(
            "%s is not set; keeping job state under %s", CHECKPOINT_CONF, value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when unset.

    Meant for tests and single-machine runs; on a cluster the setting exists.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        value = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work area."""
    return f"{shared_dir(spark)}/tableworks/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Checkpoint ``df`` (eagerly) into the shared checkpoint folder and return it.

    Cuts the lineage after costly work, so later actions and lost executors read
    the saved rows instead of recomputing them.  When the folder is named only in
    the session setting, it is handed to the SparkContext first.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get(CHECKPOINT_CONF, None)
        if not folder:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
