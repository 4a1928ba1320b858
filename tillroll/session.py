"""Session settings the jobs are designed for, and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job benefits from. All are session-scoped, so they can be
# applied to an existing cluster session without a restart.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for large inputs: start with many shuffle partitions and let adaptive execution
# merge them to about the advisory size, split skewed join partitions, and keep streaming
# de-duplication state in RocksDB (on local disk, checkpointed) rather than the JVM heap.
LARGE_DATA_SQL_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune_session(spark: SparkSession, large_data: bool = False) -> SparkSession:
    """Apply the recommended runtime settings to an existing session; ``large_data`` adds the
    partition sizing and state-store settings meant for cluster-scale inputs."""
    settings = dict(RECOMMENDED_SQL_CONF)
    if large_data:
        settings.update(LARGE_DATA_SQL_CONF)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        # Run locally on all cores when neither the caller nor spark-submit names a master.
        builder = builder.master("local[*]")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


# The folder made for a local session without a configured one, kept for later calls.
_LOCAL_DIR: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write snapshots, streaming checkpoints and lineage cuts below it. On a local
    master with the setting absent, one local folder is created and kept for the process;
    on a cluster the setting must be configured, because a machine-local folder would
    not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillroll jobs")
        path = _LOCAL_DIR.get("path") or tempfile.mkdtemp(prefix="tillroll-")
        _LOCAL_DIR["path"] = path
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs below the shared folder.

    With a ``run_id`` the folder is stable, so a rerun after a stop lands in the same
    place; without one a new id is drawn.
    """
    return os.path.join(shared_dir(spark), "tillroll", job, run_id or uuid.uuid4().hex)
