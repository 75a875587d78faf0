"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry. AQE re-plans joins from real sizes
# (broadcast only when a side is measured small, skew splitting otherwise)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A checkpoint is removed once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "wayfarer",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints and the tables they write below it, so every
    executor reaches them and they outlive a lost executor. The setting is
    read from the session; a job refuses to run without it rather than fall
    back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/wayfarer/{name}-{uuid.uuid4().hex[:16]}"


def in_few_files(df: DataFrame) -> DataFrame:
    """``df``, a table of short rows, in no more partitions than a few for each core.

    A checkpoint has one file for each partition, even an empty one, and on a local file
    system each new file starts a process to set its permissions. So the number of files
    follows the cores, not the shuffle partitions.
    """
    return df.coalesce(max(32, 2 * df.sparkSession.sparkContext.defaultParallelism))


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a table of short rows in few files."""
    return in_few_files(df).checkpoint()
