"""Session settings the jobs rely on.

All times are handled as UTC instants, so the session time zone is pinned to
UTC: minute, hour and day buckets and ISO formatting then mean UTC whatever the
cluster default is. Adaptive execution re-plans joins at run time (broadcast
once a side is measured small, split skewed partitions of sort-merge joins).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "thermocline",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the processing jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(UTC_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job depends on (time zone UTC)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the cluster for checkpoints and job state."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext only have the setting
            found = None
    if not found and required:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return found


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/thermocline/{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint root and read it from there.

    For large tables that a job reads more than once: every reader gets only its
    columns, and a lost executor costs no recomputation.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and read it from there.

    The rows are cached while the checkpoint is written, so the plan runs one
    time, then the cache is released; the result no longer depends on the
    lineage (a lost executor re-reads the files instead of recomputing).
    """
    _context_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _context_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoints at the session's shared folder if it has none."""
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext checkpoint by the setting
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
