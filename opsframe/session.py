"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution with
#: skew-join splitting, and Arrow for the few pandas-backed operators.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "opsframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect; ``extra``
    adds or overrides settings (for example ``spark.driver.memory``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Jobs read and print wall-clock times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store), so that
    checkpoints and intermediate tables survive the loss of an executor.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/opsframe/{job}/{uuid.uuid4().hex}"


def materialize(df, stage: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` -- lost executors re-read the files
    instead of recomputing the plan -- but computes the plan only once and
    stores it columnar.
    """
    path = run_folder(df.sparkSession, f"stage/{stage}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_concurrently(actions) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    The scheduler interleaves their tasks, so small writes fill the cluster
    instead of queueing one after another. Returns their results in order.
    """
    actions = list(actions)
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return list(pool.map(lambda action: action(), actions))
