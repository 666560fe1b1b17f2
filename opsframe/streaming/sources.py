"""Streaming reads of the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.sources.files import is_dir
from opsframe.sources.tables import SCHEMAS, table_path


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk, snapshotted
    to the checkpoint) unless the session already chose a state store. Permanent
    per-key deduplication keeps one entry per key ever seen, which outgrows the
    default in-memory store. A restarted query keeps the store it started with.
    """
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of Parquet files with its declared schema.

    A table stored as one file is picked out of ``root`` with a file-name
    filter; a table stored as a folder is read as the folder. New files are
    new rows; the checkpoint of the consuming query remembers which were read.
    """
    use_scalable_state(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
