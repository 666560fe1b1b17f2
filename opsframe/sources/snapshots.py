"""Compressed, timestamped snapshots of a set of tables, restore with
verification, and file listings.

A snapshot is one folder ``<root>/<name>/<table>`` per table plus a
``_manifest`` table written last; a snapshot without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import run_concurrently

MANIFEST = "_manifest"


def snapshot_name(at: datetime, prefix: str = "backup_") -> str:
    """``backup_`` followed by the UTC time as ``yyyy-MM-dd_HH-mm-ss``."""
    if at.tzinfo is not None:
        at = at.astimezone(timezone.utc)
    return prefix + at.strftime("%Y-%m-%d_%H-%M-%S")


def row_hash(columns: Sequence[str | Column], seed: int) -> Column:
    """A 64-bit hash of a row that also tells which of its values are null."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(F.lit(seed), F.array(*[c.isNull() for c in columns]), *columns)


def content_hash(df: DataFrame) -> Column:
    """An aggregate that is equal for tables with the same rows, equally often, in any order.

    It adds up 128 bits of hashes per row, so it reads a table once and shuffles nothing.
    """
    columns = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else f.name for f in df.schema]
    sums = [F.coalesce(F.sum(row_hash(columns, seed).cast("decimal(38,0)")), F.lit(0)) for seed in (0, 1)]
    return F.concat_ws(":", *sums)


def snapshot_backup(tables: Mapping[str, DataFrame], root: str, at: datetime | None = None,
                    compression: str = "gzip") -> DataFrame:
    """Copy every row of every table, compressed; write the manifest last.

    Row counts come from the written files (Parquet footers), so the manifest
    records what was actually stored; ``content`` is the :func:`content_hash` of the source.
    """
    at = at or datetime.now(timezone.utc)
    name = snapshot_name(at)
    folder = f"{root.rstrip('/')}/{name}"
    spark = next(iter(tables.values())).sparkSession

    def copy(item):
        table, df = item
        df.write.mode("errorifexists").option("compression", compression).parquet(f"{folder}/{table}")
        return (name, table, spark.read.parquet(f"{folder}/{table}").count(), df.agg(content_hash(df)).first()[0])

    # Independent tables are copied as concurrent Spark jobs; the manifest waits for all.
    counts = run_concurrently([lambda item=item: copy(item) for item in tables.items()])
    manifest = spark.createDataFrame(counts, "snapshot_name string, table_name string, row_count bigint, content string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """The manifest of a complete snapshot; a missing manifest is an error."""
    try:
        return spark.read.parquet(f"{snapshot.rstrip('/')}/{MANIFEST}")
    except Exception as exc:
        raise FileNotFoundError(f"snapshot {snapshot} has no manifest; it is missing or incomplete") from exc


def snapshot_restore(spark: SparkSession, snapshot: str, target: str) -> DataFrame:
    """Copy each table of a snapshot to ``target`` and verify it.

    Returns ``(table_name, expected_rows, restored_rows, matches)``. A table ``matches`` if it holds the same rows as
    its source did, repeats included. Constraints are not re-checked: the copy is a bulk load.
    """
    entries = read_manifest(spark, snapshot).select("table_name", "row_count", "content").collect()

    def restore(entry) -> tuple[str, int, int, bool]:
        copy = f"{target.rstrip('/')}/{entry.table_name}"
        spark.read.parquet(f"{snapshot.rstrip('/')}/{entry.table_name}").write.mode("errorifexists").parquet(copy)
        restored = spark.read.parquet(copy)
        rows, content = restored.agg(F.count(F.lit(1)), content_hash(restored)).first()
        return entry.table_name, entry.row_count, rows, rows == entry.row_count and content == entry.content

    checks = run_concurrently([lambda e=e: restore(e) for e in entries])
    return spark.createDataFrame(checks, "table_name string, expected_rows bigint, restored_rows bigint, matches boolean")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder (path, bytes, modified_at), without reading contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at")))
