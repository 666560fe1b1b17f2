"""Tables that grow while they are read: parts made of Parquet files and a list of parts for each version.

A part belongs to a section, mostly a day. Parts never change once they are written. A version is the list of its parts, complete as soon as
Spark's success marker stands beside it, so readers see all of a change or nothing of it, and a
change that stops midway leaves the version before it in force. Parts that a newer version no longer
lists stay for readers of the older ones; remove them with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.sources.files import child_names, path_exists
from opsframe.sources.snapshots import list_files, row_hash

#: A smaller file is worth merging with others.
SMALL_FILE = 100 * 1024 * 1024
#: Bytes of small files merged into one; well above ``SMALL_FILE``, as fewer files compress better.
MERGED_FILE = 256 * 1024 * 1024
#: Rows that a newly written file holds at most, about.
ROWS_PER_FILE = 2_000_000


class Version(NamedTuple):
    """The parts ``(section, folder)`` of a table; ``batch`` is the newest stream batch they include."""

    number: int = -1
    parts: tuple[tuple[str, str], ...] = ()
    batch: int = -1


def latest_version(spark: SparkSession, table: str) -> Version:
    """The newest complete version; without one, an empty table."""
    for name in sorted(child_names(spark, f"{table}/versions"), reverse=True):
        if path_exists(spark, f"{table}/versions/{name}/_SUCCESS"):
            rows = spark.read.schema("section string, folder string, batch long").json(f"{table}/versions/{name}").collect()
            return Version(int(name), tuple((r.section, r.folder) for r in rows), rows[0].batch)
    return Version()


def publish(spark: SparkSession, table: str, before: Version, parts: Collection[tuple[str, str]], batch: int | None = None) -> None:
    """Replace version ``before`` by one with these parts.

    Fails if another writer published its next version meanwhile; that one stays in force.
    """
    names = child_names(spark, f"{table}/versions")
    if latest_version(spark, table).number != before.number:
        raise RuntimeError(f"{table} has changed since version {before.number}")
    number = max([before.number, *map(int, names)]) + 1  # passes over versions that were never completed
    batch = before.batch if batch is None else batch
    rows = spark.createDataFrame([(section, folder, batch) for section, folder in parts], "section string, folder string, batch long")
    rows.coalesce(1).write.mode("errorifexists").json(f"{table}/versions/{number:012d}")


def read_version(spark: SparkSession, table: str, schema: str, version: Version | None = None, sections: Collection[str] | None = None) -> DataFrame:
    """The rows of a version, the newest by default, with their ``section``; ``sections`` limits what is read."""
    version = latest_version(spark, table) if version is None else version
    folders = [f"{table}/data/{folder}" for section, folder in version.parts if sections is None or section in sections]
    schema = f"{schema}, write string, section string"
    if not folders:
        return spark.createDataFrame([], schema).drop("write")
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*folders).drop("write")


def write_parts(rows: DataFrame, table: str) -> list[tuple[str, str]]:
    """Store rows with a ``section`` (text) as new parts, one file per task and section; they count once they are published."""
    write = f"write={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy("section").parquet(f"{table}/data/{write}")
    names = [n for n in child_names(rows.sparkSession, f"{table}/data/{write}") if n.startswith("section=")]
    return [(name.removeprefix("section="), f"{write}/{name}") for name in names]


def schema_text(schema: T.StructType, names: Collection[str] | None = None) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if names is None or f.name in names)


def write_new(rows: DataFrame, table: str, before: Version, rows_per_file: int = ROWS_PER_FILE) -> list[tuple[str, str]]:
    """Store as new parts the rows that version ``before`` doesn't hold, each once.

    ``rows`` has a ``section`` and the ``identity`` of each row, a struct of hashes; only its own sections are searched.
    A section gets one file, or more if it has over ``rows_per_file`` rows.
    """
    sizes = {r.section: r["count"] for r in rows.groupBy("section").count().collect()}  # one row per section
    if not sizes:
        return []
    if before.parts:
        seen = read_version(rows.sparkSession, table, schema_text(rows.schema, ["identity"]), before, sizes).select("identity")
        rows = rows.join(seen, "identity", "left_anti")
    files = F.create_map(*[F.lit(x) for section, count in sizes.items() for x in (section, -(-count // rows_per_file))])
    # Equal rows meet in the task that writes their file.
    spread = rows.withColumn("_file", F.pmod(F.xxhash64("identity"), files[F.col("section")])).repartition("section", "_file")
    return write_parts(spread.dropDuplicates(["section", "_file", "identity"]).drop("_file"), table)


def identity(*columns) -> Column:
    """128 bits of hashes that tell rows apart by these columns."""
    return F.struct(row_hash(columns, 0).alias("a"), row_hash(columns, 1).alias("b")).alias("identity")


def day_of(time: str) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("unknown")).alias("section")


def files_per_section(spark: SparkSession, table: str, version: Version) -> DataFrame:
    """``section, files, small, bytes``: the number of data files, of small ones, and their size."""
    listed = spark.createDataFrame(version.parts, "section string, folder string")
    files = list_files(spark, f"{table}/data").withColumn("folder", F.regexp_extract("path", "/(write=[^/]*/section=[^/]*)/[^/]*$", 1))
    return (files.join(F.broadcast(listed), "folder").groupBy("section")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("bytes") < SMALL_FILE).alias("small"), F.sum("bytes").alias("bytes")))


def compact(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Merge each section's small files and publish the result as one new version.

    Returns ``section, lines, files_before, files_after``. Afterwards a section has at most one file below ``SMALL_FILE``; sections that
    already do are left alone, so a second run changes nothing. Large files of a section with several small ones are written anew as well.
    """
    version = latest_version(spark, table)
    if not version.parts:
        return spark.createDataFrame([], "section string, lines long, files_before long, files_after long")
    before = files_per_section(spark, table, version).collect()  # one row per section
    merged = {r.section: max(1, r.bytes // MERGED_FILE) for r in before if r.small > 1}
    after = version
    if merged:
        files = F.broadcast(spark.createDataFrame(list(merged.items()), "section string, _files long"))
        rows = read_version(spark, table, schema, version, merged)
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
        spread = rows.join(files, "section").withColumn("_part", part).repartition(sum(merged.values()), "section", "_part").drop("_files", "_part")
        kept = [(section, folder) for section, folder in version.parts if section not in merged]
        publish(spark, table, version, kept + write_parts(spread, table))
        after = latest_version(spark, table)
    lines = read_version(spark, table, schema, after).groupBy("section").agg(F.count(F.lit(1)).alias("lines"))
    counts = spark.createDataFrame([(r.section, r.files) for r in before], "section string, files_before long")
    return (lines.join(counts, "section").join(files_per_section(spark, table, after).select("section", F.col("files").alias("files_after")), "section")
            .select("section", "lines", "files_before", "files_after"))
