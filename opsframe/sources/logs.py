"""Log lines with static labels: reading collected files and exact-row deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.times import utc_day
from opsframe.session import materialize


def label(name: str, labels: str = "labels") -> Column:
    """One label's value, null when the line does not carry it."""
    return F.try_element_at(F.col(labels), F.lit(name))


def log_ingest(spark: SparkSession, folder: str, pattern: str, job: str) -> DataFrame:
    """Lines of collected log files as ``(job, host, path, line)``.

    ``folder`` holds the files by host and original path, as written with
    ``partitionBy("host", "path")``. Only files whose path matches ``pattern`` are opened;
    ``*`` and ``?`` don't cross a slash, and case matters. A line ends at a line
    feed alone; every other character is kept.
    """
    parts = {"*": "[^/]*", "?": "[^/]"}
    regex = "".join(parts.get(c) or rf"\x{{{ord(c):x}}}" for c in pattern)
    return (spark.read.schema("value string, host string, path string").option("lineSep", "\n").text(folder)
            .where(F.col("path").rlike(rf"\A{regex}\z"))
            .select(F.lit(job).alias("job"), "host", "path", F.col("value").alias("line")))


def labels_key(labels: str = "labels") -> Column:
    """The labels as comparable text: sorted entries rendered as JSON.

    Maps cannot be grouped on, and an array key would force a sort-based
    aggregate; a string key keeps deduplication in a hash aggregate.
    """
    return F.to_json(F.array_sort(F.map_entries(F.col(labels))))


def distinct_lines(df: DataFrame, labels: str = "labels") -> DataFrame:
    """Drop lines shipped twice: rows equal in every column, label order ignored.

    The label map is replaced by its text key for the deduplication and rebuilt
    from it afterwards, so no map travels through the aggregate.
    """
    entries = "array<struct<key:string,value:string>>"
    keyed = df.withColumn("_labels_key", labels_key(labels)).drop(labels)
    distinct = keyed.dropDuplicates(keyed.columns)
    rebuilt = F.map_from_entries(F.from_json(F.col("_labels_key"), entries))
    return distinct.withColumn(labels, rebuilt).select(*df.columns)


#: Most lines planned for an archive file, which one task sorts; a larger day is written
#: as several files of equal size in parallel.
LINES_PER_FILE = 500_000


def log_archive(lines: DataFrame, out: str, keep: int = 14, compression: str = "gzip",
                lines_per_file: int = LINES_PER_FILE, host_label: str = "host") -> DataFrame:
    """Archive ``(path, line, labels, shipped_at)`` lines in one folder per UTC day,
    keeping the ``keep`` newest days that have lines per (host, file).

    A day's lines are ordered by host and file and cut into archive files of up to
    about ``lines_per_file`` lines, so the number of files follows the lines, not the hosts,
    and one host's log lies together. Days are ranked and files are planned on a table of
    one row per (host, file, day), so only lines of days to keep are shuffled, once: repeated
    lines are dropped and the archive is written within that partitioning. A line's place
    within its log comes from a hash of its content, so copies of a line meet in one file.
    Nothing is deleted. Lines without a host label form a host of their own.
    Returns the distinct lines stored per (host, path, day).
    """
    spark = lines.sparkSession
    lines = lines.withColumns({"host": label(host_label), "day": utc_day("shipped_at")})
    newest = Window.partitionBy("host", "path").orderBy(F.desc("day"))
    kept = (lines.groupBy("host", "path", "day").agg(F.count(F.lit(1)).alias("_raw"))
            .withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= keep))
    same = Window.partitionBy("day")
    places = materialize(kept.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("day").alias("_day"), "_raw",
        (F.sum("_raw").over(same.orderBy("host", "path")) - F.col("_raw")).alias("_before"),
        F.sum("_raw").over(same).alias("_in_day")), "archive-places")
    content = F.xxhash64("path", "line", "shipped_at", labels_key("labels"))
    same_day = F.col("host").eqNullSafe(F.col("_host")) & (F.col("path") == F.col("_path")) & (F.col("day") == F.col("_day"))
    place = F.col("_before") + F.pmod(content, F.col("_raw"))
    files = F.ceil(F.col("_in_day") / F.lit(lines_per_file))
    rows = (lines.join(places, same_day)
            .withColumn("_file", F.floor(place * files / F.col("_in_day")))
            .drop(*places.columns)
            .repartition("day", "_file"))
    archive = distinct_lines(rows).select("host", "path", "day", "line", "labels", "shipped_at")
    (archive.sortWithinPartitions("day", "host", "path", "shipped_at")
     .write.mode("errorifexists").option("compression", compression)
     .partitionBy("day").parquet(out))
    # Counts of what was stored: only the columns of the key are read.
    stored = spark.read.schema(archive.schema).parquet(out)
    return stored.groupBy("host", "path", "day").agg(F.count(F.lit(1)).alias("lines"))
