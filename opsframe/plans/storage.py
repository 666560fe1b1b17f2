"""Jobs over backup listings and the write log of a key-value store."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.times import utc_day
from opsframe.operators.edits import kv_latest as latest_values
from opsframe.session import materialize, run_folder, use_utc
from opsframe.sources.tables import read_table

#: The outermost folder named backup_..., or an archive of that name outside such folders.
BACKUP_FOLDER = r"(?s)^((?:[^/]*/)*?)(backup_[^/]*)/"
BACKUP_ARCHIVE = r"(?s)^((?:[^/]*/)*)(backup_[^/]*\.tar\.gz)$"


def with_backup(files: DataFrame) -> DataFrame:
    """Add to each file of a listing the ``backup`` it belongs to and the ``folder`` that holds this; null for other files."""
    pattern = F.when(F.col("path").rlike(BACKUP_FOLDER), F.lit(1)).when(F.col("path").rlike(BACKUP_ARCHIVE), F.lit(2))

    def part(group: int):
        return (F.when(F.col("_form") == 1, F.regexp_extract("path", BACKUP_FOLDER, group))
                .otherwise(F.regexp_extract("path", BACKUP_ARCHIVE, group)))

    return (files.dropDuplicates(["path"]).withColumn("_form", pattern)
            .withColumns({"backup": F.when(F.col("_form").isNotNull(), F.concat(part(1), part(2))),
                          "folder": F.when(F.col("_form").isNotNull(), F.regexp_replace(part(1), "/$", ""))}).drop("_form"))


def backups(files: DataFrame) -> DataFrame:
    """Backups in a listing ``path, bytes, modified_at``: one row per backup with its
    ``folder``, number of files, bytes, and first and last modification."""
    return (with_backup(files).where("backup is not null").groupBy("backup", "folder")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
                 F.min("modified_at").alias("first_at"), F.max("modified_at").alias("modified_at")))


def age_days(now: datetime) -> Column:
    return F.floor((F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros("modified_at")) / 86_400_000_000).cast("int")


def expired_backups(files: DataFrame, now: datetime, days: int) -> DataFrame:
    """Backups in a listing that are more than ``days`` full days old; a part of a day doesn't count."""
    return (backups(files).withColumn("age_days", age_days(now)).where(F.col("age_days") > days)
            .select("backup", "files", "bytes", "modified_at", "age_days"))


def backup_retention(spark: SparkSession, root: str, now: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc),
                     days: int = 7) -> DataFrame:
    """Backups more than ``days`` full days old, with their size. Logs how many there are; deletes nothing."""
    use_utc(spark)
    expired = materialize(expired_backups(read_table(spark, root, "backup_files"), now, days), "expired-backups")
    logging.getLogger(__name__).info("%d backups have expired", expired.count())
    return expired


def backup_cleanup(spark: SparkSession, root: str, now: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc), days: int = 7,
                   last_day: str = "2026-06-30", out: str | None = None) -> DataFrame:
    """Clear expired backups out of the listing, in folders whose last nightly backup succeeded.

    Old backups go only after a good new one: a folder without a backup of ``last_day`` or later keeps all of its own. Writes the
    listing of the files that remain to ``<out>/remaining``, logs how many backups left it, and returns what goes
    and what stays per folder. The backups themselves are not touched.
    """
    use_utc(spark)
    out = out or run_folder(spark, "backup_cleanup")
    files = with_backup(read_table(spark, root, "backup_files"))
    found = backups(read_table(spark, root, "backup_files"))
    folders = found.groupBy("folder").agg(F.max(utc_day("first_at")).alias("last_day"))
    judged = materialize(found.join(folders, "folder").withColumn("cleaned", F.col("last_day") >= F.to_date(F.lit(last_day)))
                         .withColumn("deleted", F.col("cleaned") & (age_days(now) > days)), "judged-backups")
    deleted = judged.where("deleted").select("backup")
    files.join(deleted, "backup", "left_anti").select("path", "bytes", "modified_at").write.mode("errorifexists").parquet(f"{out}/remaining")
    logging.getLogger(__name__).info("%d expired backups left the listing", deleted.count())

    def size(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("bytes"))), F.lit(0))

    gone = F.col("deleted")
    return (judged.groupBy("folder", "last_day", "cleaned")
            .agg(F.count_if(gone).alias("deleted"), size(gone).alias("deleted_bytes"), F.count_if(~gone).alias("kept"), size(~gone).alias("kept_bytes")))


BACKUP_CLEANUP_SQL = r"""
WITH file AS (SELECT DISTINCT ON (path) * FROM backup_files),
named AS (SELECT *, regexp_extract(path, '(?s)^((?:[^/]*/)*?)(backup_[^/]*)/', ['above', 'name']) AS f,
                 regexp_extract(path, '(?s)^((?:[^/]*/)*)(backup_[^/]*\.tar\.gz)$', ['above', 'name']) AS a FROM file),
backup AS (SELECT CASE WHEN f.name <> '' THEN f ELSE a END AS b, sum(bytes) AS bytes, min(modified_at) AS first_at, max(modified_at) AS last_at
           FROM named WHERE f.name <> '' OR a.name <> '' GROUP BY 1),
judged AS (SELECT *, max(CAST(first_at AS DATE)) OVER (PARTITION BY b.above) AS last_day,
                  epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_at) >= 8 * 86400000000 AS expired FROM backup)
SELECT regexp_replace(b.above, '/$', '') AS folder, last_day, last_day >= DATE '2026-06-30' AS cleaned,
       count(*) FILTER (expired AND last_day >= DATE '2026-06-30') AS deleted,
       coalesce(sum(bytes) FILTER (expired AND last_day >= DATE '2026-06-30'), 0) AS deleted_bytes,
       count(*) FILTER (NOT (expired AND last_day >= DATE '2026-06-30')) AS kept,
       coalesce(sum(bytes) FILTER (NOT (expired AND last_day >= DATE '2026-06-30')), 0) AS kept_bytes
FROM judged GROUP BY b.above, last_day
"""


def backup_gaps(spark: SparkSession, root: str, last_day: str = "2026-06-30") -> DataFrame:
    """Runs of days without a backup, per folder, from its first backup to ``last_day``."""
    use_utc(spark)
    end = F.to_date(F.lit(last_day))
    days = (backups(read_table(spark, root, "backup_files")).select("folder", utc_day("first_at").alias("day"))
            .where(F.col("day") <= end).distinct())
    following = F.coalesce(F.lead("day").over(Window.partitionBy("folder").orderBy("day")), F.date_add(end, 1))
    return (days.withColumn("_next", following).withColumn("days", F.date_diff("_next", "day") - 1).where(F.col("days") > 0)
            .select("folder", F.date_add("day", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), "days"))


def kv_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every key: that of its newest write, null included."""
    writes = read_table(spark, root, "kv_writes").withColumn("write", F.struct("value", "seq"))
    return latest_values(writes, "key", "write", "seq").select("key", "write.value", "write.seq")
