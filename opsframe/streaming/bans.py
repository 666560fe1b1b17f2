"""Bans on a live stream of failures, corrected when failures arrive late.

The state is two tables: the failures seen so far, by day, and the bans issued and withdrawn. Counting
restarts where a ban ends, so a new failure leaves every ban that began before it as it is.
Each batch therefore decides anew only its own addresses, and each of them only from
its oldest new failure on, however late that one is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators.ordered import null_safe_join
from opsframe.operators.sequences import failure_bans
from opsframe.session import materialize
from opsframe.sources.versions import Version, day_of, identity, latest_version, publish, read_version, schema_text, write_new, write_parts
from opsframe.streaming.intake import run_until_caught_up

_MICROS = 1_000_000


def _since(version: Version, micros: int) -> list[str]:
    """The days of a version that can hold times from ``micros`` on."""
    first = (datetime(1970, 1, 1) + timedelta(microseconds=micros)).strftime("%Y-%m-%d")
    return [day for day, _ in version.parts if day >= first]


def current_bans(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., ban_start`` of the bans that were issued and not withdrawn since."""
    newest = changes.groupBy(*keys, "ban_start").agg(F.max_by("issued", "batch").alias("issued"))
    return newest.where("issued").select(*keys, "ban_start")


def stream_failure_bans(failures: DataFrame, keys: Sequence[str], known_by: Sequence[str], bans: str, checkpoint: str,
                        max_retry: int = 3, find_seconds: int = 600, ban_seconds: int = 600):
    """Decide bans by the rule of ``failure_bans`` while failures ``keys..., ts`` stream in.

    Failures equal in ``known_by`` (further columns) and ``ts`` are one failure read twice. The table ``bans`` gets
    each ban once as it is issued and, should a late failure change it, once as it is withdrawn; ``read_bans`` gives those in
    force. These equal a batch run over the same failures, in whatever order and batches they came. A batch that is replayed after
    a crash changes nothing that it had already stored.
    """
    spark, stored_table = failures.sparkSession, f"{checkpoint}/failures"
    look_back = (find_seconds + ban_seconds) * _MICROS

    def process(batch: DataFrame, batch_id: int) -> None:
        stored, decided = latest_version(spark, stored_table), latest_version(spark, bans)
        if batch_id <= stored.batch:
            return
        rows = batch.select(*keys, "ts", identity("ts", *known_by), day_of("ts"))
        new = Version(parts=tuple(write_new(rows, stored_table, stored)))
        if not new.parts:
            return
        known = Version(parts=stored.parts + new.parts)
        if batch_id > decided.batch:
            changes = decide(new, known, decided, schema_text(rows.schema, [*keys, "ts"]), batch_id)
            publish(spark, bans, decided, [*decided.parts, *changes], batch_id)
        publish(spark, stored_table, stored, known.parts, batch_id)

    def decide(new: Version, known: Version, decided: Version, schema: str, batch_id: int) -> list[tuple[str, str]]:
        first = materialize(read_version(spark, stored_table, schema, new).groupBy(*keys).agg(F.min(F.unix_micros("ts")).alias("_first")), "changed-keys")
        oldest = first.agg(F.min("_first")).first()[0]
        changes = read_version(spark, bans, f"{schema_text(first.schema, keys)}, ban_start timestamp, issued boolean, batch long",
                               decided, _since(decided, oldest - look_back))
        earlier = materialize(null_safe_join(current_bans(changes, keys), first, keys)
                           .withColumn("_start", F.unix_micros("ban_start")).where(F.col("_start") >= F.col("_first") - look_back), "known-bans")
        ends = earlier.where("_start < _first").groupBy(*keys).agg((F.max("_start") + ban_seconds * _MICROS).alias("_end"))
        restart = (null_safe_join(first, ends, keys, "left")
                   .select(*keys, F.greatest(F.col("_first") - find_seconds * _MICROS, "_end").alias("_from")))
        again = null_safe_join(read_version(spark, stored_table, schema, known, _since(known, oldest - look_back)).select(*keys, "ts"), restart, keys)
        found = failure_bans(again.where(F.unix_micros("ts") >= F.col("_from")), keys, "ts", max_retry, find_seconds, ban_seconds)
        both = (found.select(*keys, "ban_start", F.lit(1).alias("_new"))
                .unionByName(earlier.where("_start >= _first").select(*keys, "ban_start", F.lit(-1).alias("_new"))))
        changed = both.groupBy(*keys, "ban_start").agg(F.sum("_new").alias("_new")).where("_new <> 0")
        return write_parts(changed.select(*keys, "ban_start", (F.col("_new") > 0).alias("issued"), F.lit(batch_id).cast("long").alias("batch"),
                                          day_of("ban_start")).repartition("section"), bans)

    return run_until_caught_up(failures.writeStream.foreachBatch(process), checkpoint)


def read_changes(spark: SparkSession, bans: str, keys: str) -> DataFrame:
    """Every ban as it was ``issued`` or withdrawn, with its ``batch``; ``keys`` declares the key columns."""
    return read_version(spark, bans, f"{keys}, ban_start timestamp, issued boolean, batch long")


def read_bans(spark: SparkSession, bans: str, keys: str, ban_seconds: int = 600, max_retry: int = 3) -> DataFrame:
    """The bans in force, with the columns of ``failure_bans``."""
    names = [field.split()[0] for field in keys.split(", ")]
    return (current_bans(read_changes(spark, bans, keys), names)
            .select(*names, "ban_start", F.timestamp_micros(F.unix_micros("ban_start") + ban_seconds * _MICROS).alias("ban_end"),
                    F.lit(max_retry).cast("int").alias("failures_in_window")))
