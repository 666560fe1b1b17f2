"""Telemetry streams: log shipping, log volume and metric roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.logparse import event_time
from opsframe.functions.times import utc_hour
from opsframe.operators.ordered import null_safe_join
from opsframe.sources.logs import label, labels_key
from opsframe.sources.files import path_exists
from opsframe.sources.versions import ROWS_PER_FILE, Version, day_of, identity, latest_version, publish, read_version, schema_text, write_new
from opsframe.streaming.intake import _write_batch, run_until_caught_up


#: Columns of the table of shipped lines; it has a part for each day of shipping.
SHIPPED_SCHEMA = "host string, job string, path string, event_time timestamp, line string, shipped_at timestamp"


def stream_log_tail(lines: DataFrame, table: str, checkpoint: str, rows_per_file: int = ROWS_PER_FILE):
    """Ship log lines into a versioned table with ``host``, ``job`` and parsed ``event_time``.

    A line shipped twice (equal in every column) is kept once, however late the
    second copy comes. Each micro-batch is published as a whole; one that is replayed after that adds nothing.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, table)
        if batch_id <= before.batch:
            return
        rows = batch.select(label("host").alias("host"), label("job").alias("job"), "path", event_time("path", "line").alias("event_time"),
                            "line", "shipped_at", identity("path", "line", "shipped_at", labels_key("labels")), day_of("shipped_at"))
        new = write_new(rows, table, before, rows_per_file)
        if new:
            publish(spark, table, before, [*before.parts, *new], batch_id)

    return run_until_caught_up(lines.writeStream.foreachBatch(process), checkpoint)


def stream_line_counts(lines: DataFrame, out: str, checkpoint: str):
    """Running count of lines per job, host and UTC hour of shipping.

    Update mode: each batch writes the groups it changed into its own
    partition; the current value of a group is the one from its latest batch.
    State holds one row per group, not per line.
    """
    counts = lines.groupBy(label("job").alias("job"), label("host").alias("host"),
                           utc_hour("shipped_at").alias("hour")).agg(F.count(F.lit(1)).alias("lines"))

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    return run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint)


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Current value per key from per-batch update partitions."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    updates = spark.read.parquet(path)
    latest = updates.groupBy(*[F.col(k) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def stream_metric_rollup(samples: DataFrame, out: str, checkpoint: str, series: Sequence[str]):
    """Count, min, mean and max per series and UTC hour, as running values.

    The stream keeps its samples in a table by day, where repeats are dropped. Each micro-batch reads back the days of its new
    samples, computes their hours anew, and writes these into its own partition; :func:`latest_versions` gives the current ones.
    So a sample counts however late it comes, and neither memory nor the cost of a batch grows with the stream's age.
    """
    spark, stored = samples.sparkSession, f"{checkpoint}/samples"
    hour = utc_hour("ts").alias("window_start")

    def process(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, stored)
        if batch_id <= before.batch:
            return
        rows = batch.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*series, "ts", "value", identity(*series, "ts"), day_of("ts"))
        new = Version(parts=tuple(write_new(rows, stored, before)))
        if not new.parts:
            return
        schema, known = schema_text(rows.drop("identity", "section").schema), Version(parts=before.parts + new.parts)
        changed = read_version(spark, stored, schema, new).select(*series, hour).distinct()
        days = {day for day, _ in new.parts}
        again = null_safe_join(read_version(spark, stored, schema, known, days).select(*series, hour, "ts", "value"), changed, [*series, "window_start"])
        seen = again.groupBy(*series, "window_start").agg(F.array_sort(F.collect_list(F.struct("ts", "value"))).alias("seen"))
        values = F.transform("seen", lambda s: s.value)
        total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        _write_batch(seen.select(*series, "window_start", F.size("seen").cast("bigint").alias("samples"), F.array_min(values).alias("min_value"),
                                 (total / F.size("seen")).alias("avg_value"), F.array_max(values).alias("max_value")), out, batch_id)
        publish(spark, stored, before, known.parts, batch_id)

    return run_until_caught_up(samples.writeStream.foreachBatch(process), checkpoint)
