"""Reports that bring several sources together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.times import hour_bucket, utc_day
from opsframe.operators.ordered import newest_before
from opsframe.plans.logs import ACCESS_SQL, access_requests, http_status_by_host_hourly, ssh_failures_daily
from opsframe.plans.telemetry import clean_samples
from opsframe.sources.tables import read_table


def host_of(instance: str) -> Column:
    """The host of a scraped instance: what stands before its last colon."""
    return F.regexp_replace(instance, r"(?s):[^:]*$", "")


def server_error_load(spark: SparkSession, root: str) -> DataFrame:
    """Every web server error beside the newest load that its host had reported by then."""
    errors = access_requests(spark, root).where(F.col("status").between(500, 599)).select("host", "event_time", "status", "line")
    loads = (clean_samples(spark, root, metric="node_load1")
             .select(host_of("instance").alias("host"), F.col("ts").alias("load_at"), F.col("value").alias("load1")))
    return (newest_before(errors, loads, ["host"], "event_time", "load_at", hour_bucket)
            .select("host", "event_time", "status", "line", "sample.load1", "sample.load_at"))


SERVER_ERROR_LOAD_SQL = f"""
WITH error AS (SELECT host, event_time, status, line FROM {ACCESS_SQL} WHERE status BETWEEN 500 AND 599),
load AS (SELECT regexp_replace(instance, '(?s):[^:]*$', '') AS host, ts, max(value) AS value
         FROM metric_samples WHERE metric = 'node_load1' AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT error.host, event_time, status, line, load.value AS load1, load.ts AS load_at
FROM error ASOF LEFT JOIN load ON error.host = load.host AND error.event_time >= load.ts
"""


def host_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """Availability, load, disk use, web requests and failed logins per host and UTC day.

    Every source is reduced to one row per host and day before they meet. A host and
    day that only some sources know still appears: measures are null there, counts 0.
    """
    samples = clean_samples(spark, root).where(F.col("metric").isin("up", "node_load1"))

    def mean_of(metric: str):
        return F.avg(F.when(F.col("metric") == metric, F.col("value")))

    host = host_of("instance")
    parts = [
        samples.groupBy(host.alias("host"), utc_day("ts").alias("day"))
        .agg(mean_of("up").alias("availability"), mean_of("node_load1").alias("load_avg")),
        read_table(spark, root, "host_snapshots").where("disk_pct is not null")
        .groupBy("host", utc_day("ts").alias("day")).agg(F.max("disk_pct").alias("disk_max")),
        http_status_by_host_hourly(spark, root).where("host is not null").groupBy("host", utc_day("hour").alias("day"))
        .agg(F.sum("requests").alias("requests"),
             F.sum(F.when(F.col("status_class") == "5xx", F.col("requests")).otherwise(0)).alias("server_errors")),
        ssh_failures_daily(spark, root).where("host is not null").select("host", "day", F.col("failures").alias("failed_logins")),
    ]
    joined = reduce(lambda a, b: a.join(b, ["host", "day"], "full"), parts)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "server_errors", "failed_logins")]
    return joined.select("host", "day", "availability", "load_avg", "disk_max", *counts)
