"""Telemetry jobs: website probes, container health checks, host snapshots and
scraped metrics.

Probe and sample tables arrive in arrival order with late and repeated rows;
every job orders by event time itself and counts a repeated row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.functions.probes import classify_probe, probe_line
from opsframe.functions.times import utc_day, utc_hour
from opsframe.operators.ordered import latest_per_key
from opsframe.operators.sequences import counter_increase, counter_rate, health_state, incidents
from opsframe.session import run_folder, use_utc
from opsframe.sources.tables import read_table
from opsframe.streaming.sources import stream_table
from opsframe.streaming.telemetry import latest_versions, stream_metric_rollup


# -- website probes --------------------------------------------------------------------

def http_probes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct URL probes with a known exit code, classified UP, DOWN or WARN."""
    use_utc(spark)
    probes = read_table(spark, root, "probe_results")
    return (probes.where((F.col("kind") == "http") & F.col("exit_code").isNotNull())
            .dropDuplicates(["probe_id"])
            .withColumn("status", classify_probe("exit_code", "http_code")))


_HTTP_PROBES_SQL = """(SELECT DISTINCT *, CASE WHEN exit_code <> 0 THEN 'DOWN'
     WHEN http_code BETWEEN 200 AND 399 THEN 'UP' ELSE 'WARN' END AS status
   FROM probe_results WHERE kind = 'http' AND exit_code IS NOT NULL) AS probes"""


def website_probe_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify each probe and append it to the probe log as a timestamped line."""
    lines = http_probes(spark, root).withColumn(
        "line", probe_line("ts", "status", "target", "exit_code", "http_code"))
    out = out or run_folder(spark, "probe_log")
    lines.select("line").write.mode("append").option("compression", "gzip").text(out)
    return lines.select("probe_id", "ts", "target", "status", "line")


WEBSITE_PROBE_LOG_SQL = f"""
SELECT probe_id, ts, target, status,
       '[' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '] ' || rpad(status, 4, ' ') || ' | ' || target || ' | ' ||
       CASE WHEN status = 'DOWN' THEN 'Connection failed (curl exit code: ' || exit_code || ')'
            ELSE 'HTTP ' || coalesce(CAST(http_code AS VARCHAR), '') END AS line
FROM {_HTTP_PROBES_SQL}
"""


def probe_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of UP probes per target and UTC day, in percent to two decimals."""
    up = (F.col("status") == "UP").cast("bigint")
    daily = (http_probes(spark, root).groupBy("target", utc_day("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("probes"), F.sum(up).alias("up")))
    pct = F.round(F.col("up").cast(T.DecimalType(20, 0)) * 100 / F.col("probes"), 2).cast("double")
    return daily.withColumn("uptime_pct", pct)


PROBE_UPTIME_DAILY_SQL = f"""
SELECT target, CAST(ts AS DATE) AS day, count(*) AS probes, count(*) FILTER (WHERE status = 'UP') AS up,
       round(100.0 * count(*) FILTER (WHERE status = 'UP') / count(*), 2) AS uptime_pct
FROM {_HTTP_PROBES_SQL} GROUP BY ALL
"""


def probe_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive non-UP probes per target, with the time of recovery."""
    probes = http_probes(spark, root)
    return incidents(probes, "target", "ts", "probe_id", F.col("status") == "UP",
                     (F.col("status") == "DOWN").cast("bigint"))


PROBE_INCIDENTS_SQL = f"""
WITH p AS (SELECT target, ts, probe_id, status,
                  sum(CASE WHEN status = 'UP' THEN 1 ELSE 0 END) OVER (PARTITION BY target ORDER BY ts, probe_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM {_HTTP_PROBES_SQL}),
runs AS (SELECT target, run, arg_min(ts, (ts, probe_id)) AS started_at, arg_max(ts, (ts, probe_id)) AS ended_at,
                count(*) AS probes, count(*) FILTER (WHERE status = 'DOWN') AS down_probes
         FROM p WHERE status <> 'UP' GROUP BY target, run)
SELECT r.target, r.started_at, r.ended_at, r.probes, r.down_probes, u.ts AS recovered_at
FROM runs r LEFT JOIN p u ON u.target = r.target AND u.status = 'UP' AND u.run = r.run + 1
"""


# -- container health ---------------------------------------------------------------------

def container_health_state(spark: SparkSession, root: str, retries: int = 3,
                           start_period_seconds: int = 30) -> DataFrame:
    """Health state of each container after every check (retries 3, start period 30 s)."""
    use_utc(spark)
    checks = (read_table(spark, root, "probe_results")
              .where((F.col("kind") == "container") & F.col("exit_code").isNotNull())
              .dropDuplicates(["probe_id"]).select("probe_id", "target", "ts", "exit_code"))
    states = health_state(checks, "target", "ts", "probe_id", F.col("exit_code") == 0, retries,
                          start_period_seconds)
    return states.select("probe_id", "target", "ts", "state")


# -- hosts ------------------------------------------------------------------------------------

def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each host's latest snapshot: greatest time, ties by greatest snapshot id."""
    use_utc(spark)
    return latest_per_key(read_table(spark, root, "host_snapshots"), ["host"], ["ts", "snapshot_id"])


_LATEST_SNAPSHOTS_SQL = """(SELECT * FROM host_snapshots
   QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, snapshot_id DESC) = 1) AS latest"""


def host_resource_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest load, memory used in percent (one decimal, half up) and disk use per host."""
    pct = F.round(F.try_divide(F.col("mem_used").cast(T.DecimalType(24, 0)) * 100,
                               F.col("mem_total").cast(T.DecimalType(24, 0))), 1).cast("double")
    return latest_snapshots(spark, root).select("host", "ts", "load1", pct.alias("mem_used_pct"), "disk_pct")


HOST_RESOURCE_REPORT_SQL = f"""
SELECT host, ts, load1,
       CASE WHEN mem_total = 0 THEN NULL ELSE round(CAST(mem_used AS DECIMAL(24,0)) * 100 / mem_total, 1) END AS mem_used_pct,
       disk_pct
FROM {_LATEST_SNAPSHOTS_SQL}
"""


def _top_processes(spark: SparkSession, root: str, by: str, k: int = 5) -> DataFrame:
    procs = (latest_snapshots(spark, root)
             .select("host", F.explode("processes").alias("p"))
             .select("host", "p.pid", "p.user", "p.command", f"p.{by}"))
    w = Window.partitionBy("host").orderBy(F.col(by).desc_nulls_last(), F.col("pid").asc())
    return (procs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("host", "rank", "pid", "user", "command", by))


def top_processes_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Top five processes by CPU in each host's latest snapshot."""
    return _top_processes(spark, root, "cpu")


def top_processes_mem(spark: SparkSession, root: str) -> DataFrame:
    """Top five processes by memory in each host's latest snapshot."""
    return _top_processes(spark, root, "mem")


def _top_processes_sql(by: str) -> str:
    return f"""
SELECT host, CAST(rank AS INT) AS rank, pid, "user", command, {by} FROM (
  SELECT host, p.pid AS pid, p.user AS "user", p.command AS command, p.{by} AS {by},
         row_number() OVER (PARTITION BY host ORDER BY p.{by} DESC NULLS LAST, p.pid) AS rank
  FROM (SELECT host, unnest(processes) AS p FROM {_LATEST_SNAPSHOTS_SQL}))
WHERE rank <= 5
"""


TOP_PROCESSES_CPU_SQL = _top_processes_sql("cpu")
TOP_PROCESSES_MEM_SQL = _top_processes_sql("mem")


# -- metrics ------------------------------------------------------------------------------------

def clean_samples(spark: SparkSession, root: str, metric: str | None = None,
                  suffix: str | None = None) -> DataFrame:
    """Samples with a real value, a repeated sample once (one sample per series and time)."""
    use_utc(spark)
    s = read_table(spark, root, "metric_samples")
    if metric is not None:
        s = s.where(F.col("metric") == metric)
    if suffix is not None:
        s = s.where(F.col("metric").endswith(suffix))
    return (s.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .dropDuplicates(["instance", "metric", "ts"]))


def _clean_samples_sql(where: str) -> str:
    return f"""(SELECT DISTINCT ts, metric, job, instance, value FROM metric_samples
   WHERE value IS NOT NULL AND NOT isnan(value) AND {where}) AS samples"""


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of every ``*_total`` series between consecutive samples; a drop is a restart."""
    series = ["metric", "job", "instance"]
    rates = counter_rate(clean_samples(spark, root, suffix="_total"), series, "ts", "value")
    return rates.select("metric", "job", "instance", "ts", "rate")


_INCREASE_SQL = """(SELECT metric, job, instance, ts,
     CASE WHEN value < prev THEN value ELSE value - prev END AS increase,
     (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
   FROM (SELECT *, lag(value) OVER w AS prev, lag(ts) OVER w AS prev_ts FROM {src}
         WINDOW w AS (PARTITION BY metric, job, instance ORDER BY ts))
   WHERE prev_ts IS NOT NULL) AS inc"""

COUNTER_RATES_SQL = f"""
SELECT metric, job, instance, ts, increase / seconds AS rate
FROM {_INCREASE_SQL.format(src=_clean_samples_sql("suffix(metric, '_total')"))}
"""


def service_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the ``up`` series per scrape target and UTC day."""
    return (clean_samples(spark, root, metric="up")
            .groupBy("instance", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("availability")))


SERVICE_AVAILABILITY_DAILY_SQL = f"""
SELECT instance, CAST(ts AS DATE) AS day, count(*) AS samples, avg(value) AS availability
FROM {_clean_samples_sql("metric = 'up'")} GROUP BY ALL
"""


def request_totals_by_job_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests served per job and UTC hour, from counter increases with restarts handled."""
    inc = counter_increase(clean_samples(spark, root, metric="http_requests_total"),
                           ["metric", "job", "instance"], "ts", "value")
    return inc.groupBy("job", utc_hour("ts").alias("hour")).agg(F.sum("increase").alias("requests"))


REQUEST_TOTALS_BY_JOB_HOURLY_SQL = f"""
SELECT job, date_trunc('hour', ts) AS hour, sum(increase) AS requests
FROM {_INCREASE_SQL.format(src=_clean_samples_sql("metric = 'http_requests_total'"))} GROUP BY ALL
"""


def load_quantiles_daily(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median, p90 and p99 of ``node_load1`` per instance."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (clean_samples(spark, root, metric="node_load1")
            .groupBy("instance", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("instance", "day", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def metric_rollup_stream(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly count, min, mean and max per series, computed on the sample stream.

    Hours are emitted while the stream runs and corrected when late samples arrive.
    """
    use_utc(spark)
    out = out or run_folder(spark, "metric_rollup")
    series = ["metric", "job", "instance"]
    stream_metric_rollup(stream_table(spark, root, "metric_samples", max_files_per_trigger),
                         f"{out}/hours", f"{out}/_checkpoint", series)
    return latest_versions(spark, f"{out}/hours", [*series, "window_start"],
                           ["samples", "min_value", "avg_value", "max_value"])


METRIC_ROLLUP_STREAM_SQL = """
SELECT metric, job, instance, date_trunc('hour', ts) AS window_start, count(*) AS samples,
       min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT DISTINCT ts, metric, job, instance, value FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value))
GROUP BY ALL
"""


def probe_latency_daily(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Response time of website probes that connected (exit code 0), per target and UTC day:
    probe count, approximate median and 95th percentile, and the maximum, in milliseconds."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    connected = http_probes(spark, root).where(F.col("exit_code") == 0)
    return (connected.groupBy("target", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("probes"), q.alias("_q"), F.max("duration_ms").alias("max_ms"))
            .select("target", "day", "probes", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    "max_ms"))
