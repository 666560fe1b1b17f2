"""Log analytics over shipped lines: search, access-log statistics, SSH
failures and bans, website-monitor records, per-host sequences and archives.

Every job filters to the file it needs before dropping repeated rows, so the
deduplication shuffle only moves the relevant lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.logparse import (ACCESS_LOG, AUTH_LOG, PROBE_LOG, access_fields,
                                         failed_login_ip, probe_fields, rfc3339_time)
from opsframe.functions.times import minute_bucket, utc_day, utc_hour
from opsframe.operators.ordered import sequence_numbers
from opsframe.operators.sequences import failure_bans
from opsframe.session import materialize, run_folder, use_utc
from opsframe.sources.logs import LINES_PER_FILE, distinct_lines, label, labels_key, log_archive
from opsframe.sources.tables import read_table
from opsframe.sources.versions import read_version
from opsframe.streaming.bans import read_bans, stream_failure_bans
from opsframe.streaming.sources import stream_table
from opsframe.streaming.telemetry import SHIPPED_SCHEMA, latest_versions, stream_line_counts, stream_log_tail


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "log_lines")


def access_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct access-log rows in combined format, with parsed fields."""
    rows = distinct_lines(_lines(spark, root).where(F.col("path") == ACCESS_LOG))
    return (rows.withColumns(access_fields("line")).where(F.col("event_time").isNotNull())
            .withColumn("host", label("host")))


# DuckDB: distinct access rows in combined format with their fields.
ACCESS_SQL = r"""(SELECT labels['host'] AS host, line,
   regexp_extract(line, '^(\S+) ', 1) AS client_ip,
   strptime(regexp_extract(line, '^\S+ \S+ \S+ \[([^\]]+)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS event_time,
   CAST(regexp_extract(line, '^\S+ \S+ \S+ \[[^\]]+\] "[^"]*" ([0-9]{3}) ', 1) AS INT) AS status,
   TRY_CAST(regexp_extract(line, ' rt=([0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS request_time
 FROM (SELECT DISTINCT * FROM log_lines WHERE path = '/var/log/nginx/access.log')
 WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"')) AS access"""


def log_search(spark: SparkSession, root: str, job: str = "system", pattern: str = r"\bERROR\b") -> DataFrame:
    """Distinct lines of one job matching a case-sensitive regular expression anywhere in the text."""
    rows = _lines(spark, root).where((label("job") == job) & F.col("line").rlike(pattern))
    return distinct_lines(rows).select(label("host").alias("host"), "shipped_at", "line")


LOG_SEARCH_SQL = r"""
SELECT labels['host'] AS host, shipped_at, line
FROM (SELECT DISTINCT * FROM log_lines WHERE labels['job'] = 'system')
WHERE regexp_matches(line, '\bERROR\b')
"""


def parse_probe_log(spark: SparkSession, root: str) -> DataFrame:
    """Website-monitor lines read back into probe records."""
    rows = distinct_lines(_lines(spark, root).where(F.col("path") == PROBE_LOG))
    return (rows.withColumns(probe_fields("line")).where(F.col("ts").isNotNull())
            .select(label("host").alias("host"), "ts", "status", "url", "http_code", "exit_code"))


PARSE_PROBE_LOG_SQL = r"""
SELECT labels['host'] AS host,
       CAST(regexp_extract(line, '^\[([0-9-]+ [0-9:]+)\]', 1) || '+00' AS TIMESTAMPTZ) AS ts,
       trim(regexp_extract(line, '^\[[^\]]*\] ([^|]*)\|', 1)) AS status,
       trim(regexp_extract(line, '^\[[^\]]*\] [^|]*\|([^|]*)\|', 1)) AS url,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(line, '^\[[^\]]*\] [^|]*\|[^|]*\|(.*)$', 1), 'HTTP ([0-9]+)', 1), '') AS INT) AS http_code,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(line, '^\[[^\]]*\] [^|]*\|[^|]*\|(.*)$', 1), 'curl exit code: ([0-9]+)', 1), '') AS INT) AS exit_code
FROM (SELECT DISTINCT * FROM log_lines WHERE path = '/var/log/website-monitor.log')
WHERE regexp_matches(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] ([^|]*)\|([^|]*)\|(.*)$')
"""


def http_status_by_host_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests per host, UTC hour and status class (2xx, 3xx...)."""
    return (access_requests(spark, root)
            .groupBy("host", utc_hour("event_time").alias("hour"),
                     F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests")))


HTTP_STATUS_BY_HOST_HOURLY_SQL = f"""
SELECT host, date_trunc('hour', event_time) AS hour, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS requests
FROM {ACCESS_SQL} GROUP BY ALL
"""


def access_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and tail request time per host and UTC day.

    ``percentile_approx`` merges fixed-size sketches from each task, so the
    cost is independent of how many requests a host has; every returned value
    is an observed request time whose rank is within ``1/accuracy`` of the exact one.
    """
    q = F.percentile_approx("request_time", [0.5, 0.95, 0.99], accuracy)
    return (access_requests(spark, root).where(F.col("request_time").isNotNull())
            .groupBy("host", utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("host", "day", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def distinct_clients_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct client addresses per host and UTC day.

    Uses a DataSketches HLL sketch: each task builds a fixed-size sketch per
    group (at most ``2^lg_k`` bytes) and only sketches are shuffled and merged.
    Small sets are kept as exact lists of hashed addresses, so small counts are
    exact; large ones have a relative error of about ``1.04 / sqrt(2^lg_k)``
    (0.8% at the default).
    """
    return (access_requests(spark, root)
            .groupBy("host", utc_day("event_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_k)).alias("clients_estimate")))


def top_client_ips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses per host; ties by address."""
    counts = access_requests(spark, root).groupBy("host", "client_ip").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("host").orderBy(F.desc("requests"), F.asc("client_ip"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("host", F.col("rank").cast("int").alias("rank"), "client_ip", "requests"))


TOP_CLIENT_IPS_SQL = f"""
SELECT host, CAST(rank AS INT) AS rank, client_ip, requests FROM (
  SELECT host, client_ip, requests, row_number() OVER (PARTITION BY host ORDER BY requests DESC, client_ip) AS rank
  FROM (SELECT host, client_ip, count(*) AS requests FROM {ACCESS_SQL} GROUP BY ALL))
WHERE rank <= 10
"""


def log_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """SSH events of each host numbered by event time, then shipping time, then text."""
    rows = distinct_lines(_lines(spark, root).where(label("job") == "sshd"))
    events = (rows.withColumn("event_time", rfc3339_time("line")).where(F.col("event_time").isNotNull())
              .select(label("host").alias("host"), "event_time", "shipped_at", "line"))
    numbered = sequence_numbers(events, ["host"], [F.col("event_time"), F.col("shipped_at"), F.col("line")],
                                minute_bucket("event_time"))
    return numbered.select("host", "seq", "event_time", "line")


LOG_EVENT_SEQUENCE_SQL = r"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY event_time, shipped_at, line) AS seq, event_time, line
FROM (SELECT labels['host'] AS host, shipped_at, line,
             TRY_CAST(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}))', 1) AS TIMESTAMPTZ) AS event_time
      FROM (SELECT DISTINCT * FROM log_lines WHERE labels['job'] = 'sshd'))
WHERE event_time IS NOT NULL
"""


def ssh_failures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct failed SSH logins as ``(host, ip, ts)``."""
    rows = _lines(spark, root).where((F.col("path") == AUTH_LOG) & F.col("line").contains("Failed password for"))
    return (distinct_lines(rows)
            .select(label("host").alias("host"), failed_login_ip("line").alias("ip"),
                    rfc3339_time("line").alias("ts"))
            .where(F.col("ip").isNotNull() & F.col("ts").isNotNull()))


_FAILURES_SQL = r"""(SELECT host, ip, ts FROM (
   SELECT labels['host'] AS host,
          NULLIF(regexp_extract(line, ' from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port', 1), '') AS ip,
          TRY_CAST(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}))', 1) AS TIMESTAMPTZ) AS ts
   FROM (SELECT DISTINCT * FROM log_lines WHERE path = '/var/log/auth.log' AND contains(line, 'Failed password for')))
 WHERE ip IS NOT NULL AND ts IS NOT NULL) AS failures"""


def ssh_failures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins and distinct attacking addresses per host and UTC day."""
    return (ssh_failures(spark, root)
            .groupBy("host", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("ip").alias("addresses")))


SSH_FAILURES_DAILY_SQL = f"""
SELECT host, CAST(ts AS DATE) AS day, count(*) AS failures, count(DISTINCT ip) AS addresses
FROM {_FAILURES_SQL} GROUP BY ALL
"""


def ssh_failure_bans(spark: SparkSession, root: str, max_retry: int = 3, find_seconds: int = 600,
                     ban_seconds: int = 600) -> DataFrame:
    """Ban intervals for addresses with three failed logins within ten minutes on a host."""
    return failure_bans(ssh_failures(spark, root), ["host", "ip"], "ts", max_retry, find_seconds, ban_seconds)


ARCHIVE_KEEP = 14


def log_archive_daily(spark: SparkSession, root: str, out: str | None = None, keep: int = ARCHIVE_KEEP,
                      compression: str = "gzip", lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Split each host's log files by UTC day into compressed archives and keep the
    ``keep`` newest days that have lines; returns the distinct lines stored per day."""
    out = out or run_folder(spark, "log_archive")
    return log_archive(_lines(spark, root), out, keep=keep, compression=compression,
                       lines_per_file=lines_per_file)


LOG_ARCHIVE_DAILY_SQL = """
SELECT host, path, day, lines FROM (
  SELECT host, path, day, count(*) AS lines,
         row_number() OVER (PARTITION BY host, path ORDER BY day DESC) AS rk
  FROM (SELECT DISTINCT labels['host'] AS host, path, CAST(shipped_at AS DATE) AS day, line, labels, shipped_at
        FROM log_lines)
  GROUP BY host, path, day)
WHERE rk <= 14
"""


# -- streams ---------------------------------------------------------------------------------

def log_ship(spark: SparkSession, root: str, out: str | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ship log lines continuously into a table with labels and parsed event time."""
    use_utc(spark)
    out = out or run_folder(spark, "log_ship")
    stream_log_tail(stream_table(spark, root, "log_lines", max_files_per_trigger), f"{out}/lines",
                    f"{out}/_checkpoint")
    return read_version(spark, f"{out}/lines", SHIPPED_SCHEMA).select("host", "job", "path", "event_time", "line", "shipped_at")


LOG_SHIP_SQL = r"""
SELECT labels['host'] AS host, labels['job'] AS job, path,
  CASE
    WHEN path = '/var/log/nginx/access.log' THEN
      try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z')
    WHEN path IN ('/var/log/auth.log', '/var/log/syslog') THEN
      TRY_CAST(NULLIF(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}))', 1), '') AS TIMESTAMPTZ)
    WHEN path = '/var/log/website-monitor.log' THEN
      TRY_CAST(NULLIF(regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] [^|]*\|[^|]*\|', 1), '') || '+00' AS TIMESTAMPTZ)
  END AS event_time,
  line, shipped_at
FROM (SELECT DISTINCT * FROM log_lines)
"""


def log_volume_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of shipped lines per job, host and hour (repeats included)."""
    use_utc(spark)
    out = out or run_folder(spark, "log_volume")
    stream_line_counts(stream_table(spark, root, "log_lines", max_files_per_trigger), f"{out}/counts",
                       f"{out}/_checkpoint")
    return latest_versions(spark, f"{out}/counts", ["job", "host", "hour"], ["lines"])


LOG_VOLUME_STREAM_SQL = """
SELECT labels['job'] AS job, labels['host'] AS host, date_trunc('hour', shipped_at) AS hour, count(*) AS lines
FROM log_lines GROUP BY ALL
"""


def ssh_failure_bans_stream(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """SSH ban intervals decided on the live log stream: those in force after the last line.

    Lines may be any time late; a ban that a late one changes is withdrawn and decided again.
    """
    use_utc(spark)
    out = out or run_folder(spark, "ssh_bans_stream")
    lines = stream_table(spark, root, "log_lines", max_files_per_trigger)
    failures = (lines.where((F.col("path") == AUTH_LOG) & F.col("line").contains("Failed password for"))
                .select(label("host").alias("host"), failed_login_ip("line").alias("ip"), rfc3339_time("line").alias("ts"),
                        "line", "shipped_at", labels_key("labels").alias("labels_key"))
                .where(F.col("ip").isNotNull() & F.col("ts").isNotNull()))
    stream_failure_bans(failures, ["host", "ip"], ["line", "shipped_at", "labels_key"], f"{out}/bans", f"{out}/_checkpoint")
    return read_bans(spark, f"{out}/bans", "host string, ip string")


# Accepted SSH login: method, user and source address.
ACCEPTED_LOGIN = r"Accepted (\S+) for (\S+) from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port"


def ssh_accepted_logins_daily(spark: SparkSession, root: str) -> DataFrame:
    """Successful SSH logins per host, user and UTC day, with the login methods and
    the number of distinct source addresses -- the counterpart of the failure reports."""
    rows = _lines(spark, root).where((F.col("path") == AUTH_LOG) & F.col("line").contains("Accepted "))
    logins = (distinct_lines(rows)
              .where(F.col("line").rlike(ACCEPTED_LOGIN))
              .select(label("host").alias("host"), rfc3339_time("line").alias("ts"),
                      F.regexp_extract("line", ACCEPTED_LOGIN, 1).alias("method"),
                      F.regexp_extract("line", ACCEPTED_LOGIN, 2).alias("user"),
                      F.regexp_extract("line", ACCEPTED_LOGIN, 3).alias("ip"))
              .where(F.col("ts").isNotNull()))
    return (logins.groupBy("host", utc_day("ts").alias("day"), "user")
            .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("ip").alias("addresses"),
                 F.array_sort(F.collect_set("method")).alias("methods")))


SSH_ACCEPTED_LOGINS_DAILY_SQL = r"""
SELECT host, CAST(ts AS DATE) AS day, "user", count(*) AS logins, count(DISTINCT ip) AS addresses,
       list_sort(list(DISTINCT method)) AS methods
FROM (SELECT labels['host'] AS host,
             TRY_CAST(NULLIF(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}))', 1), '') AS TIMESTAMPTZ) AS ts,
             regexp_extract(line, 'Accepted (\S+) for (\S+) from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port', 1) AS method,
             regexp_extract(line, 'Accepted (\S+) for (\S+) from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port', 2) AS "user",
             regexp_extract(line, 'Accepted (\S+) for (\S+) from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port', 3) AS ip
      FROM (SELECT DISTINCT * FROM log_lines WHERE path = '/var/log/auth.log' AND contains(line, 'Accepted '))
      WHERE regexp_matches(line, 'Accepted (\S+) for (\S+) from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port'))
WHERE ts IS NOT NULL
GROUP BY ALL
"""
