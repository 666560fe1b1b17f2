"""Backup, key-value, state-history, register and overview jobs against DuckDB statements."""

from datetime import datetime, timedelta

import pytest

from opsframe.functions.times import hour_bucket
from opsframe.operators.ordered import newest_before
from opsframe.plans import inventory, overview, storage
from tests.compare import assert_same, duck

BACKUPS_SQL = r"""
SELECT above || name AS backup, regexp_replace(above, '/$', '') AS folder, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes,
       min(modified_at) AS first_at, max(modified_at) AS modified_at
FROM (SELECT *, CASE WHEN p[2] <> '' THEN p[1] ELSE a[1] END AS above, CASE WHEN p[2] <> '' THEN p[2] ELSE a[2] END AS name
      FROM (SELECT *, [regexp_extract(path, '(?s)^((?:[^/]*/)*?)(backup_[^/]*)/', 1), regexp_extract(path, '(?s)^((?:[^/]*/)*?)(backup_[^/]*)/', 2)] AS p,
                   [regexp_extract(path, '(?s)^((?:[^/]*/)*)(backup_[^/]*\.tar\.gz)$', 1), regexp_extract(path, '(?s)^((?:[^/]*/)*)(backup_[^/]*\.tar\.gz)$', 2)] AS a
            FROM (SELECT DISTINCT * FROM backup_files)))
WHERE name <> '' GROUP BY above, name"""

STATEMENTS = {
    storage.backup_retention: f"""SELECT backup, files, bytes, modified_at, CAST(age AS INTEGER) AS age_days
        FROM (SELECT *, floor(epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - modified_at) / 86400) AS age FROM ({BACKUPS_SQL})) WHERE age > 7""",
    storage.backup_gaps: f"""WITH have AS (SELECT DISTINCT folder, CAST(first_at AS DATE) AS day FROM ({BACKUPS_SQL})),
        days AS (SELECT folder, unnest(generate_series(min(day), DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day FROM have GROUP BY folder),
        missing AS (SELECT * FROM days EXCEPT SELECT * FROM have),
        runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY folder ORDER BY day) AS INTEGER) AS run FROM missing)
        SELECT folder, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days FROM runs GROUP BY folder, run""",
    storage.kv_latest: "SELECT key, value, seq FROM (SELECT DISTINCT * FROM kv_writes) QUALIFY seq = max(seq) OVER (PARTITION BY key)",
    inventory.resource_state_history: """WITH o AS (SELECT DISTINCT resource_id, observed_at, state FROM resources),
        m AS (SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS new FROM o
              WINDOW w AS (PARTITION BY resource_id ORDER BY observed_at)),
        p AS (SELECT *, sum(new) OVER (PARTITION BY resource_id ORDER BY observed_at) AS period FROM m)
        SELECT resource_id, any_value(state) AS state, min(observed_at) AS valid_from,
               lead(min(observed_at)) OVER (PARTITION BY resource_id ORDER BY period) AS valid_to, count(*) AS observations
        FROM p GROUP BY resource_id, period""",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_matches_sql(spark, data_dir, job, folder):
    assert_same(job(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}"), STATEMENTS[job])


def test_overview_keeps_hosts_of_every_source(spark, data_dir):
    con = duck(f"{data_dir}/odd")
    rows = overview.host_daily_overview(spark, f"{data_dir}/odd").collect()
    assert len({(r.host, r.day) for r in rows}) == len(rows)
    disks = con.execute("SELECT host, CAST(ts AS DATE), max(disk_pct) FROM host_snapshots WHERE disk_pct IS NOT NULL GROUP BY ALL").fetchall()
    assert {(r.host, r.day, r.disk_max) for r in rows if r.disk_max is not None} == set(disks)
    assert all(r.requests >= r.server_errors >= 0 and r.failed_logins >= 0 for r in rows)


def test_cleanup_lists_what_remains(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    report = storage.backup_cleanup(spark, root, out=scratch).collect()
    files = spark.read.parquet(f"{root}/backup_files.parquet").dropDuplicates(["path"])
    remaining = spark.read.parquet(f"{scratch}/remaining")
    assert files.count() > remaining.count() and remaining.join(files, "path", "left_anti").isEmpty()
    kept = storage.backups(remaining).groupBy("folder").count().collect()
    assert {r.folder: r["count"] for r in kept} == {r.folder: r.kept for r in report}
    assert all(r.kept > 0 for r in report)


def test_newest_sample_before(spark):
    """Made-up times in minutes."""
    def at(minute):
        return datetime(2026, 6, 1) + timedelta(minutes=minute)

    rows = [("a", at(5), 1), ("a", at(5), 1), ("a", at(900), 2), ("a", at(1), 3), (None, at(50), 4), ("b", at(50), 5)]
    samples = [("a", at(2), 1.0), ("a", at(5), 2.0), ("a", at(5), 3.0), ("a", at(6), 4.0), ("c", at(1), 5.0), (None, at(1), 6.0)]
    found = newest_before(spark.createDataFrame(rows, "host string, at timestamp, n int"), spark.createDataFrame(samples, "host string, ts timestamp, value double"),
                          ["host"], "at", "ts", hour_bucket)
    got = sorted((r.n, r.sample and (r.sample.ts, r.sample.value)) for r in found.collect())
    assert got == [(1, (at(5), 3.0)), (1, (at(5), 3.0)), (2, (at(6), 4.0)), (3, None), (4, None), (5, None)]
