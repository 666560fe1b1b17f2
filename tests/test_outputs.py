"""Side effects of jobs that write: archives, probe logs, loads, retention."""

import datetime as dt

from opsframe.plans import logs, telemetry
from opsframe.plans.storage import backups, expired_backups
from opsframe.sources.logs import log_ingest
from opsframe.sources.snapshots import list_files, snapshot_backup


def test_archive_keeps_newest_days_per_file(spark, data_dir, scratch):
    out = f"{scratch}/archive"
    kept = logs.log_archive_daily(spark, f"{data_dir}/odd", out=out, keep=3)
    per_file = kept.groupBy("host", "path").count().collect()
    assert per_file and all(r["count"] <= 3 for r in per_file)
    stored = spark.read.parquet(out)
    assert stored.select("day").distinct().count() >= 1
    # every stored line belongs to a kept day
    assert stored.join(kept, ["host", "path", "day"], "left_anti").count() == 0


def test_probe_log_lines_are_written(spark, data_dir, scratch):
    out = f"{scratch}/probe-log"
    result = telemetry.website_probe_log(spark, f"{data_dir}/odd", out=out)
    text = spark.read.text(out)
    assert text.count() == result.count()
    first = text.first().value
    assert first.startswith("[") and " | " in first


def test_backup_retention_drops_fractional_days(spark):
    now = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame([
        ("/backups/backup_a.tar.gz", 1, now - dt.timedelta(days=7, hours=23)),
        ("/backups/backup_b.tar.gz", 1, now - dt.timedelta(days=8)),
        ("/backups/notes.txt", 1, now - dt.timedelta(days=30)),
        ("/backups/backup_c/t/part-0.gz", 1, now - dt.timedelta(days=40))], "path string, bytes long, modified_at timestamp")
    expired = sorted((r.backup, r.age_days) for r in expired_backups(listing, now, days=7).collect())
    assert expired == [("/backups/backup_b.tar.gz", 8), ("/backups/backup_c", 40)]


def test_archive_splits_large_days_without_losing_dedup(spark, data_dir, scratch):
    """With a tiny file size every day is split across writers; counts are unchanged."""
    folder = f"{data_dir}/odd"
    whole = {tuple(r[:3]): r.lines for r in logs.log_archive_daily(spark, folder, out=f"{scratch}/a").collect()}
    split = {tuple(r[:3]): r.lines for r in
             logs.log_archive_daily(spark, folder, out=f"{scratch}/b", lines_per_file=5).collect()}
    assert whole == split


def test_archive_keeps_hosts_of_a_day_together(spark, tables, scratch):
    """A day's archive files follow its lines, not the number of hosts; host names stay text."""
    # Log lines made up for the test.
    noon = [dt.datetime(2026, 6, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = [("/var/log/syslog", f"line {i}", {"host": f"{host:03}"}, at) for host in range(20) for at in noon for i in range(3)]
    folder, out = tables(log_lines=rows + rows[:10]), f"{scratch}/archive"
    kept = logs.log_archive_daily(spark, folder, out=out, keep=2)
    assert sorted(map(tuple, kept.collect())) == [
        (f"{host:03}", "/var/log/syslog", at.date(), 3) for host in range(20) for at in noon[1:]]
    files = spark.read.parquet(out).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == ["day=2026-06-02", "day=2026-06-03"]


def test_log_ingest_reads_matching_files(spark, scratch):
    # Log lines made up for the test.
    rows = [("web-1", "/var/log/nginx/access.log", "GET /\r\nsecond \n"), ("007", "/var/log/nginx/error.log", ""),
            (None, "/var/log/nginx/access.log", " x"), ("web-1", "/var/log/nginx/old/access.log", "deeper"),
            ("web-1", "/var/log/nginx/access.LOG", "capitals"), ("web-1", "/var/log/nginx/accesslog", "no dot")]
    (spark.createDataFrame(rows, "host string, path string, value string")
     .write.partitionBy("host", "path").text(f"{scratch}/logs"))
    found = log_ingest(spark, f"{scratch}/logs", "/var/log/nginx/*.log", "nginx")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("nginx", "web-1", "/var/log/nginx/access.log", "GET /\r"), ("nginx", "web-1", "/var/log/nginx/access.log", "second "),
        ("nginx", "web-1", "/var/log/nginx/access.log", ""), ("nginx", "007", "/var/log/nginx/error.log", ""),
        ("nginx", None, "/var/log/nginx/access.log", " x")], key=repr)


def test_listing_sees_snapshot_folders(spark, scratch):
    taken = dt.datetime(2026, 6, 1, 2, tzinfo=dt.timezone.utc)
    snapshot_backup({"a": spark.range(5), "b": spark.range(3)}, f"{scratch}/snapshots", at=taken)
    found = backups(list_files(spark, f"{scratch}/snapshots")).collect()
    assert len(found) == 1 and found[0].backup.endswith("/snapshots/backup_2026-06-01_02-00-00")
    assert found[0].files >= 2 and found[0].bytes > 0
