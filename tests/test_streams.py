"""Streaming jobs over tables split into several files: results equal the batch
statement, a restart resumes without loss or repeats, and a replayed
micro-batch changes nothing."""

import glob
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsframe.plans import logs, telemetry
from opsframe.sources.versions import Version, compact, files_per_section, latest_version, publish, read_version, write_parts
from opsframe.streaming.bans import read_bans, read_changes, stream_failure_bans
from tests.compare import assert_same, duck, spark_rows


def split_table(src_dir, name, dest_root, parts, order=None, first=None):
    """Write ``name`` from ``src_dir`` as ``parts`` files under ``dest_root/name.parquet/``,
    in stored order, or in the arrival order that the job relies on; with ``first``, only the first ``first`` files are written now."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.sort_by(order) if order else table
    folder = f"{dest_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]

    def write(indexes):
        for i in indexes:
            path = f"{folder}/part-{i:03d}.parquet"
            pq.write_table(chunks[i], path)
            # The file source reads files oldest first: give each part its own time.
            os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    write(range(first if first is not None else parts))
    return write


def _undo_last_commit(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_log_streams_over_several_files(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    root = f"{scratch}/in"
    split_table(src, "log_lines", root, 5)
    con = duck(src)
    assert_same(logs.log_volume_stream(spark, root, out=f"{scratch}/vol", max_files_per_trigger=1), con,
                logs.LOG_VOLUME_STREAM_SQL)
    for _ in range(2):  # the second run finds nothing new
        assert_same(logs.log_ship(spark, root, out=f"{scratch}/ship", max_files_per_trigger=1), con, logs.LOG_SHIP_SQL)


def test_ban_stream_equals_batch_in_any_order(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    expected = spark_rows(logs.ssh_failure_bans(spark, src))
    # By time of shipping, and in stored order, which is days out of event order.
    for name, order in {"shipped": "shipped_at", "stored": None}.items():
        root = f"{scratch}/{name}"
        split_table(src, "log_lines", root, 4, order)
        assert spark_rows(logs.ssh_failure_bans_stream(spark, root, out=f"{root}-bans", max_files_per_trigger=1)) == expected


def test_metric_rollup_stream_over_several_files(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    root = f"{scratch}/in"
    split_table(src, "metric_samples", root, 5)
    out = f"{scratch}/rollup"
    result = telemetry.metric_rollup_stream(spark, root, out=out, max_files_per_trigger=1)
    assert_same(result, duck(src), telemetry.METRIC_ROLLUP_STREAM_SQL)
    again = telemetry.metric_rollup_stream(spark, root, out=out, max_files_per_trigger=1)
    assert_same(again, duck(src), telemetry.METRIC_ROLLUP_STREAM_SQL)


def test_ban_stream_restart_emits_each_ban_once(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    root = f"{scratch}/in"
    write_rest = split_table(src, "log_lines", root, 6, "shipped_at", first=3)
    out = f"{scratch}/bans"
    logs.ssh_failure_bans_stream(spark, root, out=out, max_files_per_trigger=1)
    write_rest([3, 4, 5])
    final = spark_rows(logs.ssh_failure_bans_stream(spark, root, out=out, max_files_per_trigger=1))
    assert final == spark_rows(logs.ssh_failure_bans(spark, src))
    changes = read_changes(spark, f"{out}/bans", "host string, ip string")
    assert changes.groupBy("host", "ip", "ban_start", "issued").count().where("count > 1").isEmpty()
    # A batch replayed after a crash changes nothing.
    _undo_last_commit(f"{out}/_checkpoint")
    assert spark_rows(logs.ssh_failure_bans_stream(spark, root, out=out, max_files_per_trigger=1)) == final


def test_late_failures_withdraw_bans(spark, scratch):
    """Made-up failures in minutes; each batch is one file."""
    def arrive(n, minutes):
        rows = [("h", "10.0.0.1", datetime(2026, 6, 1) + timedelta(minutes=m), f"{n}-{i}") for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        stream_failure_bans(stream, ["host", "ip"], ["line"], f"{scratch}/out", f"{scratch}/checkpoint")
        bans = read_bans(spark, f"{scratch}/out", "host string, ip string")
        return sorted((r.ban_start - datetime(2026, 6, 1)).total_seconds() / 60 for r in bans.collect())

    schema = "host string, ip string, ts timestamp, line string"
    assert arrive(0, [10, 11, 12, 30, 31, 32]) == [12, 32]
    assert arrive(1, [9]) == [11, 32]  # the first ban begins earlier
    assert arrive(2, [15]) == [11, 32]  # during a ban
    assert arrive(3, [24, 25, 26]) == [11, 26]  # a ban that covers the second one
    assert arrive(4, [3000]) == [11, 26]
    issued = read_changes(spark, f"{scratch}/out", "host string, ip string").groupBy("issued").count().collect()
    assert {r.issued: r["count"] for r in issued} == {True: 4, False: 2}


def test_versioned_table(spark, scratch):
    """Made-up rows in two days and many small files."""
    schema, table = "n long", f"{scratch}/table"
    rows = spark.range(0, 100, numPartitions=10).select(F.col("id").alias("n"), F.concat(F.lit("2026-06-0"), F.col("id") % 2 + 1).alias("section"))
    assert latest_version(spark, table) == Version() and read_version(spark, table, schema).count() == 0
    assert compact(spark, table, schema).count() == 0
    publish(spark, table, Version(), write_parts(rows.unionAll(rows.where("n < 10")), table))
    first = latest_version(spark, table)
    write_parts(rows, table)  # a writer that stopped before it published
    values = sorted(r.n for r in read_version(spark, table, schema).collect())
    assert values == sorted([*range(100), *range(10)])
    report = compact(spark, table, schema).orderBy("section").collect()
    assert [(r.section, r.lines, r.files_after) for r in report] == [("2026-06-01", 55, 1), ("2026-06-02", 55, 1)]
    assert all(r.files_before > 5 for r in report)
    merged = latest_version(spark, table)
    assert merged.number > first.number and sorted(r.n for r in read_version(spark, table, schema).collect()) == values
    assert sorted(r.n for r in read_version(spark, table, schema, first).collect()) == values  # older readers go on
    assert {(r.files_before, r.files_after) for r in compact(spark, table, schema).collect()} == {(1, 1)}
    assert latest_version(spark, table) == merged
    with pytest.raises(RuntimeError):
        publish(spark, table, first, first.parts)
    # A version without its success marker was never finished.
    os.makedirs(f"{table}/versions/{merged.number + 1:012d}")
    assert latest_version(spark, table) == merged


def test_shipping_writes_few_files(spark, data_dir, scratch):
    root = f"{scratch}/in"
    split_table(f"{data_dir}/odd", "log_lines", root, 3, "shipped_at")
    logs.log_ship(spark, root, out=f"{scratch}/ship", max_files_per_trigger=1)
    version = latest_version(spark, f"{scratch}/ship/lines")
    files = files_per_section(spark, f"{scratch}/ship/lines", version).agg(F.sum("files")).first()[0]
    assert files == len(version.parts) <= 40
