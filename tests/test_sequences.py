"""Ordered rules: failure bans, container health, incidents, counters, and the
bucketed scans they rely on, each against a plain sequential version."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from opsframe.operators.ordered import previous_values, running, sequence_numbers
from opsframe.operators.sequences import MAX_BURST, counter_rate, failure_bans, health_state, incidents
from opsframe.functions.times import hour_bucket

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_ban_rule_examples(spark):
    examples = [
        ([0, 4, 9], [9]),
        ([0, 6, 11], []),
        # the window is inclusive
        ([0, 5, 10], [10]),
        # failures during a ban are ignored and counting restarts at its end
        ([0, 1, 2, 3, 4, 5, 12, 13, 14], [2, 14]),
        # a failure exactly at the ban end counts
        ([0, 1, 2, 12, 13, 14], [2, 14])]
    rows = [(n, at(m)) for n, (minutes, _) in enumerate(examples) for m in minutes]
    failures = spark.createDataFrame(rows, "ip int, ts timestamp")
    for max_burst in (MAX_BURST, 0):  # both ways of finding bans
        got = failure_bans(failures, ["ip"], "ts", max_burst=max_burst).collect()
        assert sorted((r.ip, r.ban_start) for r in got) == [(n, at(m).replace(tzinfo=None)) for n, (_, bans) in enumerate(examples) for m in bans]


def test_failure_bans_per_key_with_equal_times(spark):
    rows = [("h1", "1.1.1.1", at(m)) for m in (0, 4, 9, 30, 30, 30, 31)] + \
           [("h1", "2.2.2.2", at(m)) for m in (0, 6, 11)] + \
           [("h2", "1.1.1.1", at(m)) for m in (0, 1)]
    df = spark.createDataFrame(rows, "host string, ip string, ts timestamp")
    got = sorted((r.host, r.ip, r.ban_start, r.ban_end, r.failures_in_window)
                 for r in failure_bans(df, ["host", "ip"], "ts").collect())
    assert [(g[0], g[1], g[2]) for g in got] == [("h1", "1.1.1.1", at(9).replace(tzinfo=None)),
                                               ("h1", "1.1.1.1", at(30).replace(tzinfo=None))]
    assert all(g[3] - g[2] == dt.timedelta(minutes=10) and g[4] == 3 for g in got)


def test_failure_bans_match_sequential_walk_on_random_bursts(spark):
    rnd = random.Random(5)
    rows = []
    for key in range(6):
        t = 0.0
        for _ in range(300):
            t += rnd.choice([0.0, 0.5, 2, 4, 7, 15, 60])
            rows.append((f"k{key % 2}", f"10.0.0.{key}", at(t)))
    df = spark.createDataFrame(rows, "host string, ip string, ts timestamp")
    got = sorted((r.host, r.ip, r.ban_start) for r in failure_bans(df, ["host", "ip"], "ts").collect())
    expected = []
    pdf = pd.DataFrame(rows, columns=["host", "ip", "ts"])
    for (h, ip), g in pdf.groupby(["host", "ip"]):
        end, window = None, []
        for t in sorted(g.ts):
            if end is not None and t < end:
                continue
            window = (window + [t])[-3:]
            if len(window) == 3 and window[2] - window[0] <= dt.timedelta(minutes=10):
                expected.append((h, ip, t.replace(tzinfo=None)))
                end, window = t + dt.timedelta(minutes=10), []
    assert got == sorted(expected)


def _health_walk(checks, retries=3, grace=dt.timedelta(seconds=30)):
    """Sequential version: the state machine applied check by check."""
    out = {}
    for target, group in checks.groupby("target"):
        group = group.sort_values(["ts", "probe_id"])
        t0 = group.ts.min()
        state, streak, seen_success = "starting", 0, False
        for r in group.itertuples():
            if r.ok:
                state, streak, seen_success = "healthy", 0, True
            elif not seen_success and r.ts < t0 + grace:
                pass
            else:
                streak += 1
                if streak >= retries:
                    state = "unhealthy"
            out[r.probe_id] = state
    return out


def test_health_state_examples(spark):
    s = 60
    rows = [(1, "db", at(0), True), (2, "db", at(1), False), (3, "db", at(2), False), (4, "db", at(3), False),
            (5, "db", at(4), True),
            # start period: two early failures do not count
            (10, "api", at(0), False), (11, "api", at(10 / s), False), (12, "api", at(1), False),
            (13, "api", at(2), False), (14, "api", at(3), False)]
    df = spark.createDataFrame(rows, "probe_id long, target string, ts timestamp, ok boolean")
    got = {r.probe_id: r.state for r in health_state(df, "target", "ts", "probe_id", F.col("ok")).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5)] == ["healthy", "healthy", "healthy", "unhealthy", "healthy"]
    assert [got[i] for i in (10, 11, 12, 13, 14)] == ["starting", "starting", "starting", "starting", "unhealthy"]


def test_health_state_matches_walk_on_long_random_series(spark):
    rnd = random.Random(9)
    rows, pid = [], 0
    for target in ("a", "b", "c"):
        t = 0.0
        for _ in range(2000):           # spans many hour buckets
            t += rnd.choice([0.1, 0.2, 0.5, 1, 3])
            pid += 1
            rows.append((pid, target, at(t), rnd.random() < 0.6))
    df = spark.createDataFrame(rows, "probe_id long, target string, ts timestamp, ok boolean")
    got = {r.probe_id: r.state for r in health_state(df, "target", "ts", "probe_id", F.col("ok")).collect()}
    pdf = pd.DataFrame(rows, columns=["probe_id", "target", "ts", "ok"])
    assert got == _health_walk(pdf)


def test_incidents_with_recovery_and_open_end(spark):
    rows = [(1, "u", at(0), "UP"), (2, "u", at(1), "DOWN"), (3, "u", at(2), "WARN"), (4, "u", at(3), "UP"),
            (5, "u", at(4), "DOWN")]
    df = spark.createDataFrame(rows, "probe_id long, target string, ts timestamp, status string")
    got = sorted(incidents(df, "target", "ts", "probe_id", F.col("status") == "UP",
                           (F.col("status") == "DOWN").cast("bigint")).collect())
    assert [(r.probes, r.down_probes, r.recovered_at is None) for r in got] == [(2, 1, False), (1, 1, True)]
    assert got[0].recovered_at == at(3).replace(tzinfo=None)


def test_counter_rate_handles_restart(spark):
    rows = [("c", at(0), 100.0), ("c", at(1), 160.0), ("c", at(2), 10.0), ("c", at(3), 70.0)]
    df = spark.createDataFrame(rows, "metric string, ts timestamp, value double")
    rates = [r.rate for r in counter_rate(df, ["metric"], "ts", "value").orderBy("ts").collect()]
    assert rates == pytest.approx([1.0, 10 / 60, 1.0])


def test_bucketed_scans_equal_plain_windows(spark):
    rnd = random.Random(1)
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 3)}", at(rnd.uniform(0, 3000)), rnd.randint(0, 5))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, v long").withColumn("id", F.monotonically_increasing_id())
    order = [F.col("ts"), F.col("id")]
    got = running(df, ["key"], order, hour_bucket("ts"), {"cum": ("sum", F.col("v")), "hi": ("max", F.col("v"))})
    got = sequence_numbers(got, ["key"], order, hour_bucket("ts"))
    got = previous_values(got, ["key"], ["ts", "id"], ["v"], hour_bucket("ts")).toPandas()
    pdf = df.toPandas().sort_values(["key", "ts", "id"])
    pdf["cum"] = pdf.groupby("key").v.cumsum()
    pdf["hi"] = pdf.groupby("key").v.cummax()
    pdf["seq"] = pdf.groupby("key").cumcount() + 1
    pdf["prev_v"] = pdf.groupby("key").v.shift(1)
    merged = got.merge(pdf, on="id", suffixes=("", "_x"))
    assert len(merged) == 3000
    assert (merged.cum == merged.cum_x).all() and (merged.hi == merged.hi_x).all()
    assert (merged.seq == merged.seq_x).all()
    assert ((merged.prev_v == merged.prev_v_x) | (merged.prev_v.isna() & merged.prev_v_x.isna())).all()


def test_container_health_on_odd_tables_matches_walk(spark, data_dir):
    from opsframe.plans.telemetry import container_health_state
    got = {r.probe_id: r.state for r in container_health_state(spark, f"{data_dir}/odd").collect()}
    raw = spark.read.parquet(f"{data_dir}/odd/probe_results.parquet").toPandas()
    raw = raw[(raw.kind == "container") & raw.exit_code.notna()].drop_duplicates("probe_id")
    raw["ok"] = raw.exit_code == 0
    assert got == _health_walk(raw)


@pytest.mark.parametrize("max_burst", [0, 50])
def test_chained_bans_equal_scanned_bans(spark, max_burst):
    """Bursts too large for one task take the pointer-doubling path; same bans."""
    rnd = random.Random(11)
    rows = []
    for key in range(4):
        t = 0.0
        for _ in range(400):
            t += rnd.choice([0.0, 0.3, 1, 2, 3, 4, 6, 30])
            rows.append(("h", f"10.0.0.{key}", at(t)))
    df = spark.createDataFrame(rows, "host string, ip string, ts timestamp")
    scanned = sorted(tuple(r) for r in failure_bans(df, ["host", "ip"], "ts").collect())
    chained = sorted(tuple(r) for r in failure_bans(df, ["host", "ip"], "ts", max_burst=max_burst).collect())
    assert chained == scanned and len(scanned) > 20
