"""Approximate jobs stay within their stated error: quantiles within 1% of rank,
distinct counts within 5%."""

import math

import pandas as pd

from opsframe.plans import logs, telemetry
from tests.compare import duck


def _rank_ok(values, q, got, tol_frac=0.01):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    tol = math.ceil(tol_frac * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_latency_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = logs.access_latency_quantiles(spark, folder).toPandas()
    con = duck(folder)
    raw = con.execute(rf"""SELECT host, CAST(event_time AS DATE) AS day, request_time FROM {logs.ACCESS_SQL}
                          WHERE request_time IS NOT NULL""").df()
    groups = {k: g.request_time.tolist() for k, g in raw.groupby(["host", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.host, pd.Timestamp(r.day))]
        assert r.requests == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r.host, r.day, q)


def test_load_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = telemetry.load_quantiles_daily(spark, folder).toPandas()
    raw = duck(folder).execute("""SELECT DISTINCT instance, ts, value FROM metric_samples
        WHERE metric = 'node_load1' AND value IS NOT NULL AND NOT isnan(value)""").df()
    raw["day"] = raw.ts.dt.tz_convert("UTC").dt.date
    groups = {k: g.value.tolist() for k, g in raw.groupby(["instance", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.instance, r.day)]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_distinct_clients_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.host, r.day): r.clients_estimate for r in logs.distinct_clients_approx(spark, folder).collect()}
    exact = duck(folder).execute(f"""SELECT host, CAST(event_time AS DATE) AS day, count(DISTINCT client_ip) AS n
                                     FROM {logs.ACCESS_SQL} GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for host, day, n in exact:
        assert abs(got[(host, day)] - n) <= 0.05 * n


def test_probe_latency_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = telemetry.probe_latency_daily(spark, folder).toPandas()
    raw = duck(folder).execute("""SELECT DISTINCT probe_id, target, CAST(ts AS DATE) AS day, duration_ms
        FROM probe_results WHERE kind = 'http' AND exit_code = 0""").df()
    groups = {k: g.duration_ms.tolist() for k, g in raw.groupby(["target", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.target, pd.Timestamp(r.day))]
        assert r.probes == len(vals) and r.max_ms == max(vals)
        assert _rank_ok(vals, 0.5, r.p50_ms) and _rank_ok(vals, 0.95, r.p95_ms)
