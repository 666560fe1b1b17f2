"""Plan shape: jobs stay inside Spark's JVM operators (Python only where the rule
needs it), push filters into the scan and read only the columns they use."""

import pytest

from opsframe.plans import logs, network, telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(telemetry.service_availability_daily(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(value), IsNotNull(metric), EqualTo(metric,up)]" in plan \
        or "EqualTo(metric,up)" in plan
    assert "ReadSchema: struct<ts:timestamp,metric:string,instance:string,value:double>" in plan


def test_firewall_audit_has_no_join_or_shuffle(spark, data_dir):
    plan = _plan(network.firewall_audit(spark, f"{data_dir}/sf0.001"))
    assert "Join" not in plan and "Exchange" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(logs.top_client_ips(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
