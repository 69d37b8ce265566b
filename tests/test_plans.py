"""Plan shapes: the transforms stay in the JVM and filters reach the scan."""

from __future__ import annotations

import pytest

from logalerts.plans import reports, table_jobs

JVM_ONLY = [
    reports.detect_alerts, reports.encode_alerts, reports.decode_alerts, reports.valid_alerts,
    reports.alert_summary, reports.ingest_counters, reports.topic_consume, reports.parse_event_time,
    reports.decoder_disagreement, reports.alert_table_time_range, table_jobs.counter_rate,
    table_jobs.counter_resets, table_jobs.dashboard_rates,
]


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_detection_pushes_its_prefilter(spark, small_dir):
    plan = _plan(reports.detect_alerts(spark, small_dir))
    assert "StringContains(line,Failed password)" in plan
    assert "byte_offset" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_time_range_pushes_bounds(spark, small_dir):
    plan = _plan(reports.alert_table_time_range(spark, small_dir))
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_gateway_history_pushes_agent(spark, small_dir):
    plan = _plan(reports.agent_alert_history(spark, small_dir))
    assert "EqualTo(agent_id,gw-edge-01)" in plan
