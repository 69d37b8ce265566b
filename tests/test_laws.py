"""Laws between reports, and checks of queries that SQL cannot state exactly."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logalerts.operators import topic
from logalerts.plans import jobs, reports, table_jobs
from logalerts.plans.tables import read_table
from logalerts.sources import tables

DATASETS = ["small_dir", "odd_dir"]


@pytest.fixture(params=DATASETS)
def data(request):
    return request.getfixturevalue(request.param)


def _counts(frame, key="alert_count"):
    return sum(r[key] for r in frame.collect())


def test_breakdowns_sum_to_total(spark, data):
    total = reports.count_total(spark, data).first()["alert_count"]
    for breakdown in (reports.count_by_rule, reports.count_by_agent, reports.count_by_severity):
        assert _counts(breakdown(spark, data)) == total
    rows = reports.alert_summary(spark, data).collect()
    assert rows[0]["dimension"] == "total" and rows[0]["alert_count"] == total
    for dim in ("rule", "agent", "severity"):
        assert sum(r["alert_count"] for r in rows if r["dimension"] == dim) == total


def test_summary_order(spark, data):
    rows = reports.alert_summary(spark, data).collect()
    dims = [r["dimension"] for r in rows]
    assert dims == sorted(dims, key=["total", "rule", "agent", "severity"].index)
    for dim in ("rule", "agent"):
        labels = [r["label"].encode() for r in rows if r["dimension"] == dim]
        assert labels == sorted(labels)
    sev = [int(r["label"]) for r in rows if r["dimension"] == "severity"]
    assert sev == sorted(sev)


def test_received_plus_malformed_is_non_empty_lines(spark, data):
    counters = {r["metric"]: r["value"] for r in reports.ingest_counters(spark, data).collect()}
    non_empty = read_table(spark, data, "wire_lines").where(F.col("value") != "").count()
    assert counters["alerts_received_total"] + counters["alerts_malformed_total"] == non_empty
    assert _counts(reports.quarantine_by_reason(spark, data), "line_count") == counters["alerts_malformed_total"]
    by_peer = reports.malformed_by_peer(spark, data).collect()
    assert sum(r["received"] for r in by_peer) == counters["alerts_received_total"]
    assert sum(r["malformed"] for r in by_peer) == counters["alerts_malformed_total"]


def test_published_plus_failed_is_accepted(spark, data):
    deliveries = table_jobs.topic_publish(spark, data).collect()
    assert sum(1 for r in deliveries if r["ok"]) == reports.count_total(spark, data).first()["alert_count"]
    off = table_jobs.topic_publish(spark, data, publish=False).collect()
    assert all(r["ok"] is None for r in off)


def test_rates_never_negative(spark, data):
    rates = table_jobs.counter_rate(spark, data).where(F.col("rate") < 0).count()
    assert rates == 0


def test_stored_rule_frequency_sums_to_count(spark, data):
    assert _counts(reports.rules_by_frequency(spark, data), "c") == \
        reports.stored_alert_count(spark, data).first()["alert_count"]
    assert _counts(reports.alerts_by_agent_and_rule(spark, data)) == \
        reports.stored_alert_count(spark, data).first()["alert_count"]


def test_approximate_agents_within_ten_percent(spark, data):
    exact = {r["rule"]: r["n"] for r in reports.valid_alerts(spark, data)
             .rollup("rule").agg(F.countDistinct("agent_id").alias("n")).collect()}
    approx = {r["rule"]: r["agents"] for r in reports.approx_agent_count(spark, data).collect()}
    assert approx.keys() == exact.keys()
    for rule, n in exact.items():
        assert abs(approx[rule] - n) <= 0.1 * n, rule


def test_unparsed_time_by_agent_against_each_row(spark, data):
    valid = reports.valid_alerts(spark, data).select("agent_id", "ts").collect()
    texts = {r["ts_text"]: r["event_time"] for r in reports.parse_event_time(spark, data).collect()}
    want = {}
    for r in valid:
        unparsed, accepted = want.get(r["agent_id"], (0, 0))
        want[r["agent_id"]] = (unparsed + (texts[r["ts"]] is None), accepted + 1)
    want = {a: v for a, v in want.items() if v[0] > 0}
    got = {r["agent_id"]: (r["unparsed"], r["accepted"]) for r in reports.unparsed_time_by_agent(spark, data).collect()}
    assert got == want


def test_topic_load_law_and_normalisation(spark, data):
    records = read_table(spark, data, "alert_topic").count()
    stamp = dt.datetime(2026, 6, 1, 0, 0, 0)
    appended = table_jobs.topic_load_batch(spark, data, ingest_time=stamp)
    consumed = reports.topic_consume(spark, data)
    corrupt = consumed.where("corrupt").count()
    assert appended.count() + corrupt == records
    assert appended.where(F.col("ingest_time") != F.lit(stamp)).count() == 0
    normalized = topic.normalize_alerts(consumed.where(~F.col("corrupt")), F.lit(stamp).cast("timestamp"))
    assert Counter(map(tuple, appended.collect())) == Counter(map(tuple, normalized.collect()))


def test_alert_table_sorted_within_files(spark, data, scratch):
    consumed = jobs.consume_records(read_table(spark, data, "alert_topic"))
    rows = topic.normalize_alerts(consumed.where(~F.col("corrupt")))
    tables.append_alerts(rows, scratch, "load-1")
    tables.append_alerts(rows, scratch, "load-1")
    assert tables.read_alerts(spark, scratch).count() == rows.count()
    per_file = (spark.read.parquet(scratch).select(F.input_file_name().alias("f"), "ts", "agent_id", "rule_name")
                .collect())
    by_file: dict = {}
    for r in per_file:
        by_file.setdefault(r["f"], []).append((r["ts"] is not None, r["ts"] or dt.datetime.min,
                                               r["agent_id"].encode(), r["rule_name"].encode()))
    for keys in by_file.values():
        assert keys == sorted(keys)


def test_logs_to_table_keeps_every_alert(spark, data):
    stored = table_jobs.logs_to_table(spark, data).select(
        "agent_id", "rule_name", "severity", "source_file", "original_log_line", "ts").collect()
    alerts = reports.detect_alerts(spark, data).where(F.col("agent_id") != "").collect()
    want = list((a["agent_id"], a["rule"], a["severity"], a["src"], a["line"],
                   dt.datetime.strptime(a["ts"], "%Y-%m-%dT%H:%M:%SZ")) for a in alerts)
    assert Counter(map(tuple, stored)) == Counter(want)
