"""Edge cases of the reports over stored alerts, on rows built here."""

from __future__ import annotations

import datetime as dt

from logalerts.operators import store

STORE_DDL = "agent_id string, ts timestamp, rule_name string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, STORE_DDL)


def test_stale_agents_edges(spark):
    t = dt.datetime(2026, 5, 10, 12, 0, 0)
    table = _rows(spark, [
        ("quiet", t - dt.timedelta(hours=7), "SUDO_USED"),
        ("quiet", None, "SUDO_USED"),
        ("edge", t - dt.timedelta(hours=6), "SUDO_USED"),
        ("busy", t, "WEB_SCAN"),
        ("busy", t - dt.timedelta(hours=30), "WEB_SCAN"),
        ("undated", None, "SUDO_USED"),
        ("", t - dt.timedelta(hours=20), "SUDO_USED"),
        (None, t - dt.timedelta(hours=20), "SUDO_USED"),
        ("broken-clock", dt.datetime(1970, 1, 1, 0, 0, 5), "SUDO_USED"),
    ])
    got = [tuple(r) for r in store.stale_agents(table).collect()]
    # Newest ts is t: exactly six hours is not stale; NULL ts rows still count as alerts.
    assert [r[0] for r in got] == ["broken-clock", "quiet"]
    assert got[1] == ("quiet", t - dt.timedelta(hours=7), 2, 7.0)


def test_stale_agents_explicit_reference_time(spark):
    t = dt.datetime(2026, 5, 10, 12, 0, 0)
    table = _rows(spark, [("a", t, "R"), ("b", t - dt.timedelta(hours=1), "R")])
    later = store.stale_agents(table, hours=2, as_of="2026-05-10 14:30:00")
    assert [(r["agent_id"], r["silent_hours"]) for r in later.collect()] == [("b", 3.5), ("a", 2.5)]
    assert store.stale_agents(table, hours=2).count() == 0


def test_new_rules_by_agent_edges(spark):
    t = dt.datetime(2026, 5, 10, 12, 0, 0)
    table = _rows(spark, [
        ("web1", t - dt.timedelta(hours=30), "WEB_SCAN"),
        ("web1", t, "WEB_SCAN"),
        ("web1", t - dt.timedelta(hours=2), "SUDO_USED"),
        ("web1", None, "SUDO_USED"),
        ("web1", t - dt.timedelta(hours=1), "SUDO_USED"),
        ("db1", t - dt.timedelta(hours=24), "SSH_FAILED_PASSWORD"),
        ("db1", t - dt.timedelta(hours=24, seconds=1), "SUDO_USED"),
        ("db1", None, "WEB_SCAN"),
        ("", t, "WEB_SCAN"),
        (None, t, "WEB_SCAN"),
        ("db1", t - dt.timedelta(minutes=5), ""),
    ])
    got = [tuple(r) for r in store.new_rules_by_agent(table).collect()]
    # A pair first seen exactly 24 hours back is new; a second earlier is not; an
    # undated pair, empty names and NULL agents are left out; NULL ts rows still count.
    assert got == [
        ("web1", "SUDO_USED", t - dt.timedelta(hours=2), t - dt.timedelta(hours=1), 3),
        ("db1", "SSH_FAILED_PASSWORD", t - dt.timedelta(hours=24), t - dt.timedelta(hours=24), 1),
    ]


def test_new_rules_by_agent_explicit_reference_time(spark):
    t = dt.datetime(2026, 5, 10, 12, 0, 0)
    table = _rows(spark, [("a", t, "R"), ("a", t - dt.timedelta(hours=3), "S")])
    got = store.new_rules_by_agent(table, hours=2, as_of="2026-05-10 13:00:00")
    assert [(r["agent_id"], r["rule_name"]) for r in got.collect()] == [("a", "R")]
