"""Rule detection on hand-made lines, including near misses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logalerts.operators import detect
from logalerts.schemas import BUILTIN_RULES, LOG_LINES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 987654)

# Each line with the rules it must raise, in emission order.
EDGE_LINES = [
    ("Failed password for root", ["SSH_FAILED_PASSWORD"]),
    ("failed password, SUDO, WP-ADMIN", []),
    ("FAILED PASSWORD from 10.0.0.1", []),
    ("ran visudo", ["SUDO_USED"]),
    ("edit /etc/sudoers", ["SUDO_USED"]),
    ("sudo sudo ls", ["SUDO_USED"]),
    ("GET /../wp-admin", ["WEB_SCAN"]),
    ("GET /%2e%2e%2f and ..%2f and ..\\", []),
    ("GET /ab/", []),
    ("sudo: Failed password in ../x", ["SSH_FAILED_PASSWORD", "SUDO_USED", "WEB_SCAN"]),
    ("", []),
    ("   ", []),
    ("tab\tsudo\r", ["SUDO_USED"]),
    ("ünïcode sudo ✓", ["SUDO_USED"]),
]


@pytest.fixture()
def lines(spark):
    rows = [("web-01", "/var/log/auth.log", T0, text) for text, _ in EDGE_LINES]
    rows.append(("web-01", "/var/log/auth.log", T0, "sudo sudo ls"))  # a repeated row counts again
    return spark.createDataFrame(rows, LOG_LINES)


def test_every_rule_independent(lines):
    got = {}
    for r in detect.detect_alerts(lines).collect():
        got.setdefault(r["line"], []).append(r["rule"])
    for text, want in EDGE_LINES:
        expected = want * (2 if text == "sudo sudo ls" else 1)
        assert got.get(text, []) == expected, text


def test_alert_fields(lines):
    row = detect.detect_alerts(lines).where(F.col("rule") == "SSH_FAILED_PASSWORD").orderBy("line").first()
    assert row["agent_id"] == "web-01"
    assert row["ts"] == "2026-03-01T12:00:00Z"
    assert row["severity"] == 3
    assert row["src"] == "/var/log/auth.log"


def test_single_rule_is_a_slice_of_all(lines):
    everything = detect.detect_alerts(lines)
    for rule in BUILTIN_RULES:
        one = detect.detect_rule(lines, rule).collect()
        assert sorted(one) == sorted(everything.where(F.col("rule") == rule.name).collect())


def test_plan_is_one_scan_without_exchange_or_python(lines):
    plan = detect.detect_alerts(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _rules_table(spark, rules):
    return spark.createDataFrame([(r.name, r.severity, list(r.needles)) for r in rules],
                                 "rule_name string, severity int, needles array<string>")


def test_rule_table_matches_builtin(spark, lines):
    table = _rules_table(spark, BUILTIN_RULES)
    got = detect.detect_with_rule_table(lines, table).collect()
    assert sorted(got) == sorted(detect.detect_alerts(lines).collect())


def _detected(spark, lines, rows):
    table = spark.createDataFrame(rows, "rule_name string, severity int, needles array<string>")
    return detect.detect_with_rule_table(lines, table.repartition(3)).collect()


def test_rules_without_needles_never_match(spark, lines):
    rows = [(r.name, r.severity, list(r.needles)) for r in BUILTIN_RULES]
    got = _detected(spark, lines, rows + [("NO_NEEDLES", 1, []), ("NULL_NEEDLES", 1, None), ("NULL_NEEDLE", 1, [None]),
                                          ("UNICODE", 5, [None, "✓"])])
    assert sorted(r for r in got if r["rule"] != "UNICODE") == sorted(detect.detect_alerts(lines).collect())
    assert [r["line"] for r in got if r["rule"] == "UNICODE"] == ["ünïcode sudo ✓"]
    assert _detected(spark, lines, []) == []


def test_a_table_of_many_rules_raises_each_in_order(spark, lines):
    rows = [(f"RULE_{i:03}", i, ["visudo" if i % 3 == 0 else f"absent {i}", "nor this"]) for i in range(300)]
    got = _detected(spark, lines, rows)
    assert [(r["rule"], r["severity"]) for r in got] == [(f"RULE_{i:03}", i) for i in range(0, 300, 3)]


def test_rules_that_share_a_name_are_kept_apart(spark, lines):
    rows = [("SAME", sev, [needle]) for sev, needle in
            [(1, "Failed password"), (2, "sudo:"), (3, "Failed password"), (4, "nmap")]]
    got = _detected(spark, lines, rows)
    assert sorted((r["severity"], r["line"]) for r in got) == [
        (1, "Failed password for root"), (1, "sudo: Failed password in ../x"), (2, "sudo: Failed password in ../x"),
        (3, "Failed password for root"), (3, "sudo: Failed password in ../x")]
