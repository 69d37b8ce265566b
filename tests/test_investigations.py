"""Investigations against their reference SQL, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from logalerts.functions import logtext
from logalerts.operators import audit, investigate, spans
from logalerts.plans import investigation_sql as sql
from logalerts.plans import investigations, table_jobs
from logalerts.schemas import ALERT_TABLE
from tests.conftest import assert_same_rows

CASES = {
    "incidents": (investigations.alert_incidents, sql.INCIDENTS),
    "online periods": (investigations.peer_online_periods, sql.ONLINE_PERIODS),
    "ssh sources": (investigations.ssh_attack_sources, sql.SSH_SOURCES),
    "suspicious logins": (investigations.suspicious_logins, sql.SUSPICIOUS_LOGINS),
    "addresses": (investigations.address_activity, sql.ADDRESSES),
    "evidence": (investigations.alert_evidence, sql.EVIDENCE),
    "patterns": (investigations.log_patterns, sql.PATTERNS),
    "shared ids": (investigations.shared_agent_ids, sql.SHARED_IDS),
    "expired alerts": (table_jobs.alert_table_expire, sql.UNEXPIRED_ALERTS),
}
T0 = dt.datetime(2026, 3, 1, 23, 50)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reference_sql(spark, data_root, tables, case):
    func, query = CASES[case]
    assert_same_rows(func(spark, f"{data_root}/{tables}"), query, f"{data_root}/{tables}")


def test_incidents_cross_midnight_and_end_after_the_gap(spark):
    rows = [(None, t if t is None else at(t), a, r, s, "f", "l") for a, t, r, s in [
        ("a", 0, "B", 1), ("a", 900, "A", 5), ("a", 900, "A", 5), ("a", 1801, "C", 2), ("", 3, "A", 1), ("a", None, "X", 9)]]
    got = {(r.agent_id, r.started_at): tuple(r)[2:] for r in spans.alert_incidents(spark.createDataFrame(rows, ALERT_TABLE)).collect()}
    assert got == {("a", at(0)): (at(900), 3, ["A", "B"], 5), ("a", at(1801)): (at(1801), 1, ["C"], 2), ("", at(3)): (at(3), 1, ["A"], 1)}


def test_online_periods_start_from_the_lowest_point(spark):
    events = [("p", 0, "disconnect"), ("p", 5, "connect"), ("p", 5, "connect"), ("p", 9, "disconnect"), ("p", 9, "connect"), ("p", 1000, "disconnect"),
              ("p", 2000, "connect"), ("q", 1, "connect"), ("q", 2, "other"), ("r", 1, "connect"), ("r", 1, "disconnect")]
    frame = spark.createDataFrame([(p, at(t), k) for p, t, k in events], "peer string, arrived_at timestamp, kind string")
    assert sorted(map(tuple, spans.online_periods(frame).collect()), key=str) == sorted([
        ("p", None, at(0)), ("p", at(5), at(1000)), ("p", at(2000), None), ("q", at(1), None)], key=str)


def _logs(spark, rows):
    return spark.createDataFrame([(a, "f", i, at(t), line) for i, (a, t, line) in enumerate(rows)],
                                 "agent_id string, source_file string, byte_offset long, observed_at timestamp, line string")


def test_logins_after_failures(spark):
    rows = [("h", 5, "Failed password for invalid user x from from 1.2.3.4 port 2"), ("h", 6, "Failed password for root from 1.2.3.4\r"),
            ("h", 4, "Accepted password for root from 1.2.3.4 port 2"), ("g", 7, "Accepted publickey for root from 1.2.3.4 port 2"),
            ("h", 8, "Accepted password for root from 9.9.9.9"), ("h", 8, "Accepted password for root from 9.9.9.9"),
            ("h", 8, "Failed password for "), ("h", 8, "Failed password for a from \t"), ("h", 86_408, "sudo:  root : TTY=x ; COMMAND=/bin/a\r"),
            ("h", 86_409, "sudo: root : COMMAND=/bin/late"), ("h", 9, "sudo: root : COMMAND=/bin/b : COMMAND=c")]
    logs = _logs(spark, rows)
    assert [tuple(r) for r in investigate.ssh_attack_sources(logs).collect()] == [("1.2.3.4", 2, 1, 2, at(5), at(6), 1)]
    found = [(r.agent_id, r.user, r.source, r.login_at, r.failures, r.commands) for r in investigate.suspicious_logins(logs).collect()]
    assert found == [("h", "root", "9.9.9.9", at(8), 1, ["/bin/a", "/bin/b : COMMAND=c"])] * 2


def test_addresses_are_whole_runs(spark):
    texts = {"[10.0.0.2]:22 x10.0.0.2.": ["10.0.0.2"], "1.2.3.4.5 256.1.1.1 10.0.0.02 1..2.3 1.2.3": [], "0.0.0.0,255.255.255.255": ["0.0.0.0", "255.255.255.255"], "": []}
    frame = spark.createDataFrame([(t,) for t in texts], "line string")
    assert {r.line: sorted(r.found) for r in frame.withColumn("found", logtext.ipv4_addresses(F.col("line"))).collect()} == texts


def test_patterns_of_odd_lines(spark):
    texts = {" a\t b1 \r": "a <*>", "é 1é x\rx\r": "é <*> x\rx", " \t": "", "\r": "", "A  a": "A a", "w" * 50_000 + " 1": "w" * 50_000 + " <*>"}
    frame = spark.createDataFrame([(t,) for t in texts], "line string")
    assert {r.line: r.found for r in frame.withColumn("found", logtext.message_pattern(F.col("line"))).collect()} == texts


def _loose(text):
    plain = re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)) if 0x20 <= int(m[1], 16) <= 0x7E else m[0], text)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in plain)


def test_evasions_equal_a_plain_search(spark):
    pick = random.Random(5)
    pieces = ["%", "%2", "%2e", "%2E", "%252e", "/", ".", "..%2F", "WP-admin", "wp-ADMIN", "%7f", "%7E", "%1f", "É", "sudo", "Sudo", "%53udo", " ", "%%41"]
    lines = ["".join(pick.choices(pieces, k=pick.randrange(6))) for _ in range(400)] + ["..%2F", "%2e%2e/", "Sudo", "%252e."]
    rules = [("WEB", 4, ["../", "wp-admin"]), ("SUDO", 2, ["sudo"]), ("PCT", 1, ["%2e."]), ("NONE", 1, [])]
    table = spark.createDataFrame(rules, "rule_name string, severity int, needles array<string>")
    got = investigate.rule_evasions(_logs(spark, [("a", 0, line) for line in lines]), table).collect()
    want = [(line, name, severity) for line in lines for name, severity, needles in rules
            if not any(n in line for n in needles) and any(_loose(n) in _loose(line) for n in needles)]
    assert sorted((r.line, r.rule_name, r.severity) for r in got) == sorted(want) and len(want) > 50


def test_evidence_reaches_exactly_the_span(spark):
    logs = _logs(spark, [("a", t, "") for t in (-301, -300, 0, 299, 300, 301)] + [("a", 0, "sudo"), ("b", 0, "x")])
    rules = spark.createDataFrame([("S", 2, ["sudo"])], "rule_name string, severity int, needles array<string>")
    got = sorted((r.observed_at, r.line, r.rules) for r in investigate.alert_evidence(logs, rules).collect())
    assert got == [(at(-300), "", []), (at(0), "", []), (at(0), "sudo", ["S"]), (at(299), "", []), (at(300), "", [])]


def test_stages_hold_no_more_than_was_detected(spark):
    def alerts(*rows):
        return spark.createDataFrame([(None, None if t is None else at(t), a, "R", s, "f", "l") for a, t, s in rows], ALERT_TABLE)

    detected = alerts(*[("a", 0, 1)] * 3, ("a", 900, 1), ("b", 0, 1))
    held = {"received": alerts(*[("a", 0, 2)] * 5, ("c", 0, 1), ("b", None, 1)), "stored": alerts(("a", 0, 1), ("a", 900, 1))}
    assert sorted(map(tuple, audit.loss_by_stage(detected, held).collect())) == [
        ("a", T0.date(), 3, 3, 1), ("a", at(900).date(), 1, 0, 1), ("b", T0.date(), 1, 0, 0)]
