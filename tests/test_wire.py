"""The wire codec: lenient decoding, validity, quarantine reasons, encoding round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logalerts.operators import wire
from logalerts.schemas import ALERT, WIRE_LINES

PREFIX = '{"agent_id":"a","rule":"R"'
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# (value, agent_id, rule, severity, line, reason) as the server reads it.
DECODE_CASES = [
    (PREFIX + ',"severity":3}', "a", "R", 3, "", None),
    (PREFIX + "}", "a", "R", 0, "", None),
    ('{"agent_id": "a", "rule": "R"}', "", "", 0, "", "missing_agent_id"),
    ('{"agent_id":"","rule":"R"}', "", "R", 0, "", "missing_agent_id"),
    ('{"agent_id":"a"}', "a", "", 0, "", "missing_rule"),
    ("not json", "", "", 0, "", "missing_agent_id"),
    ("   ", "", "", 0, "", "missing_agent_id"),
    ("\r", "", "", 0, "", "missing_agent_id"),
    ('{"agent_id":7,"rule":"R"}', "", "R", 0, "", "missing_agent_id"),
    (PREFIX + ',"severity":-3}', "a", "R", 3, "", None),
    (PREFIX + ',"severity":3.9}', "a", "R", 3, "", None),
    (PREFIX + ',"severity":"4"}', "a", "R", 4, "", None),
    (PREFIX + ',"severity":null,"src":"app2.log"}', "a", "R", 2, "", None),
    (PREFIX + ',"severity":99999999999}', "a", "R", None, "", "severity_overflow"),
    (PREFIX + ',"rule":"S"}', "a", "R", 0, "", None),
    ('{"x":{"agent_id":"a","rule":"R"}}', "a", "R", 0, "", None),
    ('{"agent_id":"a","rule":"R', "a", "R", 0, "", None),
    (PREFIX + ',"line":"x\\/y"}', "a", "R", 0, "x\\/y", None),
    (PREFIX + ',"line":"C:\\\\new \\"q\\""}', "a", "R", 0, 'C:\\new "q"', None),
    (PREFIX + ',"line":"end\\', "a", "R", 0, "end\\", None),
    (PREFIX + ',"line":"caf\\u00e9"}', "a", "R", 0, "caf\\u00e9", None),
    (PREFIX + ',"line":"raw\x01byte"}', "a", "R", 0, "raw\x01byte", None),
    (PREFIX + ',"line":"t\\tn\\nr\\r"}', "a", "R", 0, "t\tn\nr\r", None),
    ('{"agent_id":" ","rule":"R"}\r', " ", "R", 0, "", None),
]


@pytest.fixture()
def decoded(spark):
    rows = [("10.0.0.1", T0, v) for v, *_ in DECODE_CASES] + [("10.0.0.1", T0, "")]
    return wire.with_verdict(wire.decode_alerts(spark.createDataFrame(rows, WIRE_LINES)))


def test_decoding_table(decoded):
    got = {r["value"]: r for r in decoded.collect()}
    assert "" not in got  # empty lines are dropped, counted nowhere
    for value, agent_id, rule, severity, line, reason in DECODE_CASES:
        row = got[value]
        assert (row["agent_id"], row["rule"], row["severity"], row["line"], row["reason"]) == \
            (agent_id, rule, severity, line, reason), value
        assert row["valid"] == (reason is None)


def test_quarantine_and_valid_partition_the_lines(decoded):
    valid = wire.valid_alerts(decoded).count()
    rejected = wire.quarantine(decoded).count()
    assert valid + rejected == len(DECODE_CASES)


def test_encoding_escapes(spark):
    alert = spark.createDataFrame(
        [("a", "t", "R", 3, "s", 'q" b\\ n\n r\r t\t c\x01 d\x7f é')], ALERT)
    value = wire.encode_alerts(alert).first()["value"]
    assert value == ('{"agent_id":"a","ts":"t","rule":"R","severity":3,"src":"s",'
                     '"line":"q\\" b\\\\ n\\n r\\r t\\t c\\u0001 d\x7f é"}')


def test_encoding_backspace_and_formfeed_use_unicode_escapes(spark):
    alert = spark.createDataFrame([("a", "t", "R", 0, "s", "\x08\x0c")], ALERT)
    assert wire.encode_alerts(alert).first()["value"].endswith('"line":"\\u0008\\u000C"}')


def test_encoding_defaults_for_nulls(spark):
    alert = spark.createDataFrame([(None, None, None, None, None, None)], ALERT)
    assert wire.encode_alerts(alert).first()["value"] == \
        '{"agent_id":"","ts":"","rule":"","severity":0,"src":"","line":""}'


# Text without control characters other than tab, CR and LF round-trips exactly.
_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=[
    chr(c) for c in range(0x20) if c not in (9, 10, 13)]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_TEXT, _TEXT, _TEXT, st.integers(0, 2 ** 31 - 1), _TEXT, _TEXT),
                min_size=1, max_size=8))
def test_decode_undoes_encode(spark, alerts):
    frame = spark.createDataFrame(alerts, ALERT)
    encoded = wire.encode_alerts(frame, keep=[F.lit("p").alias("peer"),
                                              F.lit(T0).cast("timestamp").alias("arrived_at")])
    back = wire.decode_alerts(encoded).select("agent_id", "ts", "rule", "severity", "src", "line").collect()
    assert sorted(map(tuple, back)) == sorted(alerts)
