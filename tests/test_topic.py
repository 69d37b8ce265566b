"""Strict decoding of topic records and their normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logalerts.operators import topic

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
GOOD = '{"agent_id":"a","ts":"2026-03-01T12:00:00Z","rule":"R","severity":3,"src":"s","line":"l"}'
# value -> (corrupt, agent_id, rule, severity, line)
CASES = {
    GOOD: (False, "a", "R", 3, "l"),
    GOOD + "\r": (False, "a", "R", 3, "l"),
    '{"agent_id": "a" , "rule":"R"}': (False, "a", "R", 0, ""),
    '{"agent_id":null,"rule":"R","severity":null}': (False, "", "R", 0, ""),
    '{"x":{"agent_id":"n"},"agent_id":"a","extra":1}': (False, "a", "", 0, ""),
    '{"agent_id":"a","line":"raw\x01ctl \\u00e9 \\/"}': (False, "a", "", 0, "raw\x01ctl é /"),
    '{"agent_id":" a ","severity":-3}': (False, " a ", "", -3, ""),
    '{"agent_id":"a","severity":3.9}': (True, "", "", 0, ""),
    '{"agent_id":"a","severity":"4"}': (True, "", "", 0, ""),
    '{"agent_id":"a","severity":2147483648}': (True, "", "", 0, ""),
    '{"agent_id":7}': (True, "", "", 0, ""),
    '{"agent_id":{"q":1}}': (True, "", "", 0, ""),
    '{"agent_id":"a"': (True, "", "", 0, ""),
    '{"agent_id":"a"} trailing': (True, "", "", 0, ""),
    "not json": (True, "", "", 0, ""),
    "[1,2]": (True, "", "", 0, ""),
    "": (True, "", "", 0, ""),
}


def test_strict_decoding(spark):
    records = spark.createDataFrame(
        [(0, i, T0, v) for i, v in enumerate(CASES)], "partition int, offset bigint, timestamp timestamp, value string")
    got = {r["offset"]: r for r in topic.topic_consume(records).collect()}
    for i, (value, want) in enumerate(CASES.items()):
        row = got[i]
        assert (row["corrupt"], row["agent_id"], row["rule"], row["severity"], row["line"]) == want, value


def test_normalize(spark):
    records = spark.createDataFrame([(0, 1, T0, GOOD), (0, 2, T0, GOOD.replace("2026-03-01T12:00:00Z", "bad"))],
                                    "partition int, offset bigint, timestamp timestamp, value string")
    consumed = topic.topic_consume(records)
    rows = topic.normalize_alerts(consumed, F.lit("2026-03-02 00:00:00.75").cast("timestamp")).orderBy("ts").collect()
    assert [r["ts"] for r in rows] == [None, T0]
    assert rows[1]["ingest_time"] == dt.datetime(2026, 3, 2)
    assert (rows[1]["rule_name"], rows[1]["source_file"], rows[1]["original_log_line"]) == ("R", "s", "l")
