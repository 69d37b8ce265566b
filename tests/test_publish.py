"""Forwarding accepted lines: verbatim bytes, failure policy, publishing off."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logalerts.sources.topic import PublishError, publish_lines

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
LINES = [('{"agent_id":"a","rule":"R","extra":1}\r', T0), ("x\ty", T0)]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "value string, arrived_at timestamp")


def test_forwarded_verbatim(spark, lines, scratch):
    target = os.path.join(scratch, "topic")
    deliveries = publish_lines(lines, target, batch_id="b1").collect()
    assert all(r["ok"] for r in deliveries)
    publish_lines(lines, target, batch_id="b1")  # a replayed batch replaces its own partition
    back = spark.read.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true").text(target)
    assert sorted(r["value"] for r in back.collect()) == sorted(v for v, _ in LINES)


def test_failure_raises_by_default_and_is_recorded_on_request(spark, lines, scratch):
    blocked = os.path.join(scratch, "not-a-folder")
    with open(blocked, "w") as handle:
        handle.write("a file where the topic folder should be")
    with pytest.raises(PublishError):
        publish_lines(lines, blocked + "/topic", batch_id="b1")
    recorded = publish_lines(lines, blocked + "/topic", batch_id="b1", on_error="record").collect()
    assert [r["ok"] for r in recorded] == [False, False]


def test_publishing_off_writes_nothing(lines):
    assert [r["ok"] for r in publish_lines(lines, None).collect()] == [None, None]
