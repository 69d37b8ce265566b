"""Mixed-format event times to UTC seconds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logalerts.functions.timeparse import parse_event_time

NOON = dt.datetime(2026, 3, 1, 12, 0, 0)
CASES = [
    ("2026-03-01T12:00:00Z", NOON),
    ("2026-03-01 12:00:00", NOON),
    ("2026-03-01T14:00:00+02:00", NOON),
    ("2026-03-01T07:30:00-04:30", NOON),
    ("2026-03-01T12:00:00.987Z", NOON),
    ("1772366400", NOON),
    ("20260301120000", NOON),
    ("01/03/2026 12:00:00", NOON),
    ("Sun, 01 Mar 2026 12:00:00 GMT", NOON),
    ("2026-03-01", dt.datetime(2026, 3, 1)),
    ("", None),
    ("garbage", None),
    ("now", None),
    ("2026", None),
    ("12:00:00", None),
    ("2026-02-30T00:00:00Z", None),
    ("2026-03-01T24:00:00Z", None),
    ("2026-03-01T12:00:60Z", None),
    (" 2026-03-01T12:00:00Z", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", CASES)
def test_parse(spark, text, want):
    frame = spark.createDataFrame([(text,)], "ts string")
    assert frame.select(parse_event_time(F.col("ts")).alias("t")).first()["t"] == want
