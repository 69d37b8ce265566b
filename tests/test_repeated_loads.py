"""Loads and streams that run again or side by side, strict decoding and followed files, on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logalerts.functions.timeparse import parse_event_time
from logalerts.operators import quality, topic
from logalerts.plans import jobs
from logalerts.sources.follow import GrowingLinesReader, posix_path
from logalerts.sources.tables import read_alerts
from logalerts.streaming.materialize import start_materialize

ALERT = '{"agent_id":"%s","ts":"2026-03-01T12:00:00Z","rule":"R","severity":3,"src":"f","line":"x"}'
TOPIC = "partition int, offset long, timestamp timestamp, value string"


def write_topic(spark, path, agent):
    spark.createDataFrame([(0, 1, None, ALERT % agent)], TOPIC).write.parquet(path)
    return path


def test_two_loads_and_a_repeated_one(spark, scratch):
    a, b = (write_topic(spark, f"{scratch}/{x}", x) for x in "ab")
    for path in (a, b):
        jobs.topic_load_batch(spark, path, f"{scratch}/out")
    for _ in range(2):
        jobs.topic_load_batch(spark, a, f"{scratch}/out", load_id="again")
    assert sorted(r.agent_id for r in read_alerts(spark, f"{scratch}/out").collect()) == ["a", "a", "b"]


def test_two_streams_into_one_table(spark, scratch):
    for x in "ab":
        start_materialize(spark, write_topic(spark, f"{scratch}/{x}", x), f"{scratch}/store",
                          f"{scratch}/checkpoint-{x}", trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.agent_id for r in read_alerts(spark, f"{scratch}/store").collect()) == ["a", "b"]


@pytest.mark.parametrize("value", [
    '{"agent_id":"a"}{"agent_id":"b"}', '{"agent_id":"a"} junk }', "{'agent_id':'a'}", '{"agent_id":"a","x":NaN}',
    '{"agent_id":"a"},"x":{"y":1}', '{"agent_id":"a"}, "record":{"agent_id":"b"}', '{"agent_id":"a"},{"agent_id":1}', "{},{}",
    '{"agent_id":"a"}] }', '{"agent_id":"a"},"whole":1}', '{"agent_id":"a"}} {}', '[{"agent_id":"a"}]', "{"])
def test_only_one_whole_object_is_read(spark, value):
    row = topic.with_strict_fields(spark.createDataFrame([(value,), (' {"agent_id":"a"}\r',)], "value string")).collect()
    assert [(r.agent_id, r.corrupt) for r in row] == [("", True), ("a", False)]


def test_times_end_with_the_text(spark):
    made = [("2026-03-01T12:00:00Z" + end,) for end in ("", "\n", "\r")]
    assert [r[0] is None for r in spark.createDataFrame(made, "t string").select(parse_event_time(F.col("t"))).collect()] == [False, True, True]


def test_agent_count_without_lines(spark):
    none = spark.createDataFrame([], "rule string, agent_id string")
    assert [tuple(r) for r in quality.approx_agent_count(none).collect()] == [(None, 0)]


def test_followed_files_are_renamed_hidden_and_regrown(scratch):
    folder = os.path.join(scratch, "agent_id=a", "var")
    os.makedirs(folder)
    reader = GrowingLinesReader({"path": scratch, "start": "earliest"})
    offset, head = reader.initialOffset(), "same opening of more than sixty-four bytes in every life of this file\n"

    def poll():
        nonlocal offset
        before, offset = offset, reader.latestOffset()
        return [(r[1], r[2]) for part in reader.partitions(before, offset) for r in reader.read(part)]

    def write(name, text, mode="a"):
        with open(os.path.join(folder, name), mode) as f:
            f.write(text)

    write("_app.log", "one\n")
    assert poll() == [("/var/_app.log", "one")]
    write("_app.log", "two\n")
    os.rename(os.path.join(folder, "_app.log"), os.path.join(folder, "_app.log.1"))
    write("_app.log", "three\n")
    assert sorted(poll()) == [("/var/_app.log", "three"), ("/var/_app.log.1", "two")]
    write("b.log", head + "old\n")
    assert len(poll()) == 2
    write("b.log", head + "new\nand more\n", "w")
    assert [line for _, line in poll()] == [head.strip(), "new", "and more"] and poll() == []
    with pytest.raises(ValueError):
        posix_path("hdfs://nn/x")


def test_lines_are_read_from_the_file_they_were_planned_for(scratch):
    folder = os.path.join(scratch, "agent_id=a", "var")
    os.makedirs(folder)
    log, old = os.path.join(folder, "a.log"), os.path.join(folder, "a.log.1")
    reader = GrowingLinesReader({"path": scratch, "start": "earliest"})

    def lines(parts):
        return sorted((r[1], r[2]) for part in parts for r in reader.read(part))

    def write(path, text):
        with open(path, "a") as f:
            f.write(text)

    write(log, "one\ntwo\n")
    start, end = reader.initialOffset(), reader.latestOffset()
    planned = reader.partitions(start, end)
    os.rename(log, old)
    write(log, "three\nfour\n")
    # Renamed after planning, and planned again for a replay.
    for parts in (planned, reader.partitions(start, end)):
        assert lines(parts) == [("/var/a.log", "one"), ("/var/a.log", "two")]
    after = reader.latestOffset()
    assert lines(reader.partitions(end, after)) == [("/var/a.log", "four"), ("/var/a.log", "three")]
    # Out of sight for one listing.
    away = os.path.join(scratch, "away")
    os.rename(old, away)
    gone = reader.latestOffset()
    os.rename(away, old)
    back = reader.latestOffset()
    assert lines(reader.partitions(after, gone)) == lines(reader.partitions(gone, back)) == []
    write(old, "five\n")
    assert lines(reader.partitions(back, reader.latestOffset())) == [("/var/a.log.1", "five")]
