"""Streams equal batch results across restarts, replays and idle triggers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logalerts.operators import summary, topic, wire
from logalerts.plans import jobs
from logalerts.schemas import WIRE_LINES
from logalerts.sources import landing, tables
from logalerts.streaming import counters as counter_streams
from logalerts.streaming import materialize, server

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _line(agent_id, rule, severity):
    return '{"agent_id":"%s","ts":"2026-03-01T12:00:00Z","rule":"%s","severity":%d}' % (agent_id, rule, severity)


BATCHES = [
    [("p1", T0, _line("web-1", "SUDO_USED", 2)), ("p1", T0, "not json"), ("p2", T0, _line("web-2", "WEB_SCAN", 4))],
    [("p1", T0, _line("web-1", "SUDO_USED", 2)), ("p2", T0, "")],
    [("p3", T0, _line("web-10", "SSH_FAILED_PASSWORD", 3)), ("p3", T0, '{"agent_id":"x"}')],
]


def _all_rows(spark):
    return spark.createDataFrame([r for batch in BATCHES for r in batch], WIRE_LINES)


def test_server_stream_equals_batch(spark, scratch):
    land = os.path.join(scratch, "landing")
    out = jobs.server_outputs(os.path.join(scratch, "out"))
    chk = os.path.join(scratch, "chk")
    for batch in BATCHES:
        landing.write_landing(spark.createDataFrame(batch, WIRE_LINES), land)
        streams = server.start_server(spark, land, out, chk, ONCE, ONCE)
        streams.lines.awaitTermination()
        streams.summary.awaitTermination()
    idle = server.start_server(spark, land, out, chk, ONCE, ONCE)  # no new files
    idle.lines.awaitTermination()
    idle.summary.awaitTermination()

    decoded = wire.decode_alerts(_all_rows(spark))
    want_summary = summary.alert_summary(wire.valid_alerts(decoded)).collect()
    assert sorted(server.latest_summary(spark, out.summary).collect()) == sorted(want_summary)
    counts = {r["metric"]: r["value"] for r in server.server_counters(spark, out).collect()}
    assert counts["alerts_received_total"] == 4 and counts["alerts_malformed_total"] == 2
    assert counts["alerts_published_total"] == 4 and counts["alerts_publish_failed_total"] == 0
    assert sorted(map(tuple, server.server_quarantine(spark, out).select("value", "reason").collect())) == [
        ("not json", "missing_agent_id"), ('{"agent_id":"x"}', "missing_rule")]
    forwarded = spark.read.schema("value string").option("recursiveFileLookup", "true").text(out.topic)
    assert forwarded.count() == 4


def test_landed_folder_is_listed_once_to_start_both_streams(spark, scratch, monkeypatch):
    land, read, reads = os.path.join(scratch, "landing"), server.landed_lines, []
    landing.write_landing(spark.createDataFrame(BATCHES[0], WIRE_LINES), land)
    monkeypatch.setattr(server, "landed_lines", lambda *args: reads.append(args) or read(*args))
    streams = server.start_server(spark, land, jobs.server_outputs(os.path.join(scratch, "out")),
                                  os.path.join(scratch, "chk"), ONCE, ONCE)
    streams.lines.awaitTermination()
    streams.summary.awaitTermination()
    assert len(reads) == 1
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality") == "true"


def test_summary_of_nothing_is_a_zero_total(spark):
    empty = spark.createDataFrame([], "agent_id string, rule string, severity int")
    assert [tuple(r) for r in summary.alert_summary(empty).collect()] == [("total", "", 0)]


def test_counter_stream_snapshot(spark, scratch):
    land = os.path.join(scratch, "landing")
    deliveries = os.path.join(scratch, "deliveries")
    spark.createDataFrame([("p", T0, True), ("p", T0, None)], "peer string, arrived_at timestamp, ok boolean") \
        .write.parquet(deliveries)
    for batch in BATCHES:
        landing.write_landing(spark.createDataFrame(batch, WIRE_LINES), land)
        q = counter_streams.start_counters(
            server.landed_lines(spark, land),
            spark.readStream.schema("peer string, arrived_at timestamp, ok boolean").parquet(deliveries),
            None, os.path.join(scratch, "samples"), os.path.join(scratch, "chk"), trigger=ONCE)
        q.awaitTermination()
    got = {r["metric"]: r["value"] for r in counter_streams.latest_counters(spark, os.path.join(scratch, "samples")).collect()}
    assert got == {"alerts_received_total": 4, "alerts_malformed_total": 2, "alerts_published_total": 1,
                   "alerts_publish_failed_total": 0, "connections_total": 0, "disconnections_total": 0}


def test_materialize_replayed_batch_leaves_one_copy(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    good = '{"agent_id":"a","ts":"2026-03-01T12:00:00Z","rule":"R","severity":3,"src":"s","line":"l"}'
    spark.createDataFrame([(0, 1, T0, good), (0, 2, T0, good), (1, 1, T0, "{broken")],
                          "partition int, offset bigint, timestamp timestamp, value string").write.parquet(topic_dir)
    store = os.path.join(scratch, "store")
    args = (spark, topic_dir, store, os.path.join(scratch, "chk"))
    materialize.start_materialize(*args, trigger=ONCE).awaitTermination()
    materialize.start_materialize(*args, trigger=ONCE).awaitTermination()
    stored = tables.read_alerts(spark, store)
    assert stored.count() == 2
    assert stored.where(F.col("ts") == F.lit(T0)).count() == 2
    # Replaying the stream's load under its id keeps one copy.
    load_id, = {w.load for w in tables.live_writes(spark, store)[1]}
    consumed = jobs.consume_records(spark.read.parquet(topic_dir))
    normalized = topic.normalize_alerts(consumed.where(~F.col("corrupt")))
    tables.append_alerts(normalized, store, load_id)
    assert tables.read_alerts(spark, store).count() == 2
