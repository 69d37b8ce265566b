"""The alert store: loads that repeat, stop half-way, merge, expire, recover and fill gaps, on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logalerts.plans import jobs, maintenance
from logalerts.schemas import ALERT_TABLE, LOG_LINES
from logalerts.sources import tables

DAY = dt.datetime(2026, 3, 1)
TOPIC = "partition int, offset long, timestamp timestamp, value string"
GOOD = '{"agent_id":"%s","ts":"2026-03-01T12:00:00Z","rule":"R","severity":3,"src":"f","line":"x"}'


def made(spark, *agents, day=0, loaded=0):
    return spark.createDataFrame(
        [(DAY + dt.timedelta(days=loaded), DAY + dt.timedelta(days=day) if day is not None else None, a, "R", 1, "f", "l") for a in agents], ALERT_TABLE)


def agents(spark, store):
    return sorted(r.agent_id for r in tables.read_alerts(spark, store).collect())


def test_merged_loads_stay_repeatable(spark, scratch):
    for i, names in enumerate(["ab", "bc", "", "c"]):
        tables.append_alerts(made(spark, *names, day=i), scratch, f"load-{i}")
    assert maintenance.merge_table(spark, scratch) == 4
    assert agents(spark, scratch) == [*"abbcc"] and len(tables.live_writes(spark, scratch)[1]) == 1
    tables.append_alerts(made(spark, "x"), scratch, "load-1")
    tables.append_alerts(made(spark, "y"), scratch, "new")
    assert agents(spark, scratch) == [*"abcxy"]
    tables.append_alerts(made(spark, "z"), scratch, "load-1")
    assert sorted(r.agent_id for r in tables.read_alerts(spark, scratch, "load-1").collect()) == ["z"]
    assert maintenance.merge_table(spark, scratch) == 3 and agents(spark, scratch) == [*"abcyz"]
    assert len(tables.unlisted_folders(spark, scratch)) > 0


def test_loads_and_merges_that_meet(spark, scratch):
    for name in "ab":
        tables.append_alerts(made(spark, name), scratch, name)
    old = tables.live_writes(spark, scratch)[1]
    rows = tables.read_writes(spark, scratch, tables.ALERTS, old, tables.STORED_ALERTS)
    merged = tables.sorted_alerts(rows)
    tables.append_alerts(made(spark, "new"), scratch, "a")
    tables.rewrite(spark, scratch, old, {tables.ALERTS: merged})
    assert agents(spark, scratch) == ["b", "new"]
    taken = tables.live_writes(spark, scratch)[1]
    maintenance.merge_table(spark, scratch)
    with pytest.raises(RuntimeError):
        tables.rewrite(spark, scratch, taken, {tables.ALERTS: merged})
    assert agents(spark, scratch) == ["b", "new"]


def test_a_write_that_stops_changes_nothing(spark, scratch):
    tables.append_alerts(made(spark, "a"), scratch, "one")
    broken = made(spark, "b").withColumn("severity", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        tables.save(scratch, "two", {tables.ALERTS: tables.sorted_alerts(made(spark, "b")), "other": broken})
    assert agents(spark, scratch) == ["a"]
    tables.append_alerts(made(spark), scratch, "one")
    assert agents(spark, scratch) == []


def test_files_are_sorted_and_days_are_pruned(spark, scratch):
    rows = [(DAY, DAY + dt.timedelta(hours=h) if h is not None else None, a, "R", 1, "f", "l") for a in "ba" for h in (30, None, 3, 2)]
    for i in range(3):
        tables.append_alerts(spark.createDataFrame(rows, ALERT_TABLE), scratch, str(i))
    maintenance.merge_table(spark, scratch)
    write, = tables.live_writes(spark, scratch)[1]
    for path in glob.glob(f"{scratch}/alerts/write={write.name}/*/*.parquet"):
        keys = [(r["ts"] is not None, r["ts"], r["agent_id"]) for r in pq.ParquetFile(path).read().to_pylist()]
        assert keys == sorted(keys, key=lambda k: (k[0], str(k[1]), k[2]))
    day = tables.read_alerts(spark, scratch, t_from=DAY, t_to=DAY + dt.timedelta(hours=3))
    assert day.count() == 6 and "event_date" in day._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:200]
    assert tables.read_alerts(spark, scratch, t_from=DAY + dt.timedelta(hours=3)).count() == 12


def test_expiry_goes_by_load_time(spark, scratch):
    for i, loaded in enumerate([0, 1, 4]):
        tables.append_alerts(made(spark, f"t{loaded}", day=[9, None, 0][i], loaded=loaded).unionByName(made(spark, f"new{i}", loaded=4)), scratch, str(i))
    for expired in (1, 0):
        assert maintenance.expire_alerts(spark, scratch, 3) == expired
        assert agents(spark, scratch) == ["new0", "new1", "new2", "t1", "t4"]
    assert maintenance.expire_alerts(spark, scratch, 0, DAY + dt.timedelta(days=9)) == 5 and agents(spark, scratch) == []
    assert maintenance.expire_alerts(spark, scratch) == 0


def write_topic(spark, path, rows):
    spark.createDataFrame([(p, o, None, v) for p, o, v in rows], TOPIC).write.mode("append").parquet(path)


def test_incremental_loads_and_recovery(spark, scratch):
    topic, store = f"{scratch}/topic", f"{scratch}/store"
    cut = '{"agent_id":"cut","rule":"R","severity":"4","src":"f","line":"half of'
    parts = [[(0, 5, GOOD % "a"), (0, 7, "{bad"), (1, 0, cut), (1, 1, cut)], [(0, 9, GOOD % "a"), (2, 0, ""), (1, 2, GOOD % "b")], []]
    for rows in parts:
        write_topic(spark, topic, rows)
        got = jobs.topic_load_incremental(spark, topic, store)
    want = [(0, 10, 2, 1), (1, 3, 1, 2), (2, 1, 0, 1)]
    assert sorted(map(tuple, got.collect())) == want and agents(spark, store) == ["a", "a", "b"]
    lists = tables.live_writes(spark, store)[0]
    assert sorted(map(tuple, jobs.topic_load_incremental(spark, topic, store).collect())) == want
    assert tables.live_writes(spark, store)[0] == lists
    # Two records cut short are read after all; the others stay.
    for found in (2, 0):
        rows = jobs.recover_quarantined(spark, store, DAY).collect()
        assert [tuple(r) for r in rows] == [(DAY, None, "cut", "R", 4, "f", "half of")] * found
        assert agents(spark, store) == ["a", "a", "b", "cut", "cut"]
        rest = tables.read_table(spark, store, jobs.QUARANTINE, jobs.TOPIC_QUARANTINE_DDL).collect()
        assert sorted((r.value, r.reason) for r in rest) == [("", "invalid_json"), ("{bad", "invalid_json")]


def test_consumed_records_are_accounted_for(spark, scratch):
    write_topic(spark, f"{scratch}/topic", [(0, 5, GOOD % "a"), (0, 7, "{bad"), (1, 3, GOOD % "b")])
    rows = jobs.consume_topic(spark.read.parquet(f"{scratch}/topic"), scratch, "run").collect()
    assert sorted((r.partition, r.offset, r.agent_id, r.corrupt) for r in rows) == [(0, 5, "a", False), (0, 7, "", True), (1, 3, "b", False)]
    assert sorted(map(tuple, jobs.loaded_offsets(spark, scratch).collect())) == [(0, 8, 1, 1), (1, 4, 1, 0)]
    held = tables.read_table(spark, scratch, jobs.QUARANTINE, jobs.TOPIC_QUARANTINE_DDL).collect()
    assert [tuple(r) for r in held] == [(0, 7, "{bad", "invalid_json")]


def test_backfill_counts_copies(spark, scratch):
    at = DAY + dt.timedelta(seconds=5, microseconds=7)
    lines = spark.createDataFrame([("a", "f", at, "sudo x")] * 3 + [("", "f", at, "sudo x"), ("b", "f", at, "sudo ../"), ("b", "f", at, "-")], LOG_LINES)
    rules = spark.createDataFrame([("S", 2, ["sudo"]), ("W", 4, ["../", "sudo "]), ("", 1, ["sudo"])], "rule_name string, severity int, needles array<string>")
    second = at.replace(microsecond=0)
    stored = [(DAY, second, "a", "S", 9, "f", "sudo x"), (DAY, second, "a", "W", 9, "f", "sudo x"), (DAY, None, "a", "W", 9, "f", "sudo x")]
    tables.append_alerts(spark.createDataFrame(stored, ALERT_TABLE), scratch, "before")
    got = sorted((r.agent_id, r.rule_name, r.severity, r.ts) for r in jobs.backfill_alerts(lines, rules, scratch).collect())
    assert got == sorted([("a", "S", 2, second)] * 2 + [("a", "W", 4, second)] * 2 + [("b", "S", 2, second), ("b", "W", 4, second)])
    assert len(agents(spark, scratch)) == 9 and jobs.backfill_alerts(lines, rules, scratch).isEmpty() and len(agents(spark, scratch)) == 9
