"""Log archives and landing folders: LF-only framing, folder names as text, stamps."""

from __future__ import annotations

import datetime as dt
import os

from logalerts.sources import archive, landing, tables
from logalerts.schemas import WIRE_LINES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def test_raw_archive_framing(spark, scratch):
    folder = os.path.join(scratch, "agent_id=007", "source_file=auth.log")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "wb") as handle:
        handle.write("a\r\nb\rc\n\n \ttab\x1b\nlast".encode())
    rows = archive.read_log_archive(spark, scratch, stamped=False).collect()
    assert sorted(r["line"] for r in rows) == [" \ttab\x1b", "a\r", "b\rc", "last"]
    assert {r["agent_id"] for r in rows} == {"007"}
    assert {r["source_file"] for r in rows} == {"auth.log"}


def test_stamped_archive_round_trip(spark, scratch):
    rows = [("007", "/var/log/auth.log", 2, T0, "sudo ls\r"), ("007", "/var/log/auth.log", 1, T0, ""),
            ("web-1", "/srv/app logs/ü.log", 1, T0 + dt.timedelta(hours=3), "x\ty"),
            ("web-1", "/srv/app logs/ü.log", 1, T0 + dt.timedelta(hours=3), "x\ty")]
    frame = spark.createDataFrame(rows, "agent_id string, source_file string, byte_offset bigint, "
                                        "observed_at timestamp, line string")
    archive.write_log_archive(frame, scratch)
    got = sorted(map(tuple, archive.read_log_archive(spark, scratch).collect()))
    want = sorted((a, s, t, line) for a, s, _, t, line in rows if line != "")
    assert got == want


def test_landing_round_trip(spark, scratch):
    rows = [("10.0.0.1", T0, '{"agent_id":"a"}\r'), ("10.0.0.1", T0, "   "), ("10.0.0.1", T0, ""),
            ("10.0.0.2", T0, "x\ty")]
    landing.write_landing(spark.createDataFrame(rows, WIRE_LINES), scratch)
    got = sorted(map(tuple, landing.read_landing(spark, scratch).collect()))
    assert got == sorted(r for r in rows if r[2] != "")


def test_outbox_without_stamps(spark, scratch):
    folder = os.path.join(scratch, "peer=web-1")
    os.makedirs(folder)
    with open(os.path.join(folder, "alerts.ndjson"), "wb") as handle:
        handle.write(b'{"agent_id":"web-1"}\n\n{"unterminated":1}')
    got = landing.read_landing(spark, scratch, stamped=False).collect()
    assert sorted(r["value"] for r in got) == ['{"agent_id":"web-1"}', '{"unterminated":1}']
    assert all(r["arrived_at"] is not None and r["peer"] == "web-1" for r in got)


def test_many_peer_folders_are_listed_in_few_tasks(spark, scratch):
    peers = 40
    for k in range(peers):
        os.makedirs(os.path.join(scratch, f"peer=p{k}"))
        with open(os.path.join(scratch, f"peer=p{k}", "part-0.txt"), "w") as handle:
            handle.write("2026-03-01T12:00:00.000000Z\tx\n")
    context = spark.sparkContext
    context.setJobGroup("list-folders", "list folders")
    try:
        frame = landing.read_landing(spark, scratch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("list-folders") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= context.defaultParallelism
    assert frame.count() == peers


def test_a_task_sorts_a_small_part_of_a_large_input(spark):
    rows = spark.range(2 ** 25)  # 256 MB by the optimizer's estimate
    assert tables.range_partitions(rows) == 8
    assert tables.range_partitions(spark.range(10)) == 1
