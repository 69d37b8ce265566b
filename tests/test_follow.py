"""Following growing files: new content only, half lines, truncation, restarts."""

from __future__ import annotations

import os

from logalerts.streaming import agent

ONCE = {"availableNow": True}


class Follower:
    def __init__(self, spark, root, start_at):
        self.spark, self.root, self.start_at = spark, root, start_at
        self.logs = os.path.join(root, "logs")
        os.makedirs(self.logs, exist_ok=True)

    def path(self, agent_id, source):
        full = os.path.join(self.logs, f"agent_id={agent_id}", source.lstrip("/"))
        os.makedirs(os.path.dirname(full), exist_ok=True)
        return full

    def append(self, agent_id, source, data: bytes):
        with open(self.path(agent_id, source), "ab") as handle:
            handle.write(data)

    def poll(self):
        query = agent.start_log_follow(self.spark, self.logs, os.path.join(self.root, "out"),
                                       os.path.join(self.root, "chk"), self.start_at, ONCE)
        query.awaitTermination()

    def lines(self):
        out = os.path.join(self.root, "out")
        if not os.path.exists(out):
            return []
        return sorted((r["agent_id"], r["source_file"], r["line"]) for r in self.spark.read.parquet(out).collect())


def test_earliest_half_lines_truncation_and_restarts(spark, scratch):
    f = Follower(spark, scratch, "earliest")
    f.append("web-1", "/var/log/auth.log", b"one\ntwo\r\n\nhal")
    f.poll()
    assert f.lines() == [("web-1", "/var/log/auth.log", "one"), ("web-1", "/var/log/auth.log", "two\r")]
    f.poll()  # idle: nothing new
    assert len(f.lines()) == 2
    f.append("web-1", "/var/log/auth.log", b"f line\nthree\n")
    f.append("db-1", "/var/log/pg.log", b"sudo x\n")
    f.poll()
    assert ("web-1", "/var/log/auth.log", "half line") in f.lines()
    assert ("db-1", "/var/log/pg.log", "sudo x") in f.lines()
    open(f.path("web-1", "/var/log/auth.log"), "wb").close()  # truncated in place
    f.poll()
    f.append("web-1", "/var/log/auth.log", b"after truncation\n")
    f.poll()
    got = f.lines()
    assert got.count(("web-1", "/var/log/auth.log", "after truncation")) == 1
    assert got.count(("web-1", "/var/log/auth.log", "one")) == 1
    assert len(got) == 6


def test_replaced_file_is_read_from_start(spark, scratch):
    f = Follower(spark, scratch, "earliest")
    f.append("web-1", "/app.log", b"first version line\n")
    f.poll()
    path = f.path("web-1", "/app.log")
    tmp = path + ".new"
    with open(tmp, "wb") as handle:
        handle.write(b"replacement one, much longer than before\nreplacement two\n")
    os.replace(tmp, path)
    f.poll()
    assert [line for *_, line in f.lines()] == ["first version line", "replacement one, much longer than before",
                                                 "replacement two"]


def test_latest_skips_existing_content(spark, scratch):
    f = Follower(spark, scratch, "latest")
    f.append("web-1", "/var/log/auth.log", b"old line\n")
    f.poll()
    f.append("web-1", "/var/log/auth.log", b"new line\n")
    f.append("web-2", "/var/log/new.log", b"new file line\n")
    f.poll()
    assert sorted(line for *_, line in f.lines()) == ["new file line", "new line"]


def test_small_chunks_cut_lines_exactly_once(spark, scratch):
    from logalerts.sources.follow import follow_logs

    logs = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(logs, "agent_id=a", "var"))
    lines = [f"line {i} " + "x" * (i % 50) for i in range(5000)]
    with open(os.path.join(logs, "agent_id=a", "var", "big.log"), "w") as handle:
        handle.write("\n".join(lines) + "\nhalf")
    with open(os.path.join(logs, "agent_id=a", "var", "small.log"), "w") as handle:
        handle.write("s1\ns2\n")
    query = (follow_logs(spark, logs, "earliest", chunk_bytes=4096).select("line").writeStream
             .format("parquet").option("path", os.path.join(scratch, "out"))
             .option("checkpointLocation", os.path.join(scratch, "chk")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(r["line"] for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == sorted(lines + ["s1", "s2"])
