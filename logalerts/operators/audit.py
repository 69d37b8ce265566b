"""Checks on the way from log line to alert table: lost alerts, ids that several hosts use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALERT = ["agent_id", "ts", "rule_name", "source_file", "original_log_line"]


def loss_by_stage(detected: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Per agent and day, the detected alerts and how many of them each stage holds.

    All frames are alert-table rows.  Of alerts that are equal but for severity
    and load time, a stage holds as many as it has copies, up to those detected.
    Copies are counted in one pass over all stages, without joins.
    """
    names = ["detected", *stages]
    parts = [frame.where("ts IS NOT NULL").select(*_ALERT, *[F.lit(int(n == name)).alias(n) for n in names])
             for name, frame in zip(names, [detected, *stages.values()])]
    copies = reduce(DataFrame.unionByName, parts).groupBy(*_ALERT).agg(*[F.sum(n).alias(n) for n in names]).where("detected > 0")
    return copies.groupBy("agent_id", F.to_date("ts").alias("day")).agg(
        F.sum("detected").alias("detected"), *[F.sum(F.least(n, "detected")).alias(n) for n in stages])


def shared_agent_ids(accepted: DataFrame) -> DataFrame:
    """Agent ids that come from at least two peers, with each peer's alerts and their first and last arrival."""
    by_peer = accepted.groupBy("agent_id", "peer").agg(
        F.count("*").alias("alert_count"), F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    shared = by_peer.groupBy("agent_id").count().where("count > 1").select("agent_id")
    return by_peer.join(shared, "agent_id", "left_semi")
