"""Joining events that follow each other closely, without holding a long history in one task.

Time is cut into blocks, so a busy agent or peer is spread over as many tasks as
it has blocks; what a block needs from its neighbours is a few small values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 86_400_000_000


def block_of(time: Column, micros: int = DAY) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(micros)).cast("long")


def running_sum(rows: DataFrame, keys: list[str], time: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to each row's time, per key; a key has each time once."""
    rows = rows.withColumn("_block", block_of(F.col(time)))
    blocks = rows.groupBy(*keys, "_block").agg(F.sum(value).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, "_block").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(name, F.sum(value).over(within)).join(blocks, [*keys, "_block"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_block", "_before"))


def _joined(rows: DataFrame, partition: list[str], gap: Column) -> DataFrame:
    """Merge (agent_id, started_at, ended_at, ...) rows that follow each other by at most ``gap`` microseconds."""
    order = Window.partitionBy(*partition).orderBy("started_at")
    new = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order)) > gap
    return (rows.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(order))
            .groupBy(*partition, "_run").agg(
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alert_count").alias("alert_count"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"), F.max("max_severity").alias("max_severity"))
            .drop("_run"))


def alert_incidents(alert_table: DataFrame, gap_seconds: float = 900) -> DataFrame:
    """Each agent's alerts as incidents: runs in which none comes more than the gap after the one before.

    Alerts are first reduced to one row per agent and time, then joined within
    days, and the few incidents of a day with those of the days around it.
    Alerts without a time are left out.
    """
    gap = F.lit(int(gap_seconds * 1_000_000))
    moments = (alert_table.where("ts IS NOT NULL").groupBy("agent_id", F.col("ts").alias("started_at")).agg(
        F.count("*").alias("alert_count"), F.collect_set("rule_name").alias("rules"), F.max("severity").alias("max_severity"))
        .withColumns({"ended_at": F.col("started_at"), "_block": block_of(F.col("started_at"))}))
    return _joined(_joined(moments, ["agent_id", "_block"], gap), ["agent_id"], gap).select(
        "agent_id", "started_at", "ended_at", "alert_count", "rules", "max_severity")


def online_periods(connection_events: DataFrame) -> DataFrame:
    """Periods in which a peer has at least one connection: peer, online_from, online_to.

    The connections of a peer are counted from the smallest number that never
    lets them fall below zero: these are older than the log.  A period that
    began before the first event, or is still open after the last, has NULL there.
    """
    change = F.when(F.col("kind") == "connect", 1).otherwise(-1)
    events = (connection_events.select("peer", "arrived_at", "kind").distinct().where(F.col("kind").isin("connect", "disconnect"))
              .groupBy("peer", "arrived_at").agg(F.sum(change).alias("change")).where("change <> 0"))
    counted = running_sum(events, ["peer"], "arrived_at", "change", "level")
    older = counted.groupBy("peer").agg(F.greatest(F.lit(0), -F.min("level")).alias("older"))
    level = F.col("level") + F.col("older")
    turns = (counted.join(older, "peer").withColumn("level", level)
             .withColumn("opens", F.when(F.col("level") == F.col("change"), 1).when(F.col("level") == 0, 0))
             .where("opens IS NOT NULL"))
    # The first period of a peer whose connections are older than the log has number 0.
    return (running_sum(turns, ["peer"], "arrived_at", "opens", "period").groupBy("peer", "period").agg(
        F.min(F.when(F.col("opens") == 1, F.col("arrived_at"))).alias("online_from"),
        F.max(F.when(F.col("opens") == 0, F.col("arrived_at"))).alias("online_to")).drop("period"))
