"""Reports over the stored alert table.

The table is partitioned by event date and sorted within files by
(ts, agent_id, rule_name), so time-range and per-agent filters are pushed to
the Parquet scan and prune partitions and row groups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def stored_alert_count(alert_table: DataFrame) -> DataFrame:
    return alert_table.agg(F.count(F.lit(1)).alias("alert_count"))


def rules_by_frequency(alert_table: DataFrame) -> DataFrame:
    """Stored alerts per rule, most frequent first, ties by name; every rule, no cut."""
    return (alert_table.groupBy("rule_name").agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.desc("c"), F.asc("rule_name")))


def time_range(alert_table: DataFrame, t_from: datetime | str, t_to: datetime | str) -> DataFrame:
    """Rows with t_from <= ts < t_to, ordered by ts, agent_id, rule_name."""
    lo = F.lit(t_from).cast("timestamp")
    hi = F.lit(t_to).cast("timestamp")
    return (alert_table.where((F.col("ts") >= lo) & (F.col("ts") < hi))
            .orderBy("ts", "agent_id", "rule_name"))


def agent_history(alert_table: DataFrame, agent: str) -> DataFrame:
    """Every stored alert of one agent (exact match), in time order, NULL ts first."""
    return (alert_table.where(F.col("agent_id") == F.lit(agent))
            .select("ts", "rule_name", "severity", "source_file", "original_log_line", "ingest_time")
            .orderBy(F.asc_nulls_first("ts"), "rule_name", "ingest_time"))


def by_agent_and_rule(alert_table: DataFrame) -> DataFrame:
    """Per (agent_id, rule_name): count, highest severity, latest non-NULL ts."""
    return alert_table.groupBy("agent_id", "rule_name").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.max("severity").alias("max_severity"),
        F.max("ts").alias("last_ts"))


def hourly_by_rule(alert_table: DataFrame) -> DataFrame:
    """Per UTC hour of ts and rule; NULL ts rows are left out."""
    return (alert_table.where(F.col("ts").isNotNull())
            .groupBy(F.date_trunc("hour", "ts").alias("hour"), "rule_name")
            .agg(F.count(F.lit(1)).alias("alert_count")))


def top_agents(alert_table: DataFrame, k: int = 20) -> DataFrame:
    """The k agents with most stored rows, ties by agent_id; ranked 1..k.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged once, so
    only k rows per partition leave the aggregation.
    """
    counts = alert_table.groupBy("agent_id").agg(F.count(F.lit(1)).alias("alert_count"))
    top = counts.orderBy(F.desc("alert_count"), F.asc("agent_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("alert_count"), F.asc("agent_id")))
    return top.select(rank.cast("int").alias("rank"), "agent_id", "alert_count").orderBy("rank")


def hits_by_source_file(alert_table: DataFrame) -> DataFrame:
    """Per (source_file, rule_name): stored alerts and distinct agents, busiest first.

    Shows which kinds of log trigger which rules, e.g. a web-scan rule firing
    on database logs, which points at a rule that needs narrowing.
    """
    return (alert_table.groupBy("source_file", "rule_name")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.countDistinct("agent_id").alias("agents"))
            .orderBy(F.desc("alert_count"), "source_file", "rule_name"))


def spikes_by_agent(alert_table: DataFrame, min_alerts: int = 5, factor: float = 3.0,
                    baseline_minutes: int = 60) -> DataFrame:
    """Minutes in which an agent raised at least ``min_alerts`` alerts and more than
    ``factor`` times its average per minute over the preceding ``baseline_minutes``.

    Alerts are reduced to one row per (agent, minute) before the window, so
    the window's size per agent follows the time span, not the alert volume;
    minutes without alerts count as zero in the baseline.
    """
    minute = F.date_trunc("minute", "ts")
    per_minute = (alert_table.where(F.col("ts").isNotNull())
                  .groupBy("agent_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("alert_count")))
    m = (F.unix_seconds("minute") / 60).cast("long")
    trailing = Window.partitionBy("agent_id").orderBy(m).rangeBetween(-baseline_minutes, -1)
    scored = per_minute.withColumn(
        "baseline", F.coalesce(F.sum("alert_count").over(trailing), F.lit(0)) / F.lit(float(baseline_minutes)))
    return (scored.where((F.col("alert_count") >= min_alerts)
                         & (F.col("alert_count") > F.col("baseline") * factor))
            .select("agent_id", "minute", "alert_count", "baseline"))


def stale_agents(alert_table: DataFrame, hours: float = 6.0, as_of: datetime | str | None = None) -> DataFrame:
    """Agents whose latest stored alert is more than ``hours`` before ``as_of``.

    A host that stops raising alerts may have lost its shipper, its log files
    or its clock.  ``as_of`` defaults to the newest event time in the table,
    so the report over an archived or replayed table is the same as on the
    day it was loaded.  Rows with an empty agent_id belong to no agent and
    agents whose every ts is NULL cannot be dated; both are left out.

    Each agent reduces to one row in a partial-plus-final aggregate; the
    reference time is one value from a global aggregate, never a join.
    """
    agents = alert_table.where(F.col("agent_id") != "")
    if as_of is None:
        newest = F.lit(alert_table.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("long")
    else:
        newest = F.unix_micros(F.lit(as_of).cast("timestamp"))
    per_agent = agents.groupBy("agent_id").agg(F.max("ts").alias("last_ts"),
                                               F.count(F.lit(1)).alias("alert_count"))
    silent = (newest - F.unix_micros("last_ts")) / F.lit(3.6e9)
    return (per_agent.where(F.col("last_ts").isNotNull())
            .select("agent_id", "last_ts", "alert_count", silent.alias("silent_hours"))
            .where(F.col("silent_hours") > F.lit(float(hours)))
            .orderBy(F.desc("silent_hours"), "agent_id"))


def new_rules_by_agent(alert_table: DataFrame, hours: float = 24.0,
                       as_of: datetime | str | None = None) -> DataFrame:
    """(agent, rule) pairs whose first stored alert lies within ``hours`` before ``as_of``.

    A host that starts raising a rule it never raised before (a first failed
    login, a first scan) is the usual start of an investigation.  ``as_of``
    defaults to the newest event time in the table, as in ``stale_agents``.
    Rows with an empty agent or rule name are left out; pairs whose every ts
    is NULL cannot be dated and are left out too, while NULL-ts rows of a
    dated pair still count in ``alert_count``.

    One partial-plus-final aggregate per (agent, rule), so an agent holding
    most of the rows is combined on the map side before the shuffle; the
    reference time is one value from a global aggregate, never a join.
    """
    named = alert_table.where((F.col("agent_id") != "") & (F.col("rule_name") != ""))
    if as_of is None:
        newest = F.lit(alert_table.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("long")
    else:
        newest = F.unix_micros(F.lit(as_of).cast("timestamp"))
    pairs = named.groupBy("agent_id", "rule_name").agg(F.min("ts").alias("first_ts"),
                                                        F.max("ts").alias("last_ts"),
                                                        F.count(F.lit(1)).alias("alert_count"))
    age = newest - F.unix_micros("first_ts")
    return (pairs.where(F.col("first_ts").isNotNull() & (age <= F.lit(int(hours * 3.6e9))))
            .orderBy(F.desc("first_ts"), "agent_id", "rule_name"))
