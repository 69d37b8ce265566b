"""Alert counts: the total and the per-rule, per-agent and per-severity breakdowns.

The breakdowns are separate (not a cube).  Counts are first reduced to one
row per distinct (agent, rule, severity) - a map-side partial aggregate that
absorbs hot agents and the three common rules - and only those rows are
expanded into the four grouping sets, so the shuffle carries partial counts,
never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_DIMENSIONS = ("total", "rule", "agent", "severity")


def count_total(alerts: DataFrame) -> DataFrame:
    """One row: alert_count, 0 on empty input."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))


def count_by(alerts: DataFrame, key: str) -> DataFrame:
    """Count per key, keys ascending (binary order for strings, numeric for numbers)."""
    return alerts.groupBy(key).agg(F.count(F.lit(1)).alias("alert_count")).orderBy(key)


def count_by_rule(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "rule")


def count_by_agent(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "agent_id")


def count_by_severity(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "severity")


def combination_counts(alerts: DataFrame) -> DataFrame:
    """Alerts reduced to one row per distinct (agent_id, rule, severity) with count ``n``."""
    return alerts.groupBy("agent_id", "rule", "severity").agg(F.count(F.lit(1)).alias("n"))


def summary_from_counts(combos: DataFrame) -> DataFrame:
    """The ordered summary from combination counts; a lone total of 0 when there are none.

    The total is a global aggregate, which returns its row even on empty
    input; the three breakdowns are grouping sets over the same counts, so
    both branches reuse one exchange of the combination counts.
    """
    total = combos.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("alert_count")).select(
        F.lit("total").alias("dimension"), F.lit("").alias("label"), "alert_count",
        F.lit(None).cast("int").alias("_severity"))
    grouped = combos.groupingSets(
        [["rule"], ["agent_id"], ["severity"]], "rule", "agent_id", "severity"
    ).agg(F.sum("n").alias("alert_count"), F.grouping_id().alias("gid"))
    # grouping_id bits follow (rule, agent_id, severity): 3 rule, 5 agent, 6 severity.
    dimension = F.when(F.col("gid") == 3, "rule").when(F.col("gid") == 5, "agent").otherwise("severity")
    label = (F.when(F.col("gid") == 3, F.col("rule"))
             .when(F.col("gid") == 5, F.col("agent_id"))
             .otherwise(F.col("severity").cast("string")))
    parts = grouped.select(dimension.alias("dimension"), label.alias("label"),
                           F.col("alert_count").cast("long").alias("alert_count"),
                           F.when(F.col("gid") == 6, F.col("severity")).alias("_severity"))
    return _in_report_order(total.unionByName(parts), F.col("_severity"))


def _in_report_order(rows: DataFrame, severity: Column) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(d) for d in SUMMARY_DIMENSIONS]), F.col("dimension"))
    return rows.orderBy(rank, severity, F.col("label")).select("dimension", "label", "alert_count")


def order_summary(rows: DataFrame) -> DataFrame:
    """Summary rows (dimension, label, alert_count) read back, put in reporting order."""
    severity = F.when(F.col("dimension") == "severity", F.col("label").cast("int"))
    return _in_report_order(rows, severity)


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One consistent snapshot of all four breakdowns, in reporting order."""
    return summary_from_counts(combination_counts(alerts))
