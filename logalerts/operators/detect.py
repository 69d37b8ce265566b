"""Rule detection: log lines in, alerts out.

Every rule is tested independently on every line, so a line yields between
zero and one alert per rule.  The plan is a single scan with a pushed-down OR
prefilter followed by an ``explode`` of one ``CASE WHEN`` per rule; it needs no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logalerts.functions.matching import rule_matches
from logalerts.functions.timeparse import format_wire_time
from logalerts.schemas import BUILTIN_RULES, Rule

ALERT_COLUMNS = ["agent_id", "ts", "rule", "severity", "src", "line"]


def _alert_select(hit: Column) -> list[Column]:
    return [
        F.col("agent_id"),
        format_wire_time(F.col("observed_at")).alias("ts"),
        hit.getField("rule").alias("rule"),
        hit.getField("severity").alias("severity"),
        F.col("source_file").alias("src"),
        F.col("line"),
    ]


def detect_alerts(log_lines: DataFrame, rules: Sequence[Rule] = BUILTIN_RULES) -> DataFrame:
    """One alert per (line, matching rule), in rule order within a line.

    ``ts`` is ``observed_at`` rendered as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC).
    """
    rules = list(rules)
    if not rules:
        return log_lines.where(F.lit(False)).select(
            *_alert_select(F.struct(F.lit(None).cast("string").alias("rule"),
                                    F.lit(None).cast("int").alias("severity"))))
    line = F.col("line")
    matches = [rule_matches(line, r) for r in rules]
    hits = F.array(*[
        F.when(m, F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).cast("int").alias("severity")))
        for m, r in zip(matches, rules)
    ])
    # The explicit OR lets the scan skip lines that match nothing before any
    # array is built; Parquet receives it as pushed string predicates.
    prefilter = reduce(lambda a, b: a | b, matches)
    return (log_lines.where(prefilter)
            .select("agent_id", "observed_at", "source_file", "line", F.explode(hits).alias("hit"))
            .where(F.col("hit").isNotNull())
            .select(*_alert_select(F.col("hit"))))


def detect_rule(log_lines: DataFrame, rule: Rule) -> DataFrame:
    """Alerts of a single rule."""
    return detect_alerts(log_lines, [rule])


def builtin_rule(name: str) -> Rule:
    for rule in BUILTIN_RULES:
        if rule.name == name:
            return rule
    raise KeyError(name)


def rule_table_value(rules: DataFrame) -> Column:
    """A rule table (rule_name, severity, needles) as one array value, which travels to the lines.

    The table must be configuration that fits in memory, not data.
    """
    rule = F.struct(F.col("rule_name").alias("rule"), F.col("severity").cast("int").alias("severity"), "needles")
    return rules.select(F.sort_array(F.collect_list(rule))).scalar()


def with_rule_hits(log_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Log lines with ``hits``: the rules that each one matches, as an array, empty if none."""
    hits = F.filter("rules", lambda r: F.exists(r["needles"], lambda needle: F.col("line").contains(needle)))
    return log_lines.withColumn("rules", rule_table_value(rules)).withColumn("hits", hits).drop("rules")


def detect_with_rule_table(log_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect with a rule set given as a table (rule_name, severity, needles).

    A rule matches when the line contains one of its needles; without needles
    it never does.  Rules that share a name each raise their own alert.
    """
    columns = ["agent_id", "observed_at", "source_file", "line"]
    return (with_rule_hits(log_lines.select(*columns), rules)
            .select(*columns, F.explode("hits").alias("hit"))
            .select(*_alert_select(F.col("hit"))))
