"""Record layouts and the built-in detection rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# An alert as it travels on the wire: the six fields, wire names, in wire order.
ALERT = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("src", T.StringType()),
    T.StructField("line", T.StringType()),
])
ALERT_FIELDS = [f.name for f in ALERT.fields]
ALERT_STRING_FIELDS = [f.name for f in ALERT.fields if f.name != "severity"]

WIRE_LINES = T.StructType([
    T.StructField("peer", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The stored alert table: table names, load time first.
ALERT_TABLE = T.StructType([
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("original_log_line", T.StringType()),
])
ALERT_TABLE_COLUMNS = [f.name for f in ALERT_TABLE.fields]

COUNTER_SAMPLES = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

# The six server counters, in the order the server exposes them.
COUNTER_METRICS = (
    "connections_total",
    "disconnections_total",
    "alerts_received_total",
    "alerts_malformed_total",
    "alerts_published_total",
    "alerts_publish_failed_total",
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: a line matches when it contains any needle, case-sensitively."""

    name: str
    severity: int
    needles: tuple[str, ...]


# The built-in rules, in the order they are tested: name, severity, needles.
BUILTIN_RULES = (
    Rule("SSH_FAILED_PASSWORD", 3, ("Failed password",)),
    Rule("SUDO_USED", 2, ("sudo",)),
    Rule("WEB_SCAN", 4, ("../", "wp-admin")),
)
