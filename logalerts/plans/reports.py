"""Reports over the pipeline's tables, each a function of (spark, data_dir).

``data_dir`` holds one Parquet dataset per table: ``log_lines``,
``wire_lines``, ``alert_topic``, ``alert_store``, ``deliveries``,
``connection_events``, ``counter_samples`` and ``rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.operators import counters, detect, store, summary, topic, wire
from logalerts.operators import quality
from logalerts.plans.tables import read_table
from logalerts.schemas import BUILTIN_RULES


# ---- server side: accepted alert lines -------------------------------------------------

def decoded_wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty incoming lines with the six leniently decoded fields."""
    return wire.decode_alerts(read_table(spark, data_dir, "wire_lines"))


def accepted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming lines the server accepts: agent and rule non-empty, severity within 32 bits."""
    return wire.valid_alerts(decoded_wire_lines(spark, data_dir))


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the server accepts from its incoming lines."""
    return summary.count_total(accepted_alerts(spark, data_dir))


def count_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted alerts per rule name, names in byte order."""
    return summary.count_by_rule(accepted_alerts(spark, data_dir))


def count_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted alerts per agent id, ids in byte order."""
    return summary.count_by_agent(accepted_alerts(spark, data_dir))


def count_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted alerts per decoded severity, in numeric order."""
    return summary.count_by_severity(accepted_alerts(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and per-rule, per-agent, per-severity counts of accepted alerts, in report order."""
    return summary.alert_summary(accepted_alerts(spark, data_dir))


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """alerts_received_total and alerts_malformed_total over the incoming lines."""
    return counters.ingest_counters(decoded_wire_lines(spark, data_dir))


def publish_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """alerts_published_total and alerts_publish_failed_total over the delivery log."""
    return counters.publish_counters(read_table(spark, data_dir, "deliveries"))


def connection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """connections_total and disconnections_total over the connection log."""
    return counters.connection_counters(read_table(spark, data_dir, "connection_events"))


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty incoming line with its six leniently decoded fields."""
    return decoded_wire_lines(spark, data_dir)


def valid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted incoming lines with their decoded fields."""
    return accepted_alerts(spark, data_dir)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected incoming lines with the reason they were rejected."""
    return wire.quarantine(decoded_wire_lines(spark, data_dir))


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected incoming lines per quarantine reason."""
    return quality.quarantine_by_reason(decoded_wire_lines(spark, data_dir))


def malformed_by_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending peer: accepted and malformed incoming lines."""
    return quality.malformed_by_peer(decoded_wire_lines(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent, rule, severity and unparsed ts text of each accepted line."""
    return wire.alert_feed(accepted_alerts(spark, data_dir))


def approx_agent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct agents with accepted alerts, per rule and overall (rule NULL)."""
    return quality.approx_agent_count(accepted_alerts(spark, data_dir))


def unparsed_time_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent with unparseable event times: such lines and all accepted lines."""
    return quality.unparsed_time_by_agent(accepted_alerts(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct decoded ts text with the UTC timestamp it parses to, NULL if none."""
    return quality.event_time_texts(decoded_wire_lines(spark, data_dir))


def decoder_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines that the lenient and the strict decoder read differently, per field."""
    return quality.decoder_disagreement(accepted_alerts(spark, data_dir),
                                        read_table(spark, data_dir, "alert_topic"))


# ---- agent side: detection on log lines -------------------------------------------------

def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def detect_ssh_failed_password(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSH_FAILED_PASSWORD alerts (severity 3) on lines containing 'Failed password'."""
    return detect.detect_rule(_log_lines(spark, data_dir), detect.builtin_rule("SSH_FAILED_PASSWORD"))


def detect_sudo_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUDO_USED alerts (severity 2) on lines containing 'sudo'."""
    return detect.detect_rule(_log_lines(spark, data_dir), detect.builtin_rule("SUDO_USED"))


def detect_web_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """WEB_SCAN alerts (severity 4) on lines containing '../' or 'wp-admin'."""
    return detect.detect_rule(_log_lines(spark, data_dir), detect.builtin_rule("WEB_SCAN"))


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the three built-in rules on every log line, one per matching rule."""
    return detect.detect_alerts(_log_lines(spark, data_dir), BUILTIN_RULES)


def detect_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the rules in the rules table on every log line."""
    return detect.detect_with_rule_table(_log_lines(spark, data_dir), read_table(spark, data_dir, "rules"))


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected alerts as compact one-line JSON in the wire format."""
    return wire.encode_alerts(detect.detect_alerts(_log_lines(spark, data_dir)))


def detect_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert summary computed straight from detections on raw log lines."""
    return summary.alert_summary(detect.detect_alerts(_log_lines(spark, data_dir)))


def rules_by_frequency_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules fire most: detect on raw logs, normalize, rank by alert count."""
    alerts = detect.detect_alerts(_log_lines(spark, data_dir))
    return store.rules_by_frequency(topic.normalize_alerts(alerts))


# ---- the stored alert table -------------------------------------------------------------

def _alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_store")


def stored_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the stored alert table."""
    return store.stored_alert_count(_alert_store(spark, data_dir))


def rules_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per rule, most frequent first, every rule."""
    return store.rules_by_frequency(_alert_store(spark, data_dir))


def alert_table_time_range(spark: SparkSession, data_dir: str,
                           t_from: str = "2026-05-06 00:00:00",
                           t_to: str = "2026-05-07 00:00:00") -> DataFrame:
    """Stored alerts with t_from <= ts < t_to, ordered by ts, agent_id, rule_name."""
    return store.time_range(_alert_store(spark, data_dir), t_from, t_to)


def agent_alert_history(spark: SparkSession, data_dir: str, agent: str = "gw-edge-01") -> DataFrame:
    """Every stored alert of one agent (default the gateway) in time order, NULL ts first."""
    return store.agent_history(_alert_store(spark, data_dir), agent)


def alerts_by_agent_and_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (agent, rule): stored alerts, highest severity and latest event time."""
    return store.by_agent_and_rule(_alert_store(spark, data_dir))


def hourly_alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per UTC hour of event time and rule."""
    return store.hourly_by_rule(_alert_store(spark, data_dir))


def top_agents_by_alerts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k agents with most stored alerts, ranked."""
    return store.top_agents(_alert_store(spark, data_dir), k)


def rule_hits_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts and distinct agents per (source file, rule), busiest first."""
    return store.hits_by_source_file(_alert_store(spark, data_dir))


def alert_spikes_by_agent(spark: SparkSession, data_dir: str, min_alerts: int = 5,
                          factor: float = 3.0) -> DataFrame:
    """Minutes in which an agent's alerts jump far above its trailing-hour average."""
    return store.spikes_by_agent(_alert_store(spark, data_dir), min_alerts, factor)


def stale_agents(spark: SparkSession, data_dir: str, hours: float = 6.0) -> DataFrame:
    """Agents silent for more than ``hours`` before the newest stored alert, most silent first."""
    return store.stale_agents(_alert_store(spark, data_dir), hours)


def new_rules_by_agent(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Rules each agent raised for the first time within ``hours`` before the newest stored alert."""
    return store.new_rules_by_agent(_alert_store(spark, data_dir), hours)


# ---- the alert topic --------------------------------------------------------------------

def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records strictly decoded into six typed fields, with a corrupt flag."""
    return topic.topic_consume(read_table(spark, data_dir, "alert_topic"))


def normalize_alerts(spark: SparkSession, data_dir: str, ingest_time=None) -> DataFrame:
    """Readable topic records as alert-table rows with a load time and parsed event time."""
    consumed = topic.topic_consume(read_table(spark, data_dir, "alert_topic"))
    return topic.normalize_alerts(consumed.where(~F.col("corrupt")),
                                  F.lit(ingest_time).cast("timestamp") if ingest_time else None)
