"""Investigations over the pipeline's tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logalerts.operators import audit, investigate, spans
from logalerts.plans.reports import accepted_alerts
from logalerts.plans.tables import read_table
from logalerts.session import new_run_dir


def alert_incidents(spark: SparkSession, data_dir: str, gap_seconds: float = 900) -> DataFrame:
    """Stored alerts grouped into incidents: one row per agent and run of alerts without a long silence."""
    return spans.alert_incidents(read_table(spark, data_dir, "alert_store"), gap_seconds)


def peer_online_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each agent address was connected, to find hosts that dropped off or keep losing their link."""
    return spans.online_periods(read_table(spark, data_dir, "connection_events"))


def ssh_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which addresses try SSH passwords, how widely, and how often they logged in afterwards."""
    return investigate.ssh_attack_sources(read_table(spark, data_dir, "log_lines"))


def suspicious_logins(spark: SparkSession, data_dir: str, span_seconds: float = 86_400) -> DataFrame:
    """Password logins after failed ones for the same account, with the sudo commands run afterwards."""
    return investigate.suspicious_logins(read_table(spark, data_dir, "log_lines"), span_seconds)


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IPv4 address in the logs, with the hosts where it appears and the rules it triggers."""
    return investigate.address_activity(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "rules"))


def alert_evidence(spark: SparkSession, data_dir: str, span_seconds: float = 300) -> DataFrame:
    """The log rows around every alert, written to an evidence table and read back."""
    out = new_run_dir(spark, "alert-evidence")
    kept = investigate.alert_evidence(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "rules"), span_seconds)
    kept.write.parquet(out)
    return spark.read.schema(kept.schema).parquet(out)


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring message patterns with counts and first appearance, to spot messages that no rule covers."""
    return investigate.log_patterns(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "rules"))


def rule_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that slip past a rule only by letter case or URL encoding."""
    return investigate.rule_evasions(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "rules"))


def shared_agent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent ids that arrive from more than one address: hosts under one id, or forged alerts."""
    return audit.shared_agent_ids(accepted_alerts(spark, data_dir))
