"""Every report against its reference SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from logalerts.plans import reports, table_jobs
from logalerts.plans import reference_sql as sql
from tests.conftest import assert_same_rows

CASES = {
    "accepted count": (reports.count_total, sql.ACCEPTED_COUNT),
    "accepted by rule": (reports.count_by_rule, sql.ACCEPTED_BY_RULE),
    "accepted by agent": (reports.count_by_agent, sql.ACCEPTED_BY_AGENT),
    "accepted by severity": (reports.count_by_severity, sql.ACCEPTED_BY_SEVERITY),
    "summary": (reports.alert_summary, sql.ACCEPTED_SUMMARY),
    "ingest counters": (reports.ingest_counters, sql.INGEST_COUNTERS),
    "publish counters": (reports.publish_counters, sql.PUBLISH_COUNTERS),
    "connection counters": (reports.connection_counters, sql.CONNECTION_COUNTERS),
    "decoded lines": (reports.decode_alerts, sql.DECODED_LINES),
    "accepted lines": (reports.valid_alerts, sql.ACCEPTED_LINES),
    "rejected by reason": (reports.quarantine_by_reason, sql.REJECTED_BY_REASON),
    "by peer": (reports.malformed_by_peer, sql.RECEIVED_AND_MALFORMED_BY_PEER),
    "feed": (reports.alert_feed, sql.ACCEPTED_FEED),
    "ssh alerts": (reports.detect_ssh_failed_password, sql.SSH_FAILED_PASSWORD_ALERTS),
    "sudo alerts": (reports.detect_sudo_used, sql.SUDO_USED_ALERTS),
    "web alerts": (reports.detect_web_scan, sql.WEB_SCAN_ALERTS),
    "builtin alerts": (reports.detect_alerts, sql.BUILTIN_ALERTS),
    "rule table alerts": (reports.detect_with_rule_table, sql.RULE_TABLE_ALERTS),
    "encoded alerts": (reports.encode_alerts, sql.ENCODED_BUILTIN_ALERTS),
    "detection summary": (reports.detect_and_summarize, sql.BUILTIN_ALERT_SUMMARY),
    "rule frequency from logs": (reports.rules_by_frequency_from_logs, sql.BUILTIN_RULE_FREQUENCY),
    "stored count": (reports.stored_alert_count, sql.STORED_COUNT),
    "stored rule frequency": (reports.rules_by_frequency, sql.STORED_RULE_FREQUENCY),
    "stored day": (reports.alert_table_time_range, sql.STORED_DAY_RANGE),
    "gateway history": (reports.agent_alert_history, sql.GATEWAY_HISTORY),
    "by agent and rule": (reports.alerts_by_agent_and_rule, sql.STORED_BY_AGENT_AND_RULE),
    "hourly by rule": (reports.hourly_alerts_by_rule, sql.STORED_HOURLY_BY_RULE),
    "top agents": (reports.top_agents_by_alerts, sql.STORED_TOP_AGENTS),
    "hits by source file": (reports.rule_hits_by_source_file, sql.STORED_HITS_BY_SOURCE_FILE),
    "agent spikes": (reports.alert_spikes_by_agent, sql.STORED_AGENT_SPIKES),
    "stale agents": (reports.stale_agents, sql.STORED_STALE_AGENTS),
    "new rules by agent": (reports.new_rules_by_agent, sql.STORED_NEW_RULES_BY_AGENT),
    "series latest": (table_jobs.counter_latest, sql.SERIES_LATEST),
    "series resets": (table_jobs.counter_resets, sql.SERIES_RESETS),
    "series rates": (table_jobs.counter_rate, sql.SERIES_RATES),
    "recent samples": (table_jobs.recent_range, sql.RECENT_SAMPLES),
    "rate panel": (table_jobs.dashboard_rates, sql.RATE_PANEL),
    "stat panel": (table_jobs.dashboard_latest, sql.STAT_PANEL_LATEST),
    "rejected lines": (table_jobs.malformed_quarantine, sql.REJECTED_LINES),
    "event time texts": (reports.parse_event_time, sql.EVENT_TIME_TEXTS),
    "unparsed times by agent": (reports.unparsed_time_by_agent, sql.UNPARSED_TIME_BY_AGENT),
    "forwarded lines": (table_jobs.topic_publish, sql.ACCEPTED_FORWARDED),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_small_tables(spark, small_dir, case):
    func, query = CASES[case]
    assert_same_rows(func(spark, small_dir), query, small_dir)


@pytest.mark.parametrize("case", sorted(CASES))
def test_odd_tables(spark, odd_dir, case):
    func, query = CASES[case]
    assert_same_rows(func(spark, odd_dir), query, odd_dir)


def test_counter_samples_and_rates(spark, small_dir):
    assert_same_rows(table_jobs.build_counter_samples(spark, small_dir), sql.EVENT_COUNTER_SAMPLES, small_dir)
    assert_same_rows(table_jobs.server_metrics_batch(spark, small_dir), sql.EVENT_COUNTER_RATES, small_dir)
