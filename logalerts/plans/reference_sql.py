r"""Reference SQL for the reports, written for DuckDB over the same Parquet tables.

Each constant states, independently of the Spark plans, what one report
returns; the tests run it in DuckDB with every table registered as a view
under its own name and compare the rows with the Spark result.  The
server's lenient decoding is spelled out once (``DECODED``) and shared.
"""

from __future__ import annotations

# Lenient decoding of a string field: first "key":" anywhere, text up to the
# first unescaped quote or the end, then the five escapes undone.
_RAW = r"""regexp_extract(value, '(?s)"{key}":"((?:[^"\\]|\\.?)*)', 1)"""
_UNESCAPE = r"""CASE WHEN contains(r_{key}, '\') THEN array_to_string(list_transform(string_split(r_{key}, '\\'),
      lambda p: replace(replace(replace(replace(p, '\"', '"'), '\n', chr(10)), '\r', chr(13)), '\t', chr(9))), '\')
    ELSE r_{key} END AS {key}"""
_SEVERITY = r"""regexp_extract(value, '"severity":[^0-9]*([0-9]+)', 1)"""
_STRING_KEYS = ("agent_id", "ts", "rule", "src", "line")

DECODED = (
    "decoded_raw AS (SELECT peer, arrived_at, value, "
    + ", ".join(_RAW.format(key=k) + f" AS r_{k}" for k in _STRING_KEYS)
    + f", CASE WHEN {_SEVERITY} = '' THEN 0 ELSE TRY_CAST({_SEVERITY} AS INTEGER) END AS severity"
    + " FROM wire_lines WHERE value <> ''),\n"
    + "decoded AS (SELECT peer, arrived_at, value, "
    + ", ".join(_UNESCAPE.format(key=k) for k in ("agent_id", "ts", "rule"))
    + ", severity, "
    + ", ".join(_UNESCAPE.format(key=k) for k in ("src", "line"))
    + " FROM decoded_raw),\n"
    + "accepted AS (SELECT * FROM decoded WHERE agent_id <> '' AND rule <> '' AND severity IS NOT NULL)"
)

DECODED_LINES = f"WITH {DECODED} SELECT peer, arrived_at, value, agent_id, ts, rule, severity, src, line FROM decoded"
ACCEPTED_LINES = f"WITH {DECODED} SELECT peer, arrived_at, value, agent_id, ts, rule, severity, src, line FROM accepted"
ACCEPTED_COUNT = f"WITH {DECODED} SELECT count(*)::BIGINT AS alert_count FROM accepted"
ACCEPTED_BY_RULE = f"WITH {DECODED} SELECT rule, count(*)::BIGINT AS alert_count FROM accepted GROUP BY rule ORDER BY rule"
ACCEPTED_BY_AGENT = (f"WITH {DECODED} SELECT agent_id, count(*)::BIGINT AS alert_count FROM accepted "
                     "GROUP BY agent_id ORDER BY agent_id")
ACCEPTED_BY_SEVERITY = (f"WITH {DECODED} SELECT severity, count(*)::BIGINT AS alert_count FROM accepted "
                        "GROUP BY severity ORDER BY severity")

_SUMMARY_BODY = """
parts AS (
  SELECT 0 AS d, 'total' AS dimension, '' AS label, NULL::INTEGER AS sev, count(*)::BIGINT AS alert_count FROM {src}
  UNION ALL SELECT 1, 'rule', rule, NULL, count(*) FROM {src} GROUP BY rule
  UNION ALL SELECT 2, 'agent', agent_id, NULL, count(*) FROM {src} GROUP BY agent_id
  UNION ALL SELECT 3, 'severity', CAST(severity AS VARCHAR), severity, count(*) FROM {src} GROUP BY severity)
SELECT dimension, label, alert_count FROM parts ORDER BY d, sev, label"""
ACCEPTED_SUMMARY = f"WITH {DECODED},{_SUMMARY_BODY.format(src='accepted')}"

INGEST_COUNTERS = f"""WITH {DECODED}
SELECT 'alerts_received_total' AS metric, count(*)::BIGINT AS value FROM accepted
UNION ALL
SELECT 'alerts_malformed_total', (SELECT count(*) FROM decoded) - (SELECT count(*) FROM accepted)"""

_REASON = """CASE WHEN agent_id = '' THEN 'missing_agent_id' WHEN rule = '' THEN 'missing_rule'
  WHEN severity IS NULL THEN 'severity_overflow' END"""
REJECTED_LINES = (f"WITH {DECODED} SELECT peer, arrived_at, value, {_REASON} AS reason FROM decoded "
                  "WHERE NOT (agent_id <> '' AND rule <> '' AND severity IS NOT NULL)")
REJECTED_BY_REASON = (
    f"WITH {DECODED} SELECT {_REASON} AS reason, count(*)::BIGINT AS line_count FROM decoded "
    "WHERE NOT (agent_id <> '' AND rule <> '' AND severity IS NOT NULL) GROUP BY 1")
RECEIVED_AND_MALFORMED_BY_PEER = f"""WITH {DECODED}
SELECT peer,
  count(*) FILTER (WHERE agent_id <> '' AND rule <> '' AND severity IS NOT NULL)::BIGINT AS received,
  count(*) FILTER (WHERE NOT (agent_id <> '' AND rule <> '' AND severity IS NOT NULL))::BIGINT AS malformed
FROM decoded GROUP BY peer"""
ACCEPTED_FEED = f"WITH {DECODED} SELECT agent_id, rule, severity, ts FROM accepted"
ACCEPTED_FORWARDED = f"WITH {DECODED} SELECT value, arrived_at, TRUE AS ok FROM accepted"
NON_EMPTY_WIRE_LINES = "SELECT peer, arrived_at, value FROM wire_lines WHERE value <> ''"

PUBLISH_COUNTERS = """
SELECT 'alerts_published_total' AS metric, count(*) FILTER (WHERE ok IS TRUE)::BIGINT AS value FROM deliveries
UNION ALL
SELECT 'alerts_publish_failed_total', count(*) FILTER (WHERE ok IS FALSE)::BIGINT FROM deliveries"""
CONNECTION_COUNTERS = """
SELECT 'connections_total' AS metric, count(*) FILTER (WHERE kind = 'connect')::BIGINT AS value FROM connection_events
UNION ALL
SELECT 'disconnections_total', count(*) FILTER (WHERE kind = 'disconnect')::BIGINT FROM connection_events"""

# ---- detection on log lines -------------------------------------------------------------

_WIRE_TS = "strftime(observed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"
_BUILTIN_HITS = f"""hits AS (
  SELECT agent_id, {_WIRE_TS} AS ts, 'SSH_FAILED_PASSWORD' AS rule, 3 AS severity, source_file AS src, line
    FROM log_lines WHERE contains(line, 'Failed password')
  UNION ALL
  SELECT agent_id, {_WIRE_TS}, 'SUDO_USED', 2, source_file, line FROM log_lines WHERE contains(line, 'sudo')
  UNION ALL
  SELECT agent_id, {_WIRE_TS}, 'WEB_SCAN', 4, source_file, line FROM log_lines
    WHERE contains(line, '../') OR contains(line, 'wp-admin'))"""
BUILTIN_ALERTS = f"WITH {_BUILTIN_HITS} SELECT agent_id, ts, rule, severity::INTEGER AS severity, src, line FROM hits"
SSH_FAILED_PASSWORD_ALERTS = f"{BUILTIN_ALERTS} WHERE rule = 'SSH_FAILED_PASSWORD'"
SUDO_USED_ALERTS = f"{BUILTIN_ALERTS} WHERE rule = 'SUDO_USED'"
WEB_SCAN_ALERTS = f"{BUILTIN_ALERTS} WHERE rule = 'WEB_SCAN'"
RULE_TABLE_ALERTS = f"""
SELECT l.agent_id, {_WIRE_TS.replace('observed_at', 'l.observed_at')} AS ts, r.rule_name AS rule,
       r.severity::INTEGER AS severity, l.source_file AS src, l.line
FROM log_lines l JOIN rules r ON list_bool_or(list_transform(r.needles, lambda n: contains(l.line, n)))"""
BUILTIN_ALERT_SUMMARY = f"WITH {_BUILTIN_HITS},{_SUMMARY_BODY.format(src='hits')}"
BUILTIN_RULE_FREQUENCY = (f"WITH {_BUILTIN_HITS} SELECT rule AS rule_name, count(*)::BIGINT AS c FROM hits "
                          "GROUP BY rule ORDER BY c DESC, rule_name")
NON_EMPTY_LOG_LINES = "SELECT agent_id, source_file, observed_at, line FROM log_lines WHERE line <> ''"
FOLLOWED_LINES = "SELECT agent_id, source_file, line FROM log_lines WHERE line <> ''"

# ---- the stored alert table ---------------------------------------------------------------

STORED_COUNT = "SELECT count(*)::BIGINT AS alert_count FROM alert_store"
STORED_RULE_FREQUENCY = ("SELECT rule_name, count(*)::BIGINT AS c FROM alert_store GROUP BY rule_name "
                         "ORDER BY c DESC, rule_name")
STORED_DAY_RANGE = """SELECT ingest_time, ts, agent_id, rule_name, severity, source_file, original_log_line
FROM alert_store WHERE ts >= TIMESTAMPTZ '2026-05-06 00:00:00+00' AND ts < TIMESTAMPTZ '2026-05-07 00:00:00+00'
ORDER BY ts, agent_id, rule_name"""
GATEWAY_HISTORY = """SELECT ts, rule_name, severity, source_file, original_log_line, ingest_time
FROM alert_store WHERE agent_id = 'gw-edge-01' ORDER BY ts NULLS FIRST, rule_name, ingest_time"""
STORED_BY_AGENT_AND_RULE = """SELECT agent_id, rule_name, count(*)::BIGINT AS alert_count,
  max(severity) AS max_severity, max(ts) AS last_ts FROM alert_store GROUP BY agent_id, rule_name"""
STORED_HOURLY_BY_RULE = """SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, rule_name,
  count(*)::BIGINT AS alert_count FROM alert_store WHERE ts IS NOT NULL GROUP BY 1, 2"""
STORED_TOP_AGENTS = """SELECT row_number() OVER (ORDER BY alert_count DESC, agent_id)::INTEGER AS rank,
  agent_id, alert_count FROM (SELECT agent_id, count(*)::BIGINT AS alert_count FROM alert_store GROUP BY agent_id)
ORDER BY rank LIMIT 20"""

STORED_HITS_BY_SOURCE_FILE = """SELECT source_file, rule_name, count(*)::BIGINT AS alert_count,
  count(DISTINCT agent_id)::BIGINT AS agents FROM alert_store GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2"""
STORED_AGENT_SPIKES = """WITH per_minute AS (
  SELECT agent_id, date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute, count(*)::BIGINT AS alert_count
  FROM alert_store WHERE ts IS NOT NULL GROUP BY 1, 2),
scored AS (SELECT p.agent_id, p.minute, p.alert_count,
  coalesce((SELECT sum(q.alert_count) FROM per_minute q WHERE q.agent_id = p.agent_id
            AND q.minute >= p.minute - INTERVAL 60 MINUTE AND q.minute < p.minute), 0) / 60.0 AS baseline
  FROM per_minute p)
SELECT agent_id, minute, alert_count, baseline FROM scored WHERE alert_count >= 5 AND alert_count > baseline * 3"""
STORED_STALE_AGENTS = """WITH per_agent AS (
  SELECT agent_id, max(ts) AS last_ts, count(*)::BIGINT AS alert_count FROM alert_store
  WHERE agent_id <> '' GROUP BY agent_id),
newest AS (SELECT max(ts) AS as_of FROM alert_store)
SELECT agent_id, last_ts, alert_count, (epoch_us(as_of) - epoch_us(last_ts)) / 3.6e9 AS silent_hours
FROM per_agent, newest WHERE last_ts IS NOT NULL AND (epoch_us(as_of) - epoch_us(last_ts)) / 3.6e9 > 6
ORDER BY silent_hours DESC, agent_id"""
STORED_NEW_RULES_BY_AGENT = """WITH pairs AS (
  SELECT agent_id, rule_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS alert_count
  FROM alert_store WHERE agent_id <> '' AND rule_name <> '' GROUP BY agent_id, rule_name),
newest AS (SELECT max(ts) AS as_of FROM alert_store)
SELECT agent_id, rule_name, first_ts, last_ts, alert_count FROM pairs, newest
WHERE first_ts IS NOT NULL AND epoch_us(as_of) - epoch_us(first_ts) <= 24 * 3600 * 1000000::BIGINT
ORDER BY first_ts DESC, agent_id, rule_name"""

# ---- counter series -----------------------------------------------------------------------

_CLEAN_SAMPLES = """clean AS (SELECT DISTINCT job, instance, metric, sample_ts, value FROM counter_samples
  WHERE value IS NOT NULL)"""
SERIES_LATEST = """SELECT job, instance, metric, max(sample_ts) AS sample_ts, arg_max(value, sample_ts) AS value
FROM counter_samples WHERE value IS NOT NULL GROUP BY job, instance, metric"""
STAT_PANEL_LATEST = SERIES_LATEST.replace(
    "WHERE value IS NOT NULL",
    "WHERE value IS NOT NULL AND metric IN ('alerts_received_total', 'alerts_publish_failed_total')")
SERIES_RESETS = f"""WITH {_CLEAN_SAMPLES},
lagged AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, metric ORDER BY sample_ts) AS previous_value
  FROM clean)
SELECT job, instance, metric, sample_ts, value, previous_value FROM lagged WHERE value < previous_value"""
_RATES = f"""{_CLEAN_SAMPLES},
deltas AS (SELECT *, epoch_us(sample_ts) AS t,
  CASE WHEN lag(value) OVER s IS NULL THEN NULL WHEN value >= lag(value) OVER s THEN value - lag(value) OVER s
       ELSE value END AS delta
  FROM clean WINDOW s AS (PARTITION BY job, instance, metric ORDER BY epoch_us(sample_ts))),
framed AS (SELECT job, instance, metric, sample_ts, count(*) OVER w AS n, t - min(t) OVER w AS span,
  coalesce(sum(delta) OVER w, 0) - coalesce(first_value(delta) OVER w, 0) AS increase
  FROM deltas WINDOW w AS (PARTITION BY job, instance, metric ORDER BY t
                           RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)),
rates AS (SELECT job, instance, metric, sample_ts, increase / (span / 1000000.0) AS rate
  FROM framed WHERE n >= 2 AND span > 0)"""
SERIES_RATES = f"WITH {_RATES} SELECT job, instance, metric, sample_ts, rate FROM rates"
RATE_PANEL = f"""WITH {_RATES.replace('WHERE value IS NOT NULL', "WHERE value IS NOT NULL AND metric IN ('alerts_received_total', 'alerts_published_total', 'alerts_malformed_total')")}
SELECT job, instance, metric, sample_ts, rate FROM rates
WHERE sample_ts BETWEEN (SELECT max(sample_ts) FROM counter_samples) - INTERVAL 15 MINUTE
                    AND (SELECT max(sample_ts) FROM counter_samples)"""
RECENT_SAMPLES = """SELECT job, instance, metric, sample_ts, value FROM counter_samples
WHERE sample_ts BETWEEN (SELECT max(sample_ts) FROM counter_samples) - INTERVAL 15 MINUTE
                    AND (SELECT max(sample_ts) FROM counter_samples)"""

_EVENTS = f"""{DECODED},
events AS (
  SELECT CASE WHEN agent_id <> '' AND rule <> '' AND severity IS NOT NULL THEN 'alerts_received_total'
              ELSE 'alerts_malformed_total' END AS metric, arrived_at FROM decoded
  UNION ALL SELECT CASE WHEN ok THEN 'alerts_published_total' ELSE 'alerts_publish_failed_total' END, arrived_at
    FROM deliveries WHERE ok IS NOT NULL
  UNION ALL SELECT CASE WHEN kind = 'connect' THEN 'connections_total' ELSE 'disconnections_total' END, arrived_at
    FROM connection_events WHERE kind IN ('connect', 'disconnect')),
ticks AS (SELECT metric, (floor(epoch_us(arrived_at) / 5000000) * 5 + 5)::BIGINT AS tick FROM events),
per_tick AS (SELECT metric, tick, count(*) AS n FROM ticks GROUP BY ALL),
grid AS (SELECT m.metric, g.tick FROM
  (SELECT unnest(['connections_total', 'disconnections_total', 'alerts_received_total', 'alerts_malformed_total',
                  'alerts_published_total', 'alerts_publish_failed_total']) AS metric) m,
  (SELECT generate_series AS tick FROM generate_series((SELECT min(tick) FROM ticks), (SELECT max(tick) FROM ticks), 5)) g),
samples AS (SELECT 'server' AS job, 'local' AS instance, grid.metric, to_timestamp(grid.tick) AS sample_ts,
  (sum(coalesce(n, 0)) OVER (PARTITION BY grid.metric ORDER BY grid.tick))::BIGINT AS value
  FROM grid LEFT JOIN per_tick USING (metric, tick))"""
EVENT_COUNTER_SAMPLES = f"WITH {_EVENTS} SELECT job, instance, metric, sample_ts, value FROM samples"
EVENT_COUNTER_RATES = (
    f"WITH {_EVENTS}, counter_samples AS (SELECT * FROM samples WHERE metric IN "
    "('alerts_received_total', 'alerts_published_total', 'alerts_malformed_total')), "
    f"{_RATES} SELECT job, instance, metric, sample_ts, rate FROM rates")

# ---- wire encoding ------------------------------------------------------------------------


def _json_quote(expr: str) -> str:
    out = f"replace(coalesce({expr}, ''), '\\', '\\\\')"
    for raw, escaped in (("'\"'", "'\\\"'"), ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'"), ("chr(9)", "'\\t'")):
        out = f"replace({out}, {raw}, {escaped})"
    for code in (c for c in range(0x20) if c not in (9, 10, 13)):
        out = f"replace({out}, chr({code}), '\\u{code:04X}')"
    return f"'\"' || {out} || '\"'"


_ENCODED = ("'{\"agent_id\":' || " + _json_quote("agent_id") + " || ',\"ts\":' || " + _json_quote("ts")
            + " || ',\"rule\":' || " + _json_quote("rule") + " || ',\"severity\":' || CAST(severity AS VARCHAR)"
            + " || ',\"src\":' || " + _json_quote("src") + " || ',\"line\":' || " + _json_quote("line") + " || '}'")
ENCODED_BUILTIN_ALERTS = f"WITH {_BUILTIN_HITS} SELECT {_ENCODED} AS value FROM hits"
AGENT_OUTBOX_LINES = f"WITH {_BUILTIN_HITS} SELECT agent_id AS peer, {_ENCODED} AS value FROM hits"
ACCEPTED_VALUES = f"WITH {DECODED} SELECT value FROM accepted"
SERVER_COUNTER_SNAPSHOT = f"""WITH {DECODED}
SELECT 'server' AS job, 'local' AS instance, metric, value FROM (
  SELECT 'alerts_received_total' AS metric, count(*)::BIGINT AS value FROM accepted
  UNION ALL SELECT 'alerts_malformed_total', (SELECT count(*) FROM decoded) - (SELECT count(*) FROM accepted)
  UNION ALL SELECT 'alerts_published_total', count(*) FILTER (WHERE ok IS TRUE) FROM deliveries
  UNION ALL SELECT 'alerts_publish_failed_total', count(*) FILTER (WHERE ok IS FALSE) FROM deliveries
  UNION ALL SELECT 'connections_total', count(*) FILTER (WHERE kind = 'connect') FROM connection_events
  UNION ALL SELECT 'disconnections_total', count(*) FILTER (WHERE kind = 'disconnect') FROM connection_events)"""

# ---- event-time texts ----------------------------------------------------------------------

_SEC = "([0-5][0-9])"
_ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):" + _SEC
        + r"(?:\.[0-9]+)?(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?$")
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_EPOCH = r"^[0-9]{9,10}$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})" + _SEC + "$"
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):" + _SEC + "$"
_HTTP = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
         r"([0-9]{4}) ([0-9]{2}):([0-9]{2}):" + _SEC + " GMT$")


def _g(pattern: str, group: int) -> str:
    return f"CAST(regexp_extract(ts_text, '{pattern}', {group}) AS BIGINT)"


def _make(pattern: str, groups: tuple[int, ...]) -> str:
    return "try(make_timestamp(" + ", ".join(_g(pattern, g) for g in groups) + "))"


_OFFSET = f"regexp_extract(ts_text, '{_ISO}', 7)"
_OFFSET_MINUTES = (f"CASE WHEN {_OFFSET} IN ('', 'Z') THEN 0 ELSE "
                   f"(CASE WHEN substr({_OFFSET}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                   f"(CAST(substr({_OFFSET}, 2, 2) AS INTEGER) * 60 + CAST(substr({_OFFSET}, 5, 2) AS INTEGER)) END")
_HTTP_MONTH = f"(instr('JanFebMarAprMayJunJulAugSepOctNovDec', regexp_extract(ts_text, '{_HTTP}', 2)) + 2) // 3"

_PARSE_TEXTS = f"""texts AS (SELECT DISTINCT ts AS ts_text FROM decoded),
parsed AS (SELECT ts_text, CASE
  WHEN regexp_matches(ts_text, '{_ISO}') THEN {_make(_ISO, (1, 2, 3, 4, 5, 6))} - {_OFFSET_MINUTES} * INTERVAL 1 MINUTE
  WHEN regexp_matches(ts_text, '{_DATE}') THEN try(make_timestamp({_g(_DATE, 1)}, {_g(_DATE, 2)}, {_g(_DATE, 3)}, 0, 0, 0))
  WHEN regexp_matches(ts_text, '{_EPOCH}') THEN to_timestamp(CAST(ts_text AS BIGINT)) AT TIME ZONE 'UTC'
  WHEN regexp_matches(ts_text, '{_COMPACT}') THEN {_make(_COMPACT, (1, 2, 3, 4, 5, 6))}
  WHEN regexp_matches(ts_text, '{_DMY}') THEN {_make(_DMY, (3, 2, 1, 4, 5, 6))}
  WHEN regexp_matches(ts_text, '{_HTTP}') THEN try(make_timestamp({_g(_HTTP, 3)}, {_HTTP_MONTH}, {_g(_HTTP, 1)},
       {_g(_HTTP, 4)}, {_g(_HTTP, 5)}, {_g(_HTTP, 6)}))
  END AS event_time
FROM texts)"""
EVENT_TIME_TEXTS = f"WITH {DECODED}, {_PARSE_TEXTS} SELECT ts_text, event_time FROM parsed"
UNPARSED_TIME_BY_AGENT = f"""WITH {DECODED}, {_PARSE_TEXTS}
SELECT agent_id, count(*) FILTER (WHERE p.event_time IS NULL)::BIGINT AS unparsed, count(*)::BIGINT AS accepted
FROM accepted a JOIN parsed p ON a.ts = p.ts_text GROUP BY agent_id HAVING count(*) FILTER (WHERE p.event_time IS NULL) > 0"""
