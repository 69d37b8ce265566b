r"""Reference SQL for the investigations and the upkeep of the alert table, written for DuckDB.

As in ``reference_sql``, each constant states what one query returns, row by row
and without the blocks and partial counts of the Spark plans.
"""

from __future__ import annotations

from logalerts.plans.reference_sql import DECODED

INCIDENTS = """WITH s AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY agent_id ORDER BY ts) <= 900000000
    THEN 0 ELSE 1 END AS opens FROM alert_store WHERE ts IS NOT NULL),
r AS (SELECT *, sum(opens) OVER (PARTITION BY agent_id ORDER BY ts) AS run FROM s)
SELECT agent_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alert_count,
  list_sort(list_distinct(list(rule_name))) AS rules, max(severity) AS max_severity FROM r GROUP BY agent_id, run"""

ONLINE_PERIODS = """WITH e AS (
  SELECT peer, arrived_at AS t, sum(CASE WHEN kind = 'connect' THEN 1 ELSE -1 END) AS d
  FROM (SELECT DISTINCT peer, arrived_at, kind FROM connection_events WHERE kind IN ('connect', 'disconnect')) GROUP BY ALL),
s AS (SELECT *, sum(d) OVER (PARTITION BY peer ORDER BY t) AS total FROM e),
n AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY peer)) AS level FROM s),
b AS (SELECT peer, t FROM n WHERE level > 0 AND level = d UNION ALL SELECT DISTINCT peer, NULL FROM n WHERE level > total)
SELECT peer, t AS online_from, (SELECT min(n.t) FROM n WHERE n.peer = b.peer AND level = 0 AND (b.t IS NULL OR n.t > b.t)) AS online_to
FROM b"""


def _logins(name: str, phrase: str) -> str:
    found = f"regexp_extract(line, '(?s){phrase} for (.*) from ([^ \\t\\r]*)', "
    return (f"{name} AS (SELECT agent_id, observed_at AS t, {found}2) AS source, "
            f"regexp_replace({found}1), '^invalid user ', '') AS name FROM log_lines WHERE {found}2) <> '')")


SSH_SOURCES = f"""WITH {_logins('failed', 'Failed password')}, {_logins('login', 'Accepted (?:password|publickey)')},
f AS (SELECT source, count(*) AS failures, count(DISTINCT agent_id) AS agents, count(DISTINCT name) AS users,
  min(t) AS first_failure, max(t) AS last_failure FROM failed GROUP BY source)
SELECT *, (SELECT count(*) FROM login WHERE login.source = f.source AND t > first_failure) AS logins_after FROM f"""

SUSPICIOUS_LOGINS = f"""WITH {_logins('failed', 'Failed password')}, {_logins('login', 'Accepted password')},
ran AS (SELECT agent_id, observed_at AS t, trim(regexp_extract(line, '(?s)sudo:(.*?) : .*?COMMAND=', 1)) AS name,
  regexp_replace(regexp_extract(line, '(?s)sudo:.*? : .*?COMMAND=(.*)', 1), '\\r$', '') AS command
  FROM log_lines WHERE regexp_matches(line, '(?s)sudo:.*? : .*?COMMAND=')),
l AS (SELECT *, (SELECT count(*) FROM failed f WHERE f.agent_id = login.agent_id AND f.name = login.name
  AND f.t < login.t AND f.t >= login.t - INTERVAL 1 DAY) AS failures FROM login)
SELECT agent_id, name, source, t AS login_at, failures, coalesce((SELECT list_sort(list(DISTINCT command)) FROM ran
  WHERE ran.agent_id = l.agent_id AND ran.name = l.name AND ran.t > l.t AND ran.t <= l.t + INTERVAL 1 DAY), []) AS commands
FROM l WHERE failures > 0"""

_HITS = """hits AS (SELECT *, coalesce((SELECT list_sort(list(rule_name)) FROM rules
  WHERE list_bool_or(list_transform(needles, lambda n: contains(l.line, n)))), []) AS names FROM log_lines l)"""
_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

ADDRESSES = f"""WITH {_HITS}, a AS (
  SELECT agent_id, observed_at, names, unnest(list_distinct(list_filter(list_transform(regexp_extract_all(line, '[0-9.]+'),
    lambda x: trim(x, '.')), lambda x: regexp_full_match(x, '{_BYTE}[.]{_BYTE}[.]{_BYTE}[.]{_BYTE}')))) AS address FROM hits)
SELECT address, agent_id, count(*) AS line_count, sum(len(names))::BIGINT AS alert_count,
  list_sort(list_distinct(flatten(list(names)))) AS rules, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM a GROUP BY address, agent_id"""

EVIDENCE = f"""WITH {_HITS}
SELECT agent_id, source_file, byte_offset, observed_at, line, names AS rules FROM hits h WHERE EXISTS (
  SELECT 1 FROM hits z WHERE len(z.names) > 0 AND z.agent_id = h.agent_id
  AND z.observed_at BETWEEN h.observed_at - INTERVAL 5 MINUTE AND h.observed_at + INTERVAL 5 MINUTE)"""

PATTERNS = f"""WITH {_HITS}, p AS (SELECT *, array_to_string(list_transform(list_filter(
    string_split_regex(regexp_replace(line, '\\r$', ''), '[ \\t]+'), lambda w: w <> ''),
    lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '<*>' ELSE w END), ' ') AS pattern FROM hits)
SELECT pattern, count(*) AS line_count, count(DISTINCT agent_id) AS agents, min(observed_at) AS first_seen,
  max(observed_at) AS last_seen, count(*) FILTER (len(names) = 0) AS uncovered FROM p WHERE pattern <> '' GROUP BY pattern"""

SHARED_IDS = f"""WITH {DECODED}
SELECT agent_id, peer, count(*) AS alert_count, min(arrived_at) AS first_at, max(arrived_at) AS last_at FROM accepted
WHERE agent_id IN (SELECT agent_id FROM accepted GROUP BY agent_id HAVING count(DISTINCT peer) > 1) GROUP BY agent_id, peer"""

STORED_ALERTS = """SELECT ingest_time, ts, agent_id, rule_name, severity, source_file, original_log_line FROM alert_store"""
UNEXPIRED_ALERTS = f"{STORED_ALERTS} WHERE ingest_time >= (SELECT max(ingest_time) FROM alert_store) - INTERVAL 3 DAY"
