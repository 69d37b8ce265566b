"""Alert lines on the wire: encoding, lenient decoding, validity and quarantine.

A line is *accepted* when its leniently decoded agent_id and rule are both
non-empty and its severity fits 32 bits.  Nothing is trimmed and nothing else
is checked: a garbage ts, an unknown rule or severity 0 is still accepted.
Rejected lines go to quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logalerts.functions.wire import decode_severity, decode_string_field, encode_alert
from logalerts.schemas import ALERT_FIELDS

DECODED_COLUMNS = ["peer", "arrived_at", "value", *ALERT_FIELDS]

MISSING_AGENT_ID = "missing_agent_id"
MISSING_RULE = "missing_rule"
SEVERITY_OVERFLOW = "severity_overflow"


def encode_alerts(alerts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each alert as its compact wire line in column ``value``."""
    value = encode_alert(*(F.col(c) for c in ALERT_FIELDS)).alias("value")
    return alerts.select(*(keep or []), value)


def non_empty(lines: DataFrame) -> DataFrame:
    """Drop lines whose value is the empty string; they are counted nowhere."""
    return lines.where(F.col("value") != "")


def decode_alerts(lines: DataFrame) -> DataFrame:
    """Add the six leniently decoded fields to every non-empty line.

    Each field is its own expression, so a query that needs only some of them
    pays only for those regular expressions.
    """
    value = F.col("value")
    fields = {k: decode_string_field(value, k) for k in ("agent_id", "ts", "rule")}
    fields["severity"] = decode_severity(value)
    fields.update({k: decode_string_field(value, k) for k in ("src", "line")})
    passthrough = [c for c in lines.columns if c not in fields]
    return non_empty(lines).select(*passthrough, *(fields[k].alias(k) for k in ALERT_FIELDS))


def is_accepted() -> Column:
    return (F.col("agent_id") != "") & (F.col("rule") != "") & F.col("severity").isNotNull()


def rejection_reason() -> Column:
    """First reason that applies; NULL for an accepted line."""
    return (F.when(F.col("agent_id") == "", F.lit(MISSING_AGENT_ID))
            .when(F.col("rule") == "", F.lit(MISSING_RULE))
            .when(F.col("severity").isNull(), F.lit(SEVERITY_OVERFLOW)))


def with_verdict(decoded: DataFrame) -> DataFrame:
    """Decoded lines with ``valid`` and ``reason`` (NULL when valid)."""
    return decoded.withColumn("valid", is_accepted()).withColumn("reason", rejection_reason())


def valid_alerts(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_accepted())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected lines: peer, arrived_at, value and the reason."""
    return (decoded.where(~is_accepted())
            .select("peer", "arrived_at", "value", rejection_reason().alias("reason")))


def alert_feed(valid: DataFrame) -> DataFrame:
    """Agent, rule, severity and the unparsed ts text of each accepted line."""
    return valid.select("agent_id", "rule", "severity", "ts")
