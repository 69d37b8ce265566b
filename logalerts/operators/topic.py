"""Strict reading of topic records and their normalisation into alert-table rows.

Unlike the server's lenient text search, records on the topic are parsed as
JSON.  Each value is read into a struct of VARIANT fields, which keeps every
field's JSON type, so type mismatches can be told apart from missing keys:

* missing keys and JSON null give '' (strings) or 0 (severity);
* a value that is not a single JSON object, a string key holding another JSON
  type, or a severity that is not an integer within 32 bits marks the record
  corrupt, with empty fields;
* raw control characters inside strings are accepted, escapes are undone,
  extra keys and nesting are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logalerts.functions.timeparse import parse_event_time
from logalerts.schemas import ALERT_STRING_FIELDS

_FIELDS = ", ".join(f"{name}: variant" for name in ("agent_id", "ts", "rule", "severity", "src", "line"))
# A record is parsed as the first item of an array, and an object with the record's
# hash as the second.  There are two items, the second with the right hash, only when
# the record is exactly one JSON value.
_VARIANT_SCHEMA = f"array<struct<{_FIELDS}>>"
_JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# JSON white space that may surround the object.
_WS = " \t\r\n"

CONSUMED_COLUMNS = ["agent_id", "ts", "rule", "severity", "src", "line", "corrupt"]


def _type_of(field: Column) -> Column:
    return F.schema_of_variant(field)


def _parse(value: Column) -> Column:
    both = F.concat(F.lit("["), value, F.lit(',{"agent_id":'), F.xxhash64(value).cast("string"), F.lit("}]"))
    return F.from_json(both, _VARIANT_SCHEMA, _JSON_OPTIONS)


def _corrupt(value: Column, items: Column) -> Column:
    """Not one JSON object, a string key of another JSON type, or a severity
    that is not an integer within 32 bits."""
    trimmed = F.trim(value, F.lit(_WS))
    whole_object = trimmed.startswith("{") & trimmed.endswith("}")
    parsed = F.get(items, F.lit(0))
    end = F.try_variant_get(F.get(items, F.lit(1)).getField("agent_id"), "$", "bigint")
    bad = parsed.isNull() | ~whole_object | (F.size(items) != 2) | ~end.eqNullSafe(F.xxhash64(value))
    for name in ALERT_STRING_FIELDS:
        t = _type_of(parsed.getField(name))
        bad = bad | (t.isNotNull() & ~t.isin("STRING", "VOID"))
    sev = parsed.getField("severity")
    sev_type = _type_of(sev)
    bad = bad | (sev_type.isNotNull() & (sev_type != "VOID") & (
        (sev_type != "BIGINT") | ~F.try_variant_get(sev, "$", "bigint").between(INT_MIN, INT_MAX)))
    return F.coalesce(bad, F.lit(True))


def _field_columns(parsed: Column, corrupt: Column, prefix: str) -> list[Column]:
    def text(name: str) -> Column:
        return F.when(corrupt, F.lit("")).otherwise(
            F.coalesce(F.try_variant_get(parsed.getField(name), "$", "string"), F.lit("")))

    severity = F.when(corrupt, F.lit(0)).otherwise(
        F.coalesce(F.try_variant_get(parsed.getField("severity"), "$", "int"), F.lit(0)))
    fields = [text("agent_id"), text("ts"), text("rule"), severity, text("src"), text("line"), corrupt]
    return [c.alias(prefix + n) for c, n in zip(fields, CONSUMED_COLUMNS)]


def with_strict_fields(frame: DataFrame, value: str = "value", prefix: str = "") -> DataFrame:
    """Add the strictly decoded fields (``<prefix>agent_id`` .. ``<prefix>corrupt``).

    Parsing, the corruption check and the field reads are separate
    projections: the JSON parser runs once per record and the check once,
    however many expressions read their results.
    """
    parsed_name, corrupt_name = f"_{prefix}parsed", f"{prefix}corrupt"
    parsed = frame.withColumn(parsed_name, _parse(F.col(value)))
    checked = parsed.withColumn(corrupt_name, _corrupt(F.col(value), F.col(parsed_name)))
    return checked.select(*frame.columns,
                          *_field_columns(F.get(F.col(parsed_name), F.lit(0)), F.col(corrupt_name), prefix))


def topic_consume(records: DataFrame) -> DataFrame:
    """partition, offset, the six typed fields and ``corrupt`` for each record."""
    return with_strict_fields(records.select("partition", "offset", "value")).select(
        "partition", "offset", *CONSUMED_COLUMNS)


def alert_row(load_time: Column) -> list[Column]:
    """The alert table's columns from a decoded alert: load time in whole seconds, parsed event time."""
    return [
        F.date_trunc("second", load_time).alias("ingest_time"),
        parse_event_time(F.col("ts")).alias("ts"),
        F.col("agent_id"),
        F.col("rule").alias("rule_name"),
        F.col("severity").cast("int").alias("severity"),
        F.col("src").alias("source_file"),
        F.col("line").alias("original_log_line"),
    ]


def normalize_alerts(consumed: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Alert-table rows from consumed alerts: table names, load time, parsed event time.

    ``ingest_time`` defaults to the query's current time truncated to the
    second.  No validity check is repeated: an empty agent_id is stored.
    """
    return consumed.select(*alert_row(ingest_time if ingest_time is not None else F.current_timestamp()))
