"""Data-quality views of the incoming alert lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logalerts.functions.timeparse import parse_event_time
from logalerts.functions.wire import decode_severity, decode_string_field
from logalerts.operators.topic import with_strict_fields
from logalerts.operators.wire import is_accepted, quarantine, valid_alerts

# Relative standard deviation of the distinct-agent sketch; about 2% keeps
# estimates well inside a 10% error bound.
AGENT_SKETCH_RSD = 0.02


def quarantine_by_reason(decoded: DataFrame) -> DataFrame:
    return quarantine(decoded).groupBy("reason").agg(F.count(F.lit(1)).alias("line_count"))


def malformed_by_peer(decoded: DataFrame) -> DataFrame:
    """Per sending peer: accepted and other non-empty lines."""
    return decoded.groupBy("peer").agg(
        F.count_if(is_accepted()).cast("long").alias("received"),
        F.count_if(~is_accepted()).cast("long").alias("malformed"))


def approx_agent_count(valid: DataFrame) -> DataFrame:
    """Estimated distinct agents per rule, plus the all-rules row with rule NULL.

    HyperLogLog++ sketches merge map-side, so a hot agent or rule never
    concentrates rows in one task.
    """
    counted = (valid.rollup("rule")
               .agg(F.approx_count_distinct("agent_id", AGENT_SKETCH_RSD).cast("long").alias("agents")))
    # Without accepted lines the rollup has no rows; the all-rules row is then 0.
    nothing = valid.sparkSession.range(1).select(F.lit(None).cast("string").alias("rule"), F.lit(0).cast("long").alias("agents"))
    return counted.unionByName(nothing).groupBy("rule").agg(F.max("agents").alias("agents"))


def unparsed_time_by_agent(valid: DataFrame) -> DataFrame:
    """Per agent with at least one unparseable ts: unparsed and all accepted lines."""
    unparsed = parse_event_time(F.col("ts")).isNull()
    return (valid.groupBy("agent_id")
            .agg(F.count_if(unparsed).cast("long").alias("unparsed"),
                 F.count(F.lit(1)).alias("accepted"))
            .where(F.col("unparsed") > 0))


def event_time_texts(decoded: DataFrame) -> DataFrame:
    """Each distinct decoded ts text with the timestamp it parses to."""
    texts = decoded.select(F.col("ts").alias("ts_text")).distinct()
    return texts.select("ts_text", parse_event_time(F.col("ts_text")).alias("event_time"))


_FIELDS = ("agent_id", "ts", "rule", "severity", "src", "line")


def _compare(frame: DataFrame, source: str) -> DataFrame:
    value = F.col("value")
    # Parse first: the JSON-to-VARIANT projection runs outside generated code,
    # so the regex-heavy lenient reading is added after it, where it is generated.
    strict = with_strict_fields(frame.select(F.lit(source).alias("source"), "value"), "value", "s_")
    both = strict.select(
        "*", *[(decode_severity(value) if k == "severity" else decode_string_field(value, k)).alias("l_" + k)
               for k in _FIELDS])

    def differing(k: str) -> Column:
        return F.when(~F.col("l_" + k).eqNullSafe(F.col("s_" + k)), F.struct(
            F.lit(k).alias("field"), F.col("l_" + k).cast("string").alias("lenient"),
            F.col("s_" + k).cast("string").alias("strict")))

    corrupt = F.when(F.col("s_corrupt"), F.struct(
        F.lit("corrupt").alias("field"), F.lit(None).cast("string").alias("lenient"),
        F.lit("true").alias("strict")))
    # One row per differing field; explode emits nothing for lines read alike,
    # so no filter has to be pushed back through the decoding.
    diffs = F.explode(F.array_compact(F.array(corrupt, *[differing(k) for k in _FIELDS])))
    return (both.select("source", "value", diffs.alias("d"))
            .select("source", "value", "d.field", "d.lenient", "d.strict"))


def decoder_disagreement(valid: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Accepted lines that the lenient server decoder and the strict topic decoder
    read differently, one row per differing field.

    Two sources are compared: accepted incoming lines (``source`` 'wire') and
    the records on the alert topic (``source`` 'topic', the lines the server
    forwarded).  Each row names the ``field`` and both readings as text;
    ``field`` 'corrupt' marks a line the strict reading rejects outright.
    """
    topic_lines = topic_records.where(F.col("value") != "").select(
        "value", decode_string_field(F.col("value"), "agent_id").alias("agent_id"),
        decode_string_field(F.col("value"), "rule").alias("rule"),
        decode_severity(F.col("value")).alias("severity"))
    return _compare(valid.select("value"), "wire").unionByName(
        _compare(valid_alerts(topic_lines).select("value"), "topic"))
