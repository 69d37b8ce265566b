"""The pipeline's batch jobs: agent, server, loader, end-to-end and metrics.

Each job reads its inputs, does its work on Spark and writes its outputs to
folders it is given; each returns the job's main result read back.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logalerts.operators import counters, detect, series, summary, topic, wire
from logalerts.schemas import ALERT_TABLE_COLUMNS, BUILTIN_RULES
from logalerts.session import drop_staged, ensure_utc, stage_table
from logalerts.sources import archive, landing, tables
from logalerts.sources.topic import publish_lines, read_topic

QUARANTINE_DDL = "peer string, arrived_at timestamp, value string, reason string"
TOPIC_QUARANTINE_DDL = "partition int, offset bigint, value string, reason string"
OFFSETS_DDL = "partition int, first_offset bigint, last_offset bigint, loaded bigint, quarantined bigint"
# Tables beside the alert table in a store that topics are loaded into.
QUARANTINE, OFFSETS = "topic_quarantine", "offsets"
SUMMARY_DDL = "dimension string, label string, alert_count bigint"
METRIC_DDL = "metric string, value bigint"
INVALID_JSON = "invalid_json"


def materialize(frame: DataFrame, name: str = "stage") -> DataFrame:
    """Write once on shared storage so several outputs share one computation."""
    return stage_table(frame, name)


# ---- agent --------------------------------------------------------------------------

def agent_detect(log_lines: DataFrame, rules=BUILTIN_RULES) -> DataFrame:
    """(peer, value): each alert's wire line under its agent's folder name."""
    alerts = detect.detect_alerts(log_lines, rules)
    return wire.encode_alerts(alerts, keep=[F.col("agent_id").alias("peer")])


def agent_detect_batch(spark: SparkSession, archive_root: str, outbox_root: str) -> DataFrame:
    """Read archived logs, detect with the built-in rules, write NDJSON per agent folder.

    Returns the (peer, value) lines of this run, those of a log line in order of the rules.
    """
    ensure_utc(spark)
    out = materialize(agent_detect(archive.read_log_archive(spark, archive_root)), "agent-alerts")
    landing.write_landing(out, outbox_root, stamped=False)
    return out


# ---- server -------------------------------------------------------------------------

@dataclass(frozen=True)
class ServerOutputs:
    quarantine: str
    summary: str
    counters: str
    topic: str | None
    topic_format: str = "text"
    topic_options: dict[str, str] | None = None


def server_outputs(root: str, publish: bool = True) -> ServerOutputs:
    """All outputs in folders under ``root``; to publish to Kafka, replace the topic, its format and options."""
    root = root.rstrip("/")
    return ServerOutputs(f"{root}/quarantine", f"{root}/summary", f"{root}/counters",
                         f"{root}/topic" if publish else None)


def server_ingest(lines: DataFrame, out: ServerOutputs, load_id: str,
                  on_error: str = "fail") -> DataFrame:
    """Decode, validate, quarantine, forward, summarise and count one set of lines.

    The decoded lines are materialised once, and valid and quarantined rows,
    the summary and the counters are all derived from that single read.
    """
    verdict = materialize(wire.with_verdict(wire.decode_alerts(lines)), "decoded-lines")
    tables.append_by_load(wire.quarantine(verdict), out.quarantine, load_id)
    valid = verdict.where(F.col("valid"))
    deliveries = publish_lines(valid.select("value", "arrived_at"), out.topic, out.topic_format, out.topic_options,
                               on_error, load_id)
    tables.append_by_load(summary.alert_summary(valid), out.summary, load_id)
    metric_rows = counters.ingest_counters(verdict)
    if out.topic is not None:
        metric_rows = metric_rows.unionByName(counters.publish_counters(deliveries))
    tables.append_by_load(metric_rows, out.counters, load_id)
    return verdict


def server_ingest_batch(spark: SparkSession, landing_root: str, out_root: str,
                        load_id: str | None = None, publish: bool = True) -> DataFrame:
    """Server job over landed lines; returns every decoded line with its verdict."""
    ensure_utc(spark)
    lines = landing.read_landing(spark, landing_root)
    return server_ingest(lines, server_outputs(out_root, publish), load_id or tables.new_load_id())


# ---- loader -------------------------------------------------------------------------

def _load_time(given) -> Column:
    return F.lit(given).cast("timestamp") if given is not None else F.current_timestamp()


def consume_topic(records: DataFrame, store: str, load_id: str) -> DataFrame:
    """Strictly decoded topic records; unreadable ones are quarantined and the consumed offsets recorded."""
    consumed = stage_table(consume_records(records), "consumed-records")
    tables.save(store, load_id, _consumption(consumed))
    return consumed.select("partition", "offset", *topic.CONSUMED_COLUMNS)


def _consumption(consumed: DataFrame) -> dict[str, DataFrame]:
    """Per partition, the offsets consumed and what became of the records; and the unreadable records."""
    return {
        QUARANTINE: consumed.where(F.col("corrupt")).select(
            "partition", "offset", F.col("raw_value").alias("value"), F.lit(INVALID_JSON).alias("reason")),
        OFFSETS: consumed.groupBy("partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count_if(~F.col("corrupt")).alias("loaded"), F.count_if("corrupt").alias("quarantined")),
    }


def load_topic(records: DataFrame, store: str, load_id: str, ingest_time=None) -> DataFrame:
    """Strictly decode topic records; append good ones to the store's alert table, quarantine unreadable ones.

    Also records, per partition, the offsets consumed and what became of the
    records.  All three tables change in one step.  Returns the appended rows.
    """
    consumed = stage_table(consume_records(records), "consumed-records")
    tables.save(store, load_id, {
        tables.ALERTS: tables.sorted_alerts(topic.normalize_alerts(consumed.where(~F.col("corrupt")), _load_time(ingest_time))),
        **_consumption(consumed)})
    drop_staged(consumed)
    return tables.read_alerts(records.sparkSession, store, load_id)


def loaded_offsets(spark: SparkSession, store: str) -> DataFrame:
    """Per topic partition: the offset to go on from, and the records loaded and quarantined so far."""
    return tables.read_table(spark, store, OFFSETS, OFFSETS_DDL).groupBy("partition").agg(
        (F.max("last_offset") + 1).alias("next_offset"), F.sum("loaded").alias("loaded"),
        F.sum("quarantined").alias("quarantined"))


def topic_load_incremental(spark: SparkSession, topic_source: str, store: str, fmt: str = "parquet",
                           options: dict[str, str] | None = None, ingest_time=None) -> DataFrame:
    """Load the topic records that no earlier run has loaded; returns ``loaded_offsets``.

    The load's id follows from the offsets that it starts at.  So of two runs
    that start at the same ones, also at the same time, only one counts.
    """
    ensure_utc(spark)
    done = loaded_offsets(spark, store).select(F.col("partition").alias("_partition"), "next_offset").collect()  # one row per partition
    records = read_topic(spark, topic_source, fmt, options)
    if done:
        known = F.create_map(*(F.lit(x) for row in done for x in row))
        records = records.where(F.col("offset") >= F.coalesce(known[F.col("partition")], F.lit(0)))
    if not records.isEmpty():
        load_topic(records, store, f"topic-from-{sum(row.next_offset for row in done):020d}", ingest_time)
    return loaded_offsets(spark, store)


def consume_records(records: DataFrame) -> DataFrame:
    """Topic records strictly decoded, keeping the raw value for quarantine."""
    decoded = topic.with_strict_fields(records.select("partition", "offset", "value"))
    return decoded.select("partition", "offset", F.col("value").alias("raw_value"), *topic.CONSUMED_COLUMNS)


def topic_load_batch(spark: SparkSession, topic_source: str, store: str, fmt: str = "parquet",
                     load_id: str | None = None, ingest_time=None, options: dict[str, str] | None = None) -> DataFrame:
    ensure_utc(spark)
    return load_topic(read_topic(spark, topic_source, fmt, options), store, load_id or tables.new_load_id(), ingest_time)


def recover_quarantined(spark: SparkSession, store: str, ingest_time=None) -> DataFrame:
    """Read quarantined topic records the lenient way; append those that are alerts after all.

    They leave the quarantine in the same step, so a second run finds nothing.
    Recovered alerts keep the id of the load that could not read them: writing
    that load again replaces them too.  Returns the appended rows.
    """
    ensure_utc(spark)
    writes = [w for w in tables.live_writes(spark, store)[1] if w.table == QUARANTINE]
    schema = T.StructType.fromDDL(TOPIC_QUARANTINE_DDL)
    held = tables.read_writes(spark, store, QUARANTINE, writes, schema)
    kept = [*schema.names, "load_id"]
    decoded = stage_table(wire.decode_alerts(held).withColumn("valid", wire.is_accepted()), "quarantined-records")
    recovered = stage_table(decoded.where("valid").select(*topic.alert_row(_load_time(ingest_time)), "load_id"), "recovered-alerts")
    if not recovered.isEmpty():
        rest = decoded.where("NOT valid").select(*kept).unionByName(held.where("value = ''").select(*kept))
        tables.rewrite(spark, store, writes, {tables.ALERTS: tables.sorted_alerts(recovered), QUARANTINE: rest})
    drop_staged(decoded)
    return recovered.drop("load_id")


def backfill_alerts(log_lines: DataFrame, rules: DataFrame, store: str, ingest_time=None) -> DataFrame:
    """Detect again over archived logs and append the alerts that the alert table lacks.

    Alerts are told apart by agent, time, rule, file and line; of those that are
    equal, as many are appended as there are more expected than stored.  Returns the appended rows.
    """
    spark = log_lines.sparkSession
    ensure_utc(spark)
    key = ["agent_id", "ts", "rule_name", "source_file", "original_log_line"]
    alerts = detect.detect_with_rule_table(log_lines, rules).where("agent_id <> '' AND rule <> ''")
    expected = topic.normalize_alerts(alerts).select(*key, "severity", F.lit(1).alias("n"))
    stored = tables.read_alerts(spark, store).select(*key, F.lit(None).cast("int").alias("severity"), F.lit(-1).alias("n"))
    lacking = expected.unionByName(stored).groupBy(*key).agg(F.max("severity").alias("severity"), F.sum("n").alias("n")).where("n > 0")
    missing = stage_table(lacking.withColumns({
        "ingest_time": F.date_trunc("second", _load_time(ingest_time)), "copy": F.explode(F.sequence(F.lit(1).cast("long"), "n"))})
        .select(*ALERT_TABLE_COLUMNS), "missing-alerts")
    if not missing.isEmpty():
        tables.append_alerts(missing, store, tables.new_load_id())
    return missing


# ---- end to end ---------------------------------------------------------------------

def logs_to_table(spark: SparkSession, log_lines: DataFrame, out_root: str,
                  load_id: str | None = None, ingest_time=None) -> DataFrame:
    """Raw logs -> detection -> wire lines -> server validation -> topic -> alert table.

    Each run has an outbox and a topic folder of its own, so it loads its own alerts only.
    """
    ensure_utc(spark)
    root, load_id = out_root.rstrip("/"), load_id or tables.new_load_id()
    outbox = f"{root}/outbox/{uuid.uuid4().hex}"
    landing.write_landing(agent_detect(log_lines), outbox, stamped=False)
    received = landing.read_landing(spark, outbox, stamped=False)
    outputs = replace(server_outputs(f"{root}/server"), topic=f"{root}/server/topic/{uuid.uuid4().hex}")
    server_ingest(received, outputs, load_id)
    records = read_topic(spark, outputs.topic, fmt="text")
    return load_topic(records, f"{root}/loaded", load_id, ingest_time)


# ---- metrics ------------------------------------------------------------------------

def server_metrics(wire_lines: DataFrame, deliveries: DataFrame, connection_events: DataFrame,
                   out_root: str, job: str = "server", instance: str = "local",
                   step: int = 5) -> DataFrame:
    """Event tables -> 5 s counter samples (written) -> rates and latest values (written)."""
    spark = wire_lines.sparkSession
    root = out_root.rstrip("/")
    events = counters.counter_events(wire.decode_alerts(wire_lines), deliveries, connection_events)
    samples = series.counter_samples(events, job, instance, step)
    samples.write.parquet(f"{root}/counter_samples")
    stored = spark.read.parquet(f"{root}/counter_samples")
    rates = series.counter_rate(stored.where(F.col("metric").isin(*series.RATE_METRICS)))
    rates.write.parquet(f"{root}/counter_rates")
    series.counter_latest(stored).write.parquet(f"{root}/counter_latest")
    return spark.read.parquet(f"{root}/counter_rates")
