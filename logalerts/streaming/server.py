"""The server as a stream over landing folders.

``start_server`` runs two queries on the same landed lines: one processes
each micro-batch once (quarantine, forward, counter increments) from a
single persisted read; the other keeps the alert summary as checkpointed
state and replaces its snapshot every 10 seconds.  Counts are cumulative
since the stream first started and ignore event time, so late lines count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logalerts.operators import counters, summary, wire
from logalerts.plans.jobs import METRIC_DDL, QUARANTINE_DDL, SUMMARY_DDL, ServerOutputs
from logalerts.sources import landing, tables
from logalerts.sources.topic import publish_lines
from logalerts.streaming.common import batch_load_id, query_prefix, start

SUMMARY_TRIGGER = {"processingTime": "10 seconds"}
LINE_TRIGGER = {"processingTime": "1 second"}


def landed_lines(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded lines of a landing folder, as a stream."""
    return wire.decode_alerts(landing.read_landing(spark, landing_root, stream=True,
                                                   max_files_per_trigger=max_files_per_trigger))


def start_summary(decoded: DataFrame, snapshots_root: str, checkpoint: str,
                  trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Cumulative summary: state is one count per (agent, rule, severity)."""
    combos = summary.combination_counts(wire.valid_alerts(decoded))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        tables.replace_snapshot(summary.summary_from_counts(batch), snapshots_root, batch_load_id(batch_id))

    return start(combos.writeStream.outputMode("complete").foreachBatch(write_snapshot),
                 checkpoint, trigger, SUMMARY_TRIGGER, state_partitions, decoded.sparkSession)


def latest_summary(spark: SparkSession, snapshots_root: str) -> DataFrame:
    """The newest summary snapshot, in reporting order."""
    return summary.order_summary(tables.read_loads(spark, snapshots_root, SUMMARY_DDL))


def start_quarantine(decoded: DataFrame, quarantine_root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append_by_load(wire.quarantine(batch), quarantine_root, batch_load_id(batch_id, query_prefix(batch)))

    return start(decoded.writeStream.foreachBatch(write), checkpoint, trigger, LINE_TRIGGER)


def start_publish(decoded: DataFrame, target: str | None, checkpoint: str, trigger: dict | None = None,
                  fmt: str = "text", options: dict[str, str] | None = None) -> StreamingQuery | None:
    """Forward accepted lines verbatim; nothing runs while publishing is off."""
    if target is None:
        return None

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_lines(wire.valid_alerts(batch).select("value", "arrived_at"), target, fmt, options,
                      batch_id=batch_load_id(batch_id, query_prefix(batch)))

    return start(decoded.writeStream.foreachBatch(write), checkpoint, trigger, LINE_TRIGGER)


def start_alert_feed(decoded: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Agent, rule, severity and ts of each accepted line, to a Parquet file sink."""
    feed = wire.alert_feed(wire.valid_alerts(decoded))
    return start(feed.writeStream.format("parquet").option("path", path).outputMode("append"),
                 checkpoint, trigger, LINE_TRIGGER)


@dataclass
class ServerStreams:
    lines: StreamingQuery
    summary: StreamingQuery

    def stop(self) -> None:
        self.lines.stop()
        self.summary.stop()

    def drain(self) -> None:
        self.lines.processAllAvailable()
        self.summary.processAllAvailable()


def start_server(spark: SparkSession, landing_root: str, out: ServerOutputs, checkpoint_root: str,
                 trigger: dict | None = None, summary_trigger: dict | None = None,
                 on_error: str = "fail", state_partitions: int | None = None) -> ServerStreams:
    root = checkpoint_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        load = batch_load_id(batch_id, query_prefix(batch))
        verdict = wire.with_verdict(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables.append_by_load(wire.quarantine(verdict), out.quarantine, load)
            valid = verdict.where(F.col("valid")).select("value", "arrived_at")
            deliveries = publish_lines(valid, out.topic, out.topic_format, out.topic_options, on_error, load)
            increments = counters.ingest_counters(verdict)
            if out.topic is not None:
                increments = increments.unionByName(counters.publish_counters(deliveries))
            tables.append_by_load(increments, out.counters, load)
        finally:
            verdict.unpersist()

    landed = landed_lines(spark, landing_root)
    lines = start(landed.writeStream.foreachBatch(process), f"{root}/lines", trigger, LINE_TRIGGER)
    snapshots = start_summary(landed, out.summary, f"{root}/summary",
                              summary_trigger or trigger, state_partitions)
    return ServerStreams(lines, snapshots)


def server_counters(spark: SparkSession, out: ServerOutputs) -> DataFrame:
    """Current counters: the per-batch increments summed."""
    increments = tables.read_loads(spark, out.counters, METRIC_DDL)
    return increments.groupBy("metric").agg(F.sum("value").alias("value"))


def server_quarantine(spark: SparkSession, out: ServerOutputs) -> DataFrame:
    return tables.read_loads(spark, out.quarantine, QUARANTINE_DDL)
