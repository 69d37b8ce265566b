"""Pipeline jobs run over the tables of a data folder, each a function of (spark, data_dir).

Jobs that write (samples, the alert table, quarantine, the topic) write
under a fresh folder on the session's shared storage and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.operators import counters, series, store, topic, wire
from logalerts.plans import jobs, maintenance
from logalerts.plans.tables import read_table
from logalerts.session import new_run_dir
from logalerts.sources import tables
from logalerts.sources.topic import publish_lines


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples")


def build_counter_samples(spark: SparkSession, data_dir: str, job: str = "server",
                          instance: str = "local", step: int = 5) -> DataFrame:
    """Six counters every ``step`` seconds from the event tables, written and read back."""
    events = counters.counter_events(
        wire.decode_alerts(read_table(spark, data_dir, "wire_lines")),
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "connection_events"))
    out = new_run_dir(spark, "counter-samples")
    series.counter_samples(events, job, instance, step).write.parquet(out)
    return spark.read.parquet(out)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rate over the trailing minute of every counter series, allowing for restarts."""
    return series.counter_rate(_samples(spark, data_dir))


def counter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-NULL value and its time for each counter series."""
    return series.counter_latest(_samples(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples where a counter series fell below its previous value (a restart)."""
    return series.counter_resets(_samples(spark, data_dir))


def recent_range(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15) -> DataFrame:
    """Counter samples of the trailing 15 minutes (both ends included)."""
    return series.recent_range(_samples(spark, data_dir), as_of, minutes)


def dashboard_rates(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15) -> DataFrame:
    """Received, published and malformed alerts per second over the last 15 minutes."""
    return series.dashboard_rates(_samples(spark, data_dir), as_of, minutes)


def dashboard_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received-alerts and publish-failure totals per series (the stat panels)."""
    return series.dashboard_latest(_samples(spark, data_dir))


def server_metrics_batch(spark: SparkSession, data_dir: str, job: str = "server",
                         instance: str = "local", step: int = 5) -> DataFrame:
    """Event tables to 5-second counter samples, rates and latest values; returns the rates."""
    return jobs.server_metrics(read_table(spark, data_dir, "wire_lines"),
                               read_table(spark, data_dir, "deliveries"),
                               read_table(spark, data_dir, "connection_events"),
                               new_run_dir(spark, "server-metrics"), job, instance, step)


def topic_load_batch(spark: SparkSession, data_dir: str, ingest_time=None) -> DataFrame:
    """Load the alert topic dump into a fresh alert table; returns the appended rows."""
    return jobs.topic_load_batch(spark, f"{data_dir.rstrip('/')}/alert_topic.parquet",
                                 new_run_dir(spark, "topic-load"), ingest_time=ingest_time)


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records strictly decoded, with a corrupt flag; corrupt ones and the offsets go to tables of their own."""
    return jobs.consume_topic(read_table(spark, data_dir, "alert_topic"), new_run_dir(spark, "topic-consume"), tables.new_load_id())


def load_and_rank_rules(spark: SparkSession, data_dir: str, t_from=None, t_to=None) -> DataFrame:
    """Load the alert topic into a new alert table and ask that table which rules fire most.

    ``t_from`` and ``t_to``, UTC times, limit the alerts to t_from <= ts < t_to;
    only the days in between are read.
    """
    root = new_run_dir(spark, "load-and-rank")
    jobs.topic_load_batch(spark, f"{data_dir.rstrip('/')}/alert_topic.parquet", root)
    confirm_load(spark, root)
    return store.rules_by_frequency(tables.read_alerts(spark, root, t_from=t_from, t_to=t_to))


def confirm_load(spark: SparkSession, root: str) -> None:
    """Raise an error unless the table holds as many rows of all loads as these recorded."""
    recorded = jobs.loaded_offsets(spark, root).agg(F.coalesce(F.sum("loaded"), F.lit(0))).first()[0]
    stored = store.stored_alert_count(tables.read_alerts(spark, root)).first()[0]
    if stored != recorded:
        raise RuntimeError(f"{recorded} alerts were loaded into {root}, which holds {stored}")


def quarantine_recovery(spark: SparkSession, data_dir: str, ingest_time=None) -> DataFrame:
    """Load the alert topic, then recover the alerts among the records that could not be read."""
    root = new_run_dir(spark, "quarantine-recovery")
    jobs.topic_load_batch(spark, f"{data_dir.rstrip('/')}/alert_topic.parquet", root)
    return jobs.recover_quarantined(spark, root, ingest_time)


def alert_table_expire(spark: SparkSession, data_dir: str, keep_days: float = 3, as_of=None) -> DataFrame:
    """Write the stored alerts to an alert table and remove those loaded more than ``keep_days`` before ``as_of``."""
    root = new_run_dir(spark, "alert-expire")
    tables.append_alerts(read_table(spark, data_dir, "alert_store"), root, "stored")
    maintenance.expire_alerts(spark, root, keep_days, as_of)
    return tables.read_alerts(spark, root)


def alert_table_append(spark: SparkSession, data_dir: str, ingest_time=None) -> DataFrame:
    """Normalize the topic's records and append them to a sorted alert table.

    The same load is appended twice under one load id to show that a replay
    leaves one copy; the table is read back.
    """
    root = new_run_dir(spark, "alert-table")
    consumed = jobs.consume_records(read_table(spark, data_dir, "alert_topic"))
    stamp = F.lit(ingest_time).cast("timestamp") if ingest_time is not None else F.current_timestamp()
    rows = jobs.materialize(topic.normalize_alerts(consumed.where(~F.col("corrupt")), stamp))
    tables.append_alerts(rows, root, "load-1")
    tables.append_alerts(rows, root, "load-1")
    return tables.read_alerts(spark, root)


def malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected incoming lines with a reason, read back from a quarantine table; accepted ones go to a table beside it."""
    root = new_run_dir(spark, "quarantine")
    verdict = jobs.materialize(wire.with_verdict(wire.decode_alerts(read_table(spark, data_dir, "wire_lines"))), "decoded-lines")
    tables.save(root, "batch", {"rejected": wire.quarantine(verdict), "accepted": verdict.where(F.col("valid"))})
    return tables.read_table(spark, root, "rejected", jobs.QUARANTINE_DDL)


def topic_publish(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Forward accepted lines verbatim to a topic folder; one delivery row per line."""
    target = new_run_dir(spark, "topic") if publish else None
    valid = wire.valid_alerts(wire.decode_alerts(read_table(spark, data_dir, "wire_lines")))
    return publish_lines(valid.select("value", "arrived_at"), target, batch_id="batch")


def logs_to_table(spark: SparkSession, data_dir: str, ingest_time=None) -> DataFrame:
    """End to end: raw logs to detection, wire lines, validation, topic and the alert table."""
    return jobs.logs_to_table(spark, read_table(spark, data_dir, "log_lines").drop("byte_offset"),
                              new_run_dir(spark, "logs-to-table"), ingest_time=ingest_time)
