"""The six server counters as conditional counts over event tables.

All metrics always appear, zeros included.  Counters count events: repeated
rows count each time and nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logalerts.operators.wire import is_accepted


def _metric_rows(frame: DataFrame, metrics: list[tuple[str, Column]]) -> DataFrame:
    counts = frame.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in metrics])
    names = [name for name, _ in metrics]
    return counts.unpivot([], names, "metric", "value")


def ingest_counters(decoded: DataFrame) -> DataFrame:
    """alerts_received_total (accepted lines) and alerts_malformed_total (the rest)."""
    return _metric_rows(decoded, [("alerts_received_total", is_accepted()),
                                  ("alerts_malformed_total", ~is_accepted())])


def publish_counters(deliveries: DataFrame) -> DataFrame:
    """alerts_published_total (ok TRUE) and alerts_publish_failed_total (ok FALSE).

    Rows with ok NULL - publishing switched off - move neither counter.
    """
    ok = F.col("ok")
    return _metric_rows(deliveries, [("alerts_published_total", ok.eqNullSafe(True)),
                                     ("alerts_publish_failed_total", ok.eqNullSafe(False))])


def connection_counters(connection_events: DataFrame) -> DataFrame:
    """connections_total and disconnections_total; other kinds count nowhere."""
    kind = F.col("kind")
    return _metric_rows(connection_events, [("connections_total", kind == "connect"),
                                            ("disconnections_total", kind == "disconnect")])


def counter_events(decoded: DataFrame | None = None, deliveries: DataFrame | None = None,
                   connection_events: DataFrame | None = None) -> DataFrame:
    """Every counter increment as (metric, arrived_at): one row per counted event."""
    parts = []
    if decoded is not None:
        parts.append(decoded.select(
            F.when(is_accepted(), "alerts_received_total").otherwise("alerts_malformed_total").alias("metric"),
            "arrived_at"))
    if deliveries is not None:
        parts.append(deliveries.where(F.col("ok").isNotNull()).select(
            F.when(F.col("ok"), "alerts_published_total").otherwise("alerts_publish_failed_total").alias("metric"),
            "arrived_at"))
    if connection_events is not None:
        parts.append(connection_events.where(F.col("kind").isin("connect", "disconnect")).select(
            F.when(F.col("kind") == "connect", "connections_total").otherwise("disconnections_total").alias("metric"),
            "arrived_at"))
    if not parts:
        raise ValueError("counter_events needs at least one event table")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
