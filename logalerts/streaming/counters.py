"""The six server counters kept current from event streams.

Increments from the incoming lines, the delivery log and the connection log
are counted per metric as checkpointed state; every trigger appends a
snapshot of all six metrics (zeros included) to a counter-samples table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logalerts.operators import counters
from logalerts.schemas import COUNTER_METRICS
from logalerts.sources import tables
from logalerts.streaming.common import batch_load_id, query_prefix, start

SAMPLE_TRIGGER = {"processingTime": "5 seconds"}
SAMPLE_DDL = "job string, instance string, metric string, sample_ts timestamp, value bigint"


def start_counters(decoded: DataFrame | None, deliveries: DataFrame | None,
                   connection_events: DataFrame | None, samples_root: str, checkpoint: str,
                   job: str = "server", instance: str = "local",
                   trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    events = counters.counter_events(decoded, deliveries, connection_events)
    totals = events.groupBy("metric").agg(F.count(F.lit(1)).alias("n"))
    spark = events.sparkSession

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        every = spark.createDataFrame([(m,) for m in COUNTER_METRICS], "metric string")
        # The totals hold one row per counter metric, so the broadcast side is bounded.
        snapshot = (every.join(F.broadcast(batch), "metric", "left")
                    .select(F.lit(job).alias("job"), F.lit(instance).alias("instance"), "metric",
                            F.date_trunc("second", F.current_timestamp()).alias("sample_ts"),
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value")))
        tables.append_by_load(snapshot, samples_root, batch_load_id(batch_id, query_prefix(batch)))

    return start(totals.writeStream.outputMode("complete").foreachBatch(write_snapshot),
                 checkpoint, trigger, SAMPLE_TRIGGER, state_partitions, spark)


def latest_counters(spark: SparkSession, samples_root: str) -> DataFrame:
    """The last sample of every series; several instances may write to one table."""
    samples = tables.read_loads(spark, samples_root, f"{SAMPLE_DDL}, load_id string")
    return samples.groupBy("job", "instance", "metric").agg(
        F.max_by("value", F.struct("sample_ts", "load_id")).alias("value"))
