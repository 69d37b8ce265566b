"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_load_id(batch_id: int, prefix: str = "") -> str:
    """Zero-padded, so load ids sort in batch order."""
    return f"{prefix}{batch_id:012d}"


def query_prefix(batch: DataFrame) -> str:
    """The id of the streaming query that a micro-batch belongs to, kept over restarts from its checkpoint."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("not called for a micro-batch of a streaming query")
    return f"{query}-"


def start(frame_writer, checkpoint: str, trigger: dict | None, default: dict,
          state_partitions: int | None = None, spark: SparkSession | None = None):
    """Start a query; ``state_partitions`` sets how many partitions its state has.

    A stateful query keeps the shuffle partition count it first started with
    for its whole life, so the count is applied only while the query starts
    and the session's setting is restored afterwards.
    """
    writer = frame_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or default))
    if state_partitions is None or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
