"""Keep loading new topic records into the alert table.

Each micro-batch is decoded strictly, normalised with the batch's load time
and appended under load id ``<query>-<batch>``; unreadable records go to
quarantine.  Offsets (Kafka) or seen files (folders) live in the checkpoint,
so a restart resumes after the last committed batch and a replayed batch
overwrites its own load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logalerts.plans.jobs import load_topic
from logalerts.plans.maintenance import merge_table
from logalerts.sources.topic import read_topic
from logalerts.streaming.common import batch_load_id, query_prefix, start

LOAD_TRIGGER = {"processingTime": "5 seconds"}


def start_materialize(spark: SparkSession, topic_source: str, store: str, checkpoint: str,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      trigger: dict | None = None, merge_every: int = 500) -> StreamingQuery:
    """Load new records as they come; every so many batches, the small files they left are merged."""
    records = read_topic(spark, topic_source, fmt, options, stream=True)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_topic(batch, store, batch_load_id(batch_id, query_prefix(batch)))
        if (batch_id + 1) % merge_every == 0:
            merge_table(spark, store)

    return start(records.writeStream.foreachBatch(load), checkpoint, trigger, LOAD_TRIGGER)
