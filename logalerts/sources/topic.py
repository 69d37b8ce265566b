"""The alert topic: forwarding accepted lines and reading records back.

A target is either a Kafka topic (``fmt="kafka"``, options passed to the connector)
or a folder of text files, one line per record.  Lines are forwarded byte for
byte, without a key and without re-encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.schemas import TOPIC_RECORDS


class PublishError(RuntimeError):
    """Raised when a forward fails and failures are not being recorded."""


def publish_lines(lines: DataFrame, target: str | None, fmt: str = "text",
                  options: dict[str, str] | None = None, on_error: str = "fail",
                  batch_id: str | None = None) -> DataFrame:
    """Forward ``value`` of every row and return one delivery row per line.

    Deliveries are (value, arrived_at, ok): TRUE once the write committed;
    FALSE when it failed and ``on_error="record"``; NULL when publishing is
    switched off (``target`` is None), in which case nothing is written.  By
    default a failed write raises, so a stream stops and replays the batch.
    Folder targets write one ``batch=<id>`` partition per ``batch_id`` and
    replace only that partition, so a replayed batch leaves one copy.
    """
    cols = [c for c in ("value", "arrived_at") if c in lines.columns]
    if target is None:
        return lines.select(*cols, F.lit(None).cast("boolean").alias("ok"))
    ok = True
    try:
        payload = lines.select("value")
        if fmt == "kafka":
            writer = payload.write.format("kafka").option("topic", target)
            for key, val in (options or {}).items():
                writer = writer.option(key, val)
            writer.save()
        elif batch_id is None:
            payload.write.mode("append").option("lineSep", "\n").text(target)
        else:
            # Only this batch's partition is replaced, so a replay leaves one copy.
            (payload.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .option("lineSep", "\n").text(target))
    except Exception as exc:
        if on_error != "record":
            raise PublishError(f"forwarding to {target} failed") from exc
        ok = False
    return lines.select(*cols, F.lit(ok).alias("ok"))


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, stream: bool = False) -> DataFrame:
    """Topic records as (partition, offset, timestamp, value).

    ``fmt`` is ``kafka`` (offsets tracked by the connector and, for streams,
    the checkpoint), ``parquet`` (a dump of records with those columns) or
    ``text`` (a folder of forwarded lines; partition and offset are NULL).
    """
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka")
        for key, val in (options or {}).items():
            reader = reader.option(key, val)
        return reader.load().select(
            "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    if fmt == "text":
        reader = spark.readStream if stream else spark.read
        frame = reader.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true").text(source)
        return frame.select(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
                            F.col("_metadata.file_modification_time").alias("timestamp"), "value")
    reader = spark.readStream if stream else spark.read
    return reader.schema(TOPIC_RECORDS).parquet(source)
