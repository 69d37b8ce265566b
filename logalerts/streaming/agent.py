"""The agent as a stream: follow growing log files, detect, write NDJSON per agent folder.

The outbox is a file sink partitioned by agent, which commits each batch's
files atomically through its metadata log: after any number of restarts the
outbox holds every alert line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logalerts.plans.jobs import agent_detect
from logalerts.sources.follow import follow_logs
from logalerts.sources.lines import stamp_time, stamped_text
from logalerts.streaming.common import start

FOLLOW_TRIGGER = {"processingTime": "100 milliseconds"}


def followed_lines(spark: SparkSession, log_root: str, start_at: str = "latest",
                   stamped: bool = False) -> DataFrame:
    """(agent_id, source_file, observed_at, line) for lines appended under ``log_root``.

    Raw files are observed when the batch reads them; stamped files (a
    shipper's spool, ``<time><TAB><line>``) carry their own read time.
    """
    raw = follow_logs(spark, log_root, start_at)
    if stamped:
        return raw.select("agent_id", "source_file", stamp_time(F.col("line")).alias("observed_at"),
                          stamped_text(F.col("line")).alias("line")).where(F.col("line") != "")
    return raw.select("agent_id", "source_file", F.current_timestamp().alias("observed_at"), "line")


def start_log_follow(spark: SparkSession, log_root: str, sink: str, checkpoint: str,
                     start_at: str = "latest", trigger: dict | None = None) -> StreamingQuery:
    """Appended lines (agent_id, source_file, line) to a Parquet file sink."""
    lines = follow_logs(spark, log_root, start_at).select("agent_id", "source_file", "line")
    return start(lines.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger, FOLLOW_TRIGGER)


def start_agent(spark: SparkSession, log_root: str, outbox: str, checkpoint: str,
                start_at: str = "latest", trigger: dict | None = None,
                stamped: bool = False) -> StreamingQuery:
    alerts = agent_detect(followed_lines(spark, log_root, start_at, stamped))
    return start(alerts.writeStream.format("text").partitionBy("peer").option("path", outbox)
                 .option("lineSep", "\n").outputMode("append"),
                 checkpoint, trigger, FOLLOW_TRIGGER)
