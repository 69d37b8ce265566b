"""Landing folders for alert lines, one folder per sending peer.

Layout: ``<root>/peer=<peer>/*.txt``, one alert line per record.  The
receiver stamps each line with its arrival time; an agent's own outbox holds
plain NDJSON, whose arrival time is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.sources.lines import read_line_files, stamp, stamp_time, stamped_text
from logalerts.sources.tables import range_partitions

# Input bytes for which each peer gets one more file per write.
BYTES_PER_FILE = 256 * 1024 * 1024


def write_landing(lines: DataFrame, root: str, stamped: bool = True, mode: str = "append") -> None:
    """Land (peer, [arrived_at,] value) rows as LF-terminated records per peer folder.

    Rows are shuffled by peer plus a small hash of the line, so each peer gets
    a few files per write rather than one per task.  The number of hash values
    follows the size of the input, so a busy peer is written by as many tasks as it needs.
    """
    record = stamp(F.col("arrived_at"), F.col("value")) if stamped else F.col("value")
    salt = F.pmod(F.xxhash64(record), F.lit(range_partitions(lines, BYTES_PER_FILE)))
    (lines.select("peer", record.alias("value"))
     .repartition("peer", salt)
     .write.mode(mode).partitionBy("peer").option("lineSep", "\n").text(root))


def parse_landed(raw: DataFrame, stamped: bool = True) -> DataFrame:
    if stamped:
        frame = raw.select("peer", stamp_time(F.col("value")).alias("arrived_at"),
                           stamped_text(F.col("value")).alias("value"))
    else:
        frame = raw.select("peer", F.col("file_time").alias("arrived_at"), "value")
    return frame.where(F.col("value") != "")


def read_landing(spark: SparkSession, root: str, stamped: bool = True, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """All peers' landed lines merged into (peer, arrived_at, value); empty lines dropped.

    A white-space-only line is kept: it is malformed, not blank.
    """
    raw = read_line_files(spark, root, "peer string", stream=stream,
                          max_files_per_trigger=max_files_per_trigger)
    return parse_landed(raw, stamped)
