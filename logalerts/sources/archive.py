"""Log archives: a fleet's log files, one folder per agent.

Layout: ``<root>/agent_id=<agent>/source_file=<path>/*.txt``.  Folder names
are read as text with a fixed schema, so ``007`` stays ``007``.  Lines keep
their CR, tabs and control bytes; only empty lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.sources.lines import read_line_files, stamp, stamp_time, stamped_text
from logalerts.sources.tables import range_partitions

_FOLDERS = "agent_id string, source_file string"


def write_log_archive(log_lines: DataFrame, root: str, mode: str = "append") -> None:
    """Archive shipped lines, stamped with their read time, in file order.

    Lines are range-partitioned on (agent, file, byte_offset) and sorted the
    same way, so a busy file is split into consecutive part files - each in
    ``byte_offset`` order (then read time), part names following the ranges -
    instead of landing whole in one task.
    """
    order = [c for c in ("byte_offset", "observed_at") if c in log_lines.columns]
    keys = ["agent_id", "source_file", *order]
    (log_lines.repartitionByRange(range_partitions(log_lines), *keys)
     .sortWithinPartitions(*keys)
     .select("agent_id", "source_file", stamp(F.col("observed_at"), F.col("line")).alias("value"))
     .write.mode(mode).partitionBy("agent_id", "source_file").option("lineSep", "\n").text(root))


def read_log_archive(spark: SparkSession, root: str, stamped: bool = True,
                     stream: bool = False) -> DataFrame:
    """Non-empty lines tagged with agent_id, source_file and observed_at.

    For raw (unstamped) files observed_at is the file's modification time.
    """
    raw = read_line_files(spark, root, _FOLDERS, stream=stream)
    if stamped:
        frame = raw.select("agent_id", "source_file", stamp_time(F.col("value")).alias("observed_at"),
                           stamped_text(F.col("value")).alias("line"))
    else:
        frame = raw.select("agent_id", "source_file", F.col("file_time").alias("observed_at"),
                           F.col("value").alias("line"))
    return frame.where(F.col("line") != "")
