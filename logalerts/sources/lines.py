"""Line files: only LF ends a line, CR and other control bytes stay in the text.

Two record layouts are supported.  *Raw* files hold the lines as written;
their time is the file's modification time.  *Stamped* files, written by the
shipper or receiver that landed them, prefix each line with the time it was
read or received and a TAB: ``2026-05-04T00:01:25.032073Z<TAB>line``.  Only
the first TAB separates, so the line itself may hold more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.session import list_in_few_tasks

STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
LINE_SEP = "\n"


def stamp(ts: Column, text: Column) -> Column:
    return F.concat(F.date_format(ts, STAMP_FORMAT), F.lit("\t"), text)


def stamp_time(record: Column) -> Column:
    return F.to_timestamp(F.substring_index(record, "\t", 1), STAMP_FORMAT)


def stamped_text(record: Column) -> Column:
    return F.substring(record, F.instr(record, "\t") + 1, 2 ** 31 - 1)


def read_line_files(spark: SparkSession, path: str, partition_ddl: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every file under ``path`` as LF-separated records.

    ``partition_ddl`` names the folder columns (``peer string``), so folder
    text is never inferred as a number.  Adds ``file_time`` from the file
    metadata.
    """
    list_in_few_tasks(spark)
    schema = f"value string, {partition_ddl}"
    if stream:
        reader = spark.readStream.schema(schema).option("lineSep", LINE_SEP)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        frame = reader.text(path)
    else:
        frame = spark.read.schema(schema).option("lineSep", LINE_SEP).option("basePath", path).text(path)
    return frame.withColumn("file_time", F.col("_metadata.file_modification_time"))
