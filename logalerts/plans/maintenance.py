"""Upkeep of stored tables: merging small files, removing old alerts.

Both write the rows that they keep to new files and put these in the place of
the old ones in one step.  A run that stops before changes nothing, and readers
and loads can go on meanwhile.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logalerts.session import ensure_utc
from logalerts.sources import tables

#: Writes whose files are smaller than this on average are merged.
SMALL_FILE_BYTES = tables.TARGET_PARTITION_BYTES // 4


def merge_table(spark: SparkSession, store: str, table: str = tables.ALERTS, schema: str | T.StructType = tables.STORED_ALERTS,
                small_file: int = SMALL_FILE_BYTES) -> int:
    """Merge the writes to a table that consist of small files; returns how many there were.

    Writes with large files stay as they are, so the work follows what came in
    since the last merge, not the size of the table.  Alerts are sorted anew.
    """
    ensure_utc(spark)
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    small = [w for w in tables.live_writes(spark, store)[1]
             if w.table == table and tables.mean_file_bytes(spark, store, w) < small_file]
    if len(small) > 1:
        rows = tables.read_writes(spark, store, table, small, schema).drop("write")
        merged = tables.sorted_alerts(rows) if table == tables.ALERTS else rows.coalesce(tables.range_partitions(rows))
        tables.rewrite(spark, store, small, {table: merged})
    return len(small)


def expire_alerts(spark: SparkSession, store: str, keep_days: float = 3, as_of: datetime | None = None) -> int:
    """Remove alerts that were loaded more than ``keep_days`` before ``as_of``; returns how many.

    ``as_of``, a UTC time, defaults to the latest load time in the table.  Event
    times play no part, since agents' clocks can be wrong.  Only writes that
    hold such alerts are rewritten.
    """
    ensure_utc(spark)
    writes = [w for w in tables.live_writes(spark, store)[1] if w.table == tables.ALERTS]
    rows = tables.read_writes(spark, store, tables.ALERTS, writes, tables.STORED_ALERTS)
    if as_of is None:
        end = rows.agg(F.max(F.unix_micros("ingest_time"))).first()[0]
        if end is None:
            return 0
    else:
        end = (as_of.replace(tzinfo=as_of.tzinfo or timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    old = F.unix_micros("ingest_time") < end - int(keep_days * 86_400_000_000)
    found = {r.write: r for r in rows.groupBy("write").agg(F.count("*").alias("n"), F.count_if(old).alias("old")).where("old > 0").collect()}
    if found:
        held = [w for w in writes if w.name in found]
        mixed = [w for w in held if found[w.name].old < found[w.name].n]
        kept = tables.read_writes(spark, store, tables.ALERTS, mixed, tables.STORED_ALERTS).where(~F.coalesce(old, F.lit(False)))
        tables.rewrite(spark, store, held, {tables.ALERTS: tables.sorted_alerts(kept)} if mixed else {})
    return sum(r.old for r in found.values())
