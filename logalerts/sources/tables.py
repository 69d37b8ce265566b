"""Durable tables written by the jobs: the alert table, quarantines, offsets, samples, snapshots.

A store is a folder that holds one or more tables.  Every write leaves a folder
of its own, ``<store>/<table>/write=<name>``, which nothing changes afterwards.
Which of them count is stated by numbered lists in ``<store>/_live``; the highest
number holds.  A write takes effect when the next list appears, all of its tables
at once, so one that stops half-way changes nothing and can be repeated.

Rows carry the id of their load.  Writing a load again replaces what the tables
hold of it, also where its rows were merged with others meanwhile.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logalerts.schemas import ALERT_TABLE, ALERT_TABLE_COLUMNS
from logalerts.session import ensure_utc

SORT_KEYS = ["ts", "agent_id", "rule_name"]
# Input bytes per range partition.  A task sorts its partition in memory, where compressed rows take about ten times the room.
TARGET_PARTITION_BYTES = 32 * 1024 * 1024
ALERTS = "alerts"
# The only table of stores that hold one.
ROWS = "rows"
# Lists behind the newest one that readers may still be using.
KEPT_LISTS = 20


@dataclass(frozen=True)
class Write:
    """A folder of rows: those of one load, or of several (``load`` is None) without the ones in ``gone``."""

    table: str
    name: str
    load: str | None
    gone: tuple[str, ...] = ()


# What this process has written itself and may delete: by store, (number of a list, folders that it took out).
_own_lists: dict[str, list[tuple[int, list[str]]]] = {}
_own_folders: set[str] = set()


def new_load_id() -> str:
    """An id that no other load has; ids of later loads sort after it."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def range_partitions(frame: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions for a range shuffle: the optimizer's size estimate over the target.

    An explicit count is needed because adaptive execution neither splits nor
    merges range partitions given by number; without an estimate the
    session's shuffle partitions are used.
    """
    spark = frame.sparkSession
    fallback = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        size = int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return fallback
    if size >= int(spark.conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1))):
        return fallback  # no estimate for this plan
    return max(1, -(-size // target_bytes))


# ---- the list of live writes --------------------------------------------------------

def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _folder(root: str, write: Write) -> str:
    return f"{root.rstrip('/')}/{write.table}/write={write.name}"


def live_writes(spark: SparkSession, root: str) -> tuple[int, list[Write]]:
    """The number of the newest list and the writes on it; 0 and none for a new store."""
    folder, fs = _path(spark, f"{root.rstrip('/')}/_live")
    if not fs.exists(folder):
        return 0, []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
    if not number:
        return 0, []
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}.json"))
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return number, [Write(t, n, load, tuple(gone)) for t, n, load, gone in json.loads(text)]


def _publish(spark: SparkSession, root: str, number: int, writes: list[Write]) -> bool:
    """Put up list ``number`` in one step; False if another writer was first."""
    folder = f"{root.rstrip('/')}/_live"
    draft, fs = _path(spark, f"{folder}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(json.dumps([[w.table, w.name, w.load, w.gone] for w in writes]).encode())
    out.close()
    target, _ = _path(spark, f"{folder}/{number:012d}.json")
    hadoop = spark._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _switch(spark: SparkSession, root: str, change: Callable[[list[Write]], list[Write]]) -> None:
    """Replace the live writes by ``change`` of them, made anew when another writer was first."""
    while True:
        number, before = live_writes(spark, root)
        after = change(before)
        if _publish(spark, root, number + 1, after):
            break
    names = {w.name for w in after}
    own = _own_lists.setdefault(root, [])
    own.append((number + 1, [_folder(root, w) for w in before if w.name not in names]))
    while own and own[0][0] <= number - KEPT_LISTS:
        old, folders = own.pop(0)
        _path(spark, root)[1].delete(_path(spark, f"{root.rstrip('/')}/_live/{old:012d}.json")[0], False)
        for folder in _own_folders.intersection(folders):
            _path(spark, root)[1].delete(_path(spark, folder)[0], True)
            _own_folders.discard(folder)


def mean_file_bytes(spark: SparkSession, root: str, write: Write) -> float:
    """The average size of a write's files; 0 without files."""
    path, fs = _path(spark, _folder(root, write))
    files, sizes = fs.listFiles(path, True), []
    while files.hasNext():
        found = files.next()
        if found.getPath().getName().endswith(".parquet"):
            sizes.append(found.getLen())
    return sum(sizes) / max(1, len(sizes))


def unlisted_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of rows that no longer count: replaced, merged, expired, or left by a write that stopped.

    Jobs delete what they wrote in the same run only; the rest is for whoever
    looks after the storage, once no reader or writer is at work on it.
    """
    live = {w.name for w in live_writes(spark, root)[1]}
    top, fs = _path(spark, root)
    found = []
    for table in fs.listStatus(top):
        if table.isDirectory() and not table.getPath().getName().startswith("_"):
            found += [str(w.getPath()) for w in fs.listStatus(table.getPath())
                      if w.getPath().getName().removeprefix("write=") not in live]
    return sorted(found)


# ---- writing ------------------------------------------------------------------------

def _write(frame: DataFrame, root: str, table: str, load_id: str | None) -> Write:
    """Write rows to a new folder; those of several loads bring their load_id."""
    ensure_utc(frame.sparkSession)
    write = Write(table, new_load_id(), load_id)
    rows = frame if load_id is None else frame.withColumn("load_id", F.lit(load_id))
    _own_folders.add(_folder(root, write))
    rows.write.partitionBy(*[c for c in ("event_date",) if c in rows.columns]).parquet(_folder(root, write))
    return write


def _holding(spark: SparkSession, root: str, load_id: str, writes: Iterable[Write]) -> set[str]:
    """Names of the merged writes that hold rows of a load."""
    merged = [w for w in writes if w.load is None and load_id not in w.gone]
    if not merged:
        return set()
    return {w.name for w in merged if not _loads_of(spark, root, w).where(F.col("load_id") == load_id).isEmpty()}


def _loads_of(spark: SparkSession, root: str, write: Write) -> DataFrame:
    return spark.read.schema("load_id string").parquet(f"{root.rstrip('/')}/_loads/{write.name}")


def save(root: str, load_id: str, frames: dict[str, DataFrame], alone: bool = False) -> None:
    """Write one load's rows of several tables, which all take effect together.

    They replace what these tables hold of the same load; with ``alone``, a
    snapshot, they replace everything in them.
    """
    spark = next(iter(frames.values())).sparkSession
    new = [_write(frame, root, table, load_id) for table, frame in frames.items()]

    def change(live: list[Write]) -> list[Write]:
        kept = [w for w in live if w.table not in frames]
        if not alone:
            others = [w for w in live if w.table in frames and w.load != load_id]
            again = _holding(spark, root, load_id, others)
            kept += [replace(w, gone=(*w.gone, load_id)) if w.name in again else w for w in others]
        return kept + new

    _switch(spark, root, change)


def rewrite(spark: SparkSession, root: str, old: list[Write], frames: dict[str, DataFrame]) -> None:
    """Put ``frames``, made from the rows of ``old`` with their load_id, in the place of these writes.

    A load that is written again meanwhile counts as written last.  If another
    run has rewritten the same rows, nothing changes and an error is raised.
    """
    new = [_write(frame, root, table, None) for table, frame in frames.items()]
    for write in new:
        (spark.read.schema("load_id string").parquet(_folder(root, write)).distinct().coalesce(1)
         .write.parquet(f"{root.rstrip('/')}/_loads/{write.name}"))

    def change(live: list[Write]) -> list[Write]:
        now, gone = {w.name: w for w in live}, set()
        for write in old:
            if write.name in now:
                gone.update(set(now[write.name].gone) - set(write.gone))
            elif write.load is not None:
                gone.add(write.load)
            else:
                raise RuntimeError(f"another run has rewritten {_folder(root, write)}")
        names = {w.name for w in old}
        return [w for w in live if w.name not in names] + [replace(w, gone=tuple(sorted(gone))) for w in new]

    _switch(spark, root, change)


# ---- reading ------------------------------------------------------------------------

def read_writes(spark: SparkSession, root: str, table: str, writes: list[Write], schema: T.StructType) -> DataFrame:
    """Rows of some writes to a table: the columns of ``schema``, then load_id and write, the folder's name."""
    full = T.StructType([*(f for f in schema.fields if f.name != "load_id"), T.StructField("load_id", T.StringType()), T.StructField("write", T.StringType())])
    if not writes:
        return spark.createDataFrame([], full)
    rows = (spark.read.schema(full).option("basePath", f"{root.rstrip('/')}/{table}")
            .parquet(*[_folder(root, w) for w in writes]))
    for w in writes:
        if w.gone:
            rows = rows.where((F.col("write") != w.name) | ~F.col("load_id").isin(*w.gone))
    return rows


def read_table(spark: SparkSession, root: str, table: str, schema: str | T.StructType) -> DataFrame:
    """All rows that a table of a store holds."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    writes = [w for w in live_writes(spark, root)[1] if w.table == table]
    return read_writes(spark, root, table, writes, schema).select(*schema.names)


# ---- the alert table ----------------------------------------------------------------

STORED_ALERTS = T.StructType([*ALERT_TABLE.fields, T.StructField("event_date", T.DateType())])


def sorted_alerts(rows: DataFrame) -> DataFrame:
    """Alert-table rows as they are written: by event date, sorted within files.

    Rows are range-partitioned on (event_date, ts, agent_id, rule_name), about
    32 MB of input per partition, so each file covers a narrow time slice and
    a busy day or agent is split across tasks; within files they are sorted by
    (ts, agent_id, rule_name) with NULL ts first.  Identical rows are all kept.
    """
    keyed = rows.select(*ALERT_TABLE_COLUMNS, *[c for c in ("load_id",) if c in rows.columns]).withColumn(
        "event_date", F.to_date("ts"))
    # A row hash after the sort keys splits a hot (ts, agent, rule) - a broken
    # clock on a busy agent - across range partitions without changing the order.
    spread = F.xxhash64("source_file", "original_log_line", "severity", "ingest_time")
    keys = [F.col("event_date"), *[F.col(k) for k in SORT_KEYS], spread]
    return keyed.repartitionByRange(range_partitions(keyed), *keys).sortWithinPartitions(*keys)


def append_alerts(normalized: DataFrame, root: str, load_id: str) -> None:
    """Append alert-table rows to the store at ``root``, replacing an earlier copy of the load."""
    save(root, load_id, {ALERTS: sorted_alerts(normalized)})


def read_alerts(spark: SparkSession, root: str, load_id: str | None = None,
                t_from=None, t_to=None) -> DataFrame:
    """The alert table's seven columns, optionally one load or a time range.

    Either bound of the range [t_from, t_to) may be missing.  It also restricts
    the ``event_date`` folders, so only the days it touches are read; within
    them the ts bounds reach the Parquet row-group statistics.
    """
    writes = [w for w in live_writes(spark, root)[1] if w.table == ALERTS and load_id in (None, w.load or load_id)]
    frame = read_writes(spark, root, ALERTS, writes, STORED_ALERTS)
    if load_id is not None:
        frame = frame.where(F.col("load_id") == load_id)
    if t_from is not None:
        start = F.lit(t_from).cast("timestamp")
        frame = frame.where((F.col("event_date") >= F.to_date(start)) & (F.col("ts") >= start))
    if t_to is not None:
        end = F.lit(t_to).cast("timestamp")
        frame = frame.where((F.col("event_date") <= F.to_date(end)) & (F.col("ts") < end))
    return frame.select(*ALERT_TABLE_COLUMNS)


# ---- stores of one table ------------------------------------------------------------

def append_by_load(frame: DataFrame, root: str, load_id: str) -> None:
    """Append any rows, replacing an earlier copy of the load."""
    save(root, load_id, {ROWS: frame})


def read_loads(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_table(spark, root, ROWS, schema)


def replace_snapshot(frame: DataFrame, root: str, load_id: str) -> None:
    """Make ``frame`` the only rows of the store."""
    save(root, load_id, {ROWS: frame}, alone=True)
