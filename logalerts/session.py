"""Session settings and shared working folders.

All timestamps in this library are UTC.  ``build_session`` returns a session
configured the way the jobs expect; ``ensure_utc`` pins the session time zone
on a session created elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Microsecond timestamps keep usable min/max statistics in Parquet footers,
    # so time-range filters on the alert table can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Summary state grows with the number of agents and rules senders invent.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logalerts", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Make the session interpret and render timestamps in UTC, and write them in microseconds."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List input folders in one task per core, without the hosts that hold each file's blocks.

    By default each folder is a task of its own, and with a folder per peer
    the tasks' reports to the driver outweigh the few files that they found.
    Small files of many peers are read together, where their hosts are of no use.
    """
    spark.conf.set("spark.sql.sources.ignoreDataLocality", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for job outputs and cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that is unset
    (a local session, a test) is a fresh local folder created and registered.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes of the cluster share")
        root = tempfile.mkdtemp(prefix="logalerts-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stage_table(frame, name: str):
    """Write ``frame`` once as Parquet on shared storage and read it back.

    Cuts the lineage so several outputs share one computation; unlike an RDD
    checkpoint the plan runs once, and a lost executor costs a re-read of the
    written files rather than a recomputation.  ``drop_staged`` deletes the copy.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    staged = spark.read.schema(frame.schema).parquet(path)
    staged.staged_at = path
    return staged


def drop_staged(frame) -> None:
    """Delete the copy that ``stage_table`` wrote for ``frame``, once nothing reads it any more."""
    path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(frame.staged_at)
    path.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def send_code_by_value(module) -> None:
    """Ship a module's Python code to tasks inside the pickled functions.

    Code that runs in Python workers (the growing-file reader, Arrow UDFs,
    per-partition writers) is normally imported there by module name, which
    needs the package installed on every node.  Registering the module for
    pickling by value carries its code along instead.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
