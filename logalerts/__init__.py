"""Security log analytics on Apache Spark.

Log lines from a fleet of hosts are matched against substring rules and
turned into alerts; alert lines arriving at the server are decoded leniently,
validated, counted and forwarded; forwarded lines are decoded strictly and
stored in a time-sorted Parquet table; pipeline counters are sampled every
five seconds and turned into per-second rates.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming:

* ``logalerts.functions``  column expressions (rule matching, the wire codec,
  event-time parsing)
* ``logalerts.operators``  DataFrame -> DataFrame transformations
* ``logalerts.sources``    readers and writers (log archives, landing folders,
  the alert topic, the alert table, growing log files)
* ``logalerts.plans``      batch jobs and reports over stored tables
* ``logalerts.streaming``  long-running streaming jobs
"""

__version__ = "0.1.0"
