"""Counter time series: 5-second samples, trailing-minute rates, latest values.

A series is one (job, instance, metric).  Jobs are never added together: the
same counters may be scraped directly and through a relay.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logalerts.schemas import COUNTER_METRICS
from logalerts.session import stage_table

SERIES = ["job", "instance", "metric"]
MICROS = 1_000_000
# Running sums are computed per block of ticks (a day at the 5 s step) and
# carried across blocks, so no task ever holds a whole long series.
TICKS_PER_BLOCK = 17_280

RATE_METRICS = ("alerts_received_total", "alerts_published_total", "alerts_malformed_total")
STAT_METRICS = ("alerts_received_total", "alerts_publish_failed_total")


def _tick_seconds(ts: Column, step: int) -> Column:
    """The sample an event at ``ts`` first shows up in: the next multiple of step."""
    return (F.floor(F.unix_micros(ts) / F.lit(step * MICROS)) * step + step).cast("long")


def counter_samples(events: DataFrame, job: str = "server", instance: str = "local",
                    step: int = 5, metrics: tuple[str, ...] = COUNTER_METRICS) -> DataFrame:
    """Cumulative value of every metric at every tick, idle ticks included.

    ``events`` holds one row per counter increment (metric, arrived_at).  The
    sample at tick t counts events that arrived before t; the grid runs from
    the earliest to the latest tick holding any event.  Events are reduced to
    per-tick counts before anything else, so the rest of the plan is sized by
    the time span, not by the number of events.
    """
    spark = events.sparkSession
    per_tick = (events.where(F.col("metric").isin(*metrics))
                .groupBy("metric", _tick_seconds(F.col("arrived_at"), step).alias("tick"))
                .agg(F.count(F.lit(1)).alias("n")))
    # Written once: the bounds and the grid join both read these counts.
    per_tick = stage_table(per_tick, "counter-ticks")
    lo, hi = per_tick.agg(F.min("tick"), F.max("tick")).first()
    names = list(metrics)
    if lo is None:
        schema = "job string, instance string, metric string, sample_ts timestamp, value long"
        return spark.createDataFrame([], schema)
    n_ticks = (hi - lo) // step + 1
    metric_of = F.element_at(F.array(*[F.lit(m) for m in names]), (F.col("id") % len(names) + 1).cast("int"))
    grid = spark.range(n_ticks * len(names)).select(
        metric_of.alias("metric"),
        (F.lit(lo) + (F.col("id") / len(names)).cast("long") * step).alias("tick"))
    filled = (grid.join(per_tick, ["metric", "tick"], "left")
              .select("metric", "tick", F.coalesce("n", F.lit(0)).alias("n"),
                      ((F.col("tick") - lo) / (step * TICKS_PER_BLOCK)).cast("long").alias("block")))
    within = filled.withColumn("run", F.sum("n").over(
        Window.partitionBy("metric", "block").orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    block_totals = filled.groupBy("metric", "block").agg(F.sum("n").alias("block_n"))
    carry = block_totals.select("metric", "block", F.coalesce(F.sum("block_n").over(
        Window.partitionBy("metric").orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"))
    return (within.join(carry, ["metric", "block"])
            .select(F.lit(job).alias("job"), F.lit(instance).alias("instance"), "metric",
                    F.timestamp_seconds("tick").alias("sample_ts"),
                    (F.col("run") + F.col("carry")).cast("long").alias("value")))


def _clean(samples: DataFrame) -> DataFrame:
    """Non-NULL samples, exact repeats once."""
    return samples.where(F.col("value").isNotNull()).select(*SERIES, "sample_ts", "value").distinct()


BLOCK_SECONDS = 86_400


def _block(t: Column) -> Column:
    return F.floor(t / F.lit(BLOCK_SECONDS * MICROS)).cast("long")


def counter_rate(samples: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-second increase over each sample's trailing window (t - seconds, t].

    Consecutive pairs add ``v - previous``, or ``v`` when the counter fell (a
    restart).  The increase is divided by the time between the first and last
    sample in the window; fewer than two samples give no row, and nothing is
    extrapolated to the window edges.  The first sample's own delta reaches
    outside the window, so it is taken off the windowed sum.

    Series are cut into day blocks, each sorted in its own task; a block also
    receives the samples of the preceding ``seconds`` as context, which is all
    its windows can reach, so a long history never lands in one task.
    """
    t = F.unix_micros("sample_ts")
    clean = _clean(samples).withColumn("t", t)
    own = clean.withColumn("block", _block(F.col("t"))).withColumn("own", F.lit(True))
    reach = (seconds * MICROS) - 1
    context = (clean.withColumn("block", _block(F.col("t") + F.lit(reach)))
               .where(F.col("block") != _block(F.col("t")))
               .withColumn("own", F.lit(False)))
    rows = own.unionByName(context)
    ordered = Window.partitionBy(*SERIES, "block").orderBy("t")
    frame = ordered.rangeBetween(-reach, 0)
    prev = F.lag("value").over(ordered)
    with_delta = rows.withColumn(
        "delta", F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev)
        .otherwise(F.col("value")))
    windowed = with_delta.select(
        *SERIES, "sample_ts", "own",
        F.count(F.lit(1)).over(frame).alias("n"),
        (F.col("t") - F.min("t").over(frame)).alias("span"),
        (F.coalesce(F.sum("delta").over(frame), F.lit(0))
         - F.coalesce(F.first("delta").over(frame), F.lit(0))).alias("increase"))
    return (windowed.where(F.col("own") & (F.col("n") >= 2) & (F.col("span") > 0))
            .select(*SERIES, "sample_ts",
                    (F.col("increase") / (F.col("span") / F.lit(float(MICROS)))).alias("rate")))


def counter_latest(samples: DataFrame) -> DataFrame:
    """Each series' latest non-NULL sample: its time and value."""
    return (samples.where(F.col("value").isNotNull()).groupBy(*SERIES)
            .agg(F.max("sample_ts").alias("sample_ts"), F.max_by("value", "sample_ts").alias("value")))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Samples whose value is below the series' previous non-NULL sample.

    Day blocks are ordered in separate tasks; each block's first sample takes
    its previous value from the last sample of the latest earlier block, found
    from one small row per (series, block).
    """
    clean = _clean(samples).withColumn("block", _block(F.unix_micros("sample_ts")))
    ordered = Window.partitionBy(*SERIES, "block").orderBy("sample_ts")
    last_of_block = clean.groupBy(*SERIES, "block").agg(
        F.max_by("value", "sample_ts").alias("block_last"))
    carried = last_of_block.select(
        *SERIES, "block", F.lag("block_last").over(Window.partitionBy(*SERIES).orderBy("block")).alias("carry"))
    with_prev = (clean.withColumn("previous_value", F.lag("value").over(ordered))
                 .join(carried, [*SERIES, "block"], "left")
                 .withColumn("previous_value", F.coalesce("previous_value", "carry")))
    return (with_prev.where(F.col("value") < F.col("previous_value"))
            .select(*SERIES, "sample_ts", "value", "previous_value"))


def latest_sample_time(samples: DataFrame) -> Column:
    """The latest sample_ts of a table, as a scalar subquery."""
    return samples.select(F.max("sample_ts")).scalar()


def recent_range(frame: DataFrame, as_of: datetime | str | Column | None = None,
                 minutes: int = 15, reference: DataFrame | None = None) -> DataFrame:
    """Rows with as_of - minutes <= sample_ts <= as_of, both ends included.

    ``as_of`` defaults to the latest sample_ts of ``reference`` (or of
    ``frame`` itself).
    """
    if as_of is None:
        end = latest_sample_time(reference if reference is not None else frame)
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return frame.where((F.col("sample_ts") >= start) & (F.col("sample_ts") <= end))


def dashboard_rates(samples: DataFrame, as_of=None, minutes: int = 15,
                    metrics: tuple[str, ...] = RATE_METRICS) -> DataFrame:
    """Rates in the trailing range.  Only its samples and those of the minute before are read."""
    end = latest_sample_time(samples) if as_of is None else as_of
    needed = recent_range(samples.where(F.col("metric").isin(*metrics)), end, minutes + 1)
    return recent_range(counter_rate(needed), end, minutes)


def dashboard_latest(samples: DataFrame, metrics: tuple[str, ...] = STAT_METRICS) -> DataFrame:
    return counter_latest(samples.where(F.col("metric").isin(*metrics)))
