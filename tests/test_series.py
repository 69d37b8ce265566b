"""Counter samples, rates with resets, latest values and reset points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logalerts.operators import counters, series
from logalerts.schemas import COUNTER_METRICS, COUNTER_SAMPLES

EPOCH = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def test_rate_with_a_restart(spark):
    points = [(0, 0), (5, 10), (10, 30), (15, 6), (60, 35), (200, 40)]
    samples = spark.createDataFrame(
        [("server", "i", "m", at(s), v) for s, v in points] + [("server", "i", "m", at(5), 10),
                                                              ("server", "i", "m", at(7), None)],
        COUNTER_SAMPLES)
    got = {r["sample_ts"]: r["rate"] for r in series.counter_rate(samples).collect()}
    assert got == {at(5): 2.0, at(10): 3.0, at(15): 2.4, at(60): 1.0}


def test_rate_keeps_jobs_apart(spark):
    rows = [(job, "i", "m", at(s), v) for job in ("server", "relay") for s, v in ((0, 0), (5, 10))]
    got = series.counter_rate(spark.createDataFrame(rows, COUNTER_SAMPLES)).collect()
    assert sorted((r["job"], r["rate"]) for r in got) == [("relay", 2.0), ("server", 2.0)]


def test_latest_skips_trailing_null_and_resets(spark):
    rows = [("s", "i", "m", at(0), 5), ("s", "i", "m", at(5), 7), ("s", "i", "m", at(10), None),
            ("s", "i", "m", at(15), 2), ("s", "i", "m", at(15), 2), ("s", "i", "n", at(0), None)]
    samples = spark.createDataFrame(rows, COUNTER_SAMPLES)
    latest = series.counter_latest(samples.where(F.col("sample_ts") < at(12))).collect()
    assert [(r["metric"], r["sample_ts"], r["value"]) for r in latest] == [("m", at(5), 7)]
    resets = series.counter_resets(samples).collect()
    assert [(r["sample_ts"], r["value"], r["previous_value"]) for r in resets] == [(at(15), 2, 7)]


def test_samples_grid(spark):
    events = spark.createDataFrame(
        [("connections_total", at(1)), ("connections_total", at(5)), ("alerts_received_total", at(12.5)),
         ("alerts_received_total", at(12.5))], "metric string, arrived_at timestamp")
    got = series.counter_samples(events, "server", "local", 5).collect()
    assert {r["metric"] for r in got} == set(COUNTER_METRICS)
    values = {(r["metric"], r["sample_ts"]): r["value"] for r in got}
    assert len(values) == 6 * 3  # ticks 5, 10 and 15
    assert values[("connections_total", at(5))] == 1   # the event at exactly 5 s is not before 5 s
    assert values[("connections_total", at(10))] == 2
    assert values[("alerts_received_total", at(10))] == 0
    assert values[("alerts_received_total", at(15))] == 2
    assert values[("disconnections_total", at(15))] == 0


def test_counters_always_list_both_metrics(spark):
    empty = spark.createDataFrame([], "peer string, arrived_at timestamp, kind string")
    assert sorted(map(tuple, counters.connection_counters(empty).collect())) == [
        ("connections_total", 0), ("disconnections_total", 0)]
    deliveries = spark.createDataFrame([("p", at(0), True), ("p", at(0), None), ("p", at(0), False)],
                                       "peer string, arrived_at timestamp, ok boolean")
    assert sorted(map(tuple, counters.publish_counters(deliveries).collect())) == [
        ("alerts_publish_failed_total", 1), ("alerts_published_total", 1)]


def test_recent_range_is_inclusive(spark):
    rows = [("s", "i", "m", at(s), s) for s in (0, 99, 100, 1000)]
    got = series.recent_range(spark.createDataFrame(rows, COUNTER_SAMPLES), minutes=15).collect()
    assert sorted(r["value"] for r in got) == [100, 1000]


def _brute_rates(points, seconds=60):
    """Rates by definition, over integer microsecond times."""
    out = {}
    for i, (t, _) in enumerate(points):
        window = [(u, v) for u, v in points[: i + 1] if u > t - seconds * 1_000_000]
        if len(window) < 2 or window[-1][0] == window[0][0]:
            continue
        inc = sum(v - p if v >= p else v for (_, p), (_, v) in zip(window, window[1:]))
        out[t] = inc / ((window[-1][0] - window[0][0]) / 1_000_000)
    return out


def test_rates_and_resets_across_day_blocks(spark):
    import random

    rng = random.Random(7)
    day = 86_400 * 1_000_000
    points, value, t = [], 0, day - 300_000_000
    while t < day + 300_000_000:
        value = rng.randint(0, 5) if rng.random() < 0.05 else value + rng.randint(0, 9)
        points.append((t, value))
        t += 5_000_000 + rng.randint(0, 999_999)
    points += [(3 * day + 10_000_000, 3), (3 * day + 14_000_000, 8)]  # a restart after a two-day gap
    rows = [("server", "i", "m", EPOCH + dt.timedelta(microseconds=u), v) for u, v in points]
    samples = spark.createDataFrame(rows, COUNTER_SAMPLES)

    def micros(ts):
        return (ts - EPOCH) // dt.timedelta(microseconds=1)

    got = {micros(r["sample_ts"]): r["rate"] for r in series.counter_rate(samples).collect()}
    want = _brute_rates(points)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9, k

    resets = {(micros(r["sample_ts"]), r["value"], r["previous_value"])
              for r in series.counter_resets(samples).collect()}
    want_resets = {(t2, v2, v1) for (t1, v1), (t2, v2) in zip(points, points[1:]) if v2 < v1}
    assert resets == want_resets
    assert any(a > 2 * day for a, _, _ in want_resets)


def test_samples_carry_across_day_blocks(spark):
    import random

    rng = random.Random(11)
    names = ["connections_total", "alerts_received_total"]
    events = [(rng.choice(names), at(rng.uniform(0, 2.5 * 86_400))) for _ in range(400)]
    events += [("connections_total", at(86_400 - 5)), ("connections_total", at(86_400))]
    frame = spark.createDataFrame(events, "metric string, arrived_at timestamp")
    got = {(r["metric"], r["sample_ts"]): r["value"] for r in series.counter_samples(frame).collect()}

    def tick(t):
        s = (t - EPOCH).total_seconds()
        return int(s // 5) * 5 + 5

    ticks = [tick(t) for _, t in events]
    lo, hi = min(ticks), max(ticks)
    assert len(got) == 6 * ((hi - lo) // 5 + 1)
    for probe in (lo, 86_400 - 5, 86_400, 86_405, 2 * 86_400 + 5, hi):
        for metric in COUNTER_METRICS:
            want = sum(1 for m, t in events if m == metric and (t - EPOCH).total_seconds() < probe)
            assert got[(metric, at(probe))] == want, (metric, probe)
