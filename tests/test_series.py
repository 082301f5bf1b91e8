"""Metric ranges against a direct Python computation of the same definitions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicflow.operators import series
from civicflow.schemas import METRIC_SAMPLE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=UTC)


def labels(job="node", instance="a"):
    return (job, instance, None, None, None, None, None, None)


def brute_ranges(samples, grid_end_s, rng=300):
    """samples: {series: sorted [(ts_seconds, value)]}; yields (series, t, pts) per grid minute with points."""
    out = {}
    for key, pts in samples.items():
        for ts, _ in pts:
            t = math.ceil(ts / 60) * 60
            while t < ts + rng and t <= grid_end_s:
                out.setdefault((key, t), None)
                t += 60
    for (key, t) in out:
        out[(key, t)] = [(ts, v) for ts, v in samples[key] if t - rng < ts <= t]
    return out


def brute_rate(pts, t, rng=300):
    if len(pts) < 2:
        return None
    inc = sum(v - p if v >= p else v for (_, p), (_, v) in zip(pts, pts[1:]))
    first_t, first_v = pts[0]
    last_t = pts[-1][0]
    span = last_t - first_t
    gap = span / (len(pts) - 1)
    ds, de = first_t - (t - rng), t - last_t
    ds = gap / 2 if ds >= 1.1 * gap else ds
    de = gap / 2 if de >= 1.1 * gap else de
    if inc > 0 and first_v >= 0:
        ds = min(ds, span * first_v / inc)
    return inc * (span + ds + de) / span / rng


def frame(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA)


def test_reset_increase_and_irate(spark):
    # counter 10, 20, 5 at 15 s steps: increase 15, irate 5/15
    rows = [("x_total", labels(), T0 + dt.timedelta(seconds=15 * i), v, T0 + dt.timedelta(seconds=15 * i))
            for i, v in enumerate([10.0, 20.0, 5.0])]
    df = frame(spark, rows)
    ir = series.counter_irate(df).filter(F.col("eval_ts") == T0 + dt.timedelta(minutes=1)).collect()
    # grid ends at the last whole minute <= last ts (00:00:30), so only 00:00 exists; check at 00:00 instead
    assert ir == []
    st = series.range_stats(series.counter_samples(df), int((T0 + dt.timedelta(minutes=1)).timestamp() * 1e6))
    row = st.filter(F.col("eval_ts") == T0 + dt.timedelta(minutes=1)).first()
    assert row["increase"] == 15.0 and row["samples"] == 3
    irate = series.irate_from_stats(st).filter(F.col("eval_ts") == T0 + dt.timedelta(minutes=1)).first()["irate"]
    assert irate == pytest.approx(5 / 15)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rate_and_last_value_match_direct_computation(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/metric_samples.parquet")
    rows = raw.collect()
    end_s = math.floor(max(r["ts"].replace(tzinfo=UTC).timestamp() for r in rows) / 60) * 60
    best = {}
    for r in rows:
        if math.isnan(r["value"]):
            continue
        key = r["metric"] + "|" + repr(tuple(r["labels"]))
        ts = r["ts"].replace(tzinfo=UTC).timestamp()
        rank = (r["received_at"], -r["value"])
        if (key, ts) not in best or rank < best[(key, ts)][0]:
            best[(key, ts)] = (rank, r["value"])
    per = {}
    for (key, ts), (_, v) in best.items():
        per.setdefault(key, []).append((ts, v))
    per = {k: sorted(v) for k, v in per.items()}
    ranges = brute_ranges(per, end_s)
    is_counter = lambda k: k.split("|")[0].endswith("_total") or k.split("|")[0] in (
        "mysql_global_status_queries", "mysql_global_status_slow_queries")
    exp_rate = {(k, t): brute_rate(p, t) for (k, t), p in ranges.items() if is_counter(k) and len(p) >= 2}
    exp_last = {(k, t): p[-1][1] for (k, t), p in ranges.items()}

    def keyed(df, col):
        out = {}
        for r in df.collect():
            k = r["metric"] + "|" + repr(tuple(r["labels"]))
            out[(k, r["eval_ts"].replace(tzinfo=UTC).timestamp())] = r[col]
        return out

    got_rate = keyed(series.counter_rate(raw), "rate")
    got_last = keyed(series.last_value(raw), "value")
    assert set(got_rate) == set(exp_rate)
    assert all(got_rate[k] == pytest.approx(exp_rate[k], rel=1e-9, abs=1e-9) for k in exp_rate)
    assert got_last == pytest.approx(exp_last)


def test_chunk_boundary_pairs(spark):
    # samples every 50 s across an hour boundary: every pair must be found, including the one spanning chunks
    rows = [("c_total", labels(), T0 + dt.timedelta(seconds=3400 + 50 * i), float(i), T0) for i in range(10)]
    prev = series.with_previous(series.dedup_samples(frame(spark, rows)))
    assert prev.filter(F.col("prev_ts").isNull()).count() == 1
    assert prev.filter(F.col("value") - F.col("prev_value") != 1).count() == 0
