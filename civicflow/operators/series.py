"""Metric samples as time series: dedup, consecutive pairs and trailing ranges on a minute grid.

Ranges are (t - range, t] at every whole minute t of the grid.  A sample belongs to at most
ceil(range / step) ranges, so every sample is exploded to those grid minutes and all range statistics
(count, first and last sample, reset-corrected increase, last pair) come out of ONE hash aggregate keyed by
(series, minute).  That aggregate combines map-side, so a series with very many samples is not a hot task.

Pairs of consecutive samples are needed for increases and resets.  They are found inside (series, hour)
chunks with a window, and the first sample of a chunk is linked to the last sample of the previous non-empty
chunk through a per-chunk summary, so no window ever spans a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.series import SERIES_KEYS, anchored, is_counter, label
from civicflow.functions.times import ceil_minute_micros

RANGE_SECONDS = 300
STEP_SECONDS = 60
CHUNK_SECONDS = 3600


def select_series(samples: DataFrame, metric: str = "process_cpu_seconds_total",
                  job_pattern: str = "mysql|mongodb") -> DataFrame:
    """Rows of one metric whose job label matches the pattern as a whole; repeats kept."""
    return samples.filter((F.col("metric") == metric) & label("job").rlike(anchored(job_pattern)))


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One sample per (series, ts) after dropping NaN values: earliest received wins, ties the larger value."""
    order = F.struct(F.col("received_at"), -F.col("value"))
    return (
        samples.filter(~F.isnan("value"))
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.min_by(F.struct("value", "received_at"), order).alias("s"))
        .select(*SERIES_KEYS, "ts", "s.value", "s.received_at")
    )


def grid_bounds(samples: DataFrame) -> tuple:
    """(first, last) whole UTC minute of the grid spanned by all rows, as epoch microseconds; None if empty.

    A one-row aggregate of the time column; only two numbers reach the driver.
    """
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    step = STEP_SECONDS * 1_000_000
    lo = -(-row["lo"] // step) * step
    hi = row["hi"] // step * step
    return lo, hi


def with_previous(samples: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Attach the previous sample of the same series (``prev_ts``, ``prev_value``) to every deduplicated sample."""
    chunk = F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).alias("chunk")
    s = samples.select(*SERIES_KEYS, "ts", "value", chunk)
    w = Window.partitionBy(*SERIES_KEYS, "chunk").orderBy("ts")
    s = s.withColumn("in_prev", F.lag(F.struct("ts", "value")).over(w))
    summary = s.groupBy(*SERIES_KEYS, "chunk").agg(F.max_by(F.struct("ts", "value"), "ts").alias("last"))
    link = summary.select(
        *SERIES_KEYS, "chunk",
        F.lag("last").over(Window.partitionBy(*SERIES_KEYS).orderBy("chunk")).alias("chunk_prev"),
    )
    prev = F.coalesce(F.col("in_prev"), F.col("chunk_prev"))
    return (
        s.join(link, [*SERIES_KEYS, "chunk"])
        .select(*SERIES_KEYS, "ts", "value", prev.ts.alias("prev_ts"), prev.value.alias("prev_value"))
    )


def _step_increase(value, prev_value):
    """Increase from the previous sample, counting a drop as a reset to zero."""
    return F.when(value < prev_value, value).otherwise(value - prev_value)


def range_stats(samples: DataFrame, grid_end_micros: int, range_seconds: int = RANGE_SECONDS,
                step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Per series and grid minute t whose range (t - range, t] holds a sample: count, first/last sample,
    increase over consecutive pairs inside the range and the last in-range pair.

    ``samples`` are deduplicated; ``prev_ts``/``prev_value`` columns are used when present.
    """
    if "prev_ts" not in samples.columns:
        samples = samples.withColumn("prev_ts", F.lit(None).cast("timestamp")) \
            .withColumn("prev_value", F.lit(None).cast("double"))
    rng = range_seconds * 1_000_000
    step = step_seconds * 1_000_000
    k_max = -(-range_seconds // step_seconds)
    us = F.unix_micros("ts")
    exploded = (
        samples.select(
            *SERIES_KEYS, "ts", "value", "prev_ts", "prev_value", us.alias("us"),
            F.explode(F.sequence(F.lit(0), F.lit(k_max - 1))).alias("k"),
        )
        .withColumn("t", ceil_minute_micros(F.col("us")) + F.col("k") * F.lit(step))
        .filter((F.col("t") < F.col("us") + F.lit(rng)) & (F.col("t") <= F.lit(grid_end_micros)))
    )
    pair_in = F.unix_micros("prev_ts") > F.col("t") - F.lit(rng)
    inc = F.when(pair_in, _step_increase(F.col("value"), F.col("prev_value")))
    return (
        exploded.groupBy(*SERIES_KEYS, "t")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.min("ts").alias("first_ts"), F.min_by("value", "ts").alias("first_value"),
            F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value"),
            F.sum(F.coalesce(inc, F.lit(0.0))).alias("increase"),
            F.max_by(F.struct(F.coalesce(pair_in, F.lit(False)).alias("ok"), "prev_ts", "prev_value"), "ts")
            .alias("last_pair"),
        )
        .withColumn("eval_ts", F.timestamp_micros("t"))
    )


def _grid_end(samples: DataFrame) -> int | None:
    return grid_bounds(samples)[1]


def range_sample_counts(samples: DataFrame) -> DataFrame:
    end = _grid_end(samples)
    stats = range_stats(dedup_samples(samples), end if end is not None else -1)
    return stats.select(*SERIES_KEYS, "eval_ts", "samples", "first_ts", "last_ts")


def counter_samples(samples: DataFrame) -> DataFrame:
    """Deduplicated samples of counter series, each with its previous sample."""
    return with_previous(dedup_samples(samples.filter(is_counter(F.col("metric")))))


def metric_ranges(samples: DataFrame, grid_end_micros: int | None = None) -> DataFrame:
    """``range_stats`` of all series, with previous samples, from one pass over the samples.

    Rates, last values and instant rates all read from this.  A filter on metric or labels put on the result reaches the scan.
    """
    end = grid_end_micros if grid_end_micros is not None else _grid_end(samples)
    return range_stats(with_previous(dedup_samples(samples)), end if end is not None else -1)


def rate_value(range_seconds: int = RANGE_SECONDS) -> Column:
    """Extrapolated per-second rate from the columns of ``range_stats``; NULL for a range with one sample."""
    t = F.col("t") / F.lit(1e6)
    first = F.unix_micros("first_ts") / F.lit(1e6)
    last = F.unix_micros("last_ts") / F.lit(1e6)
    span = last - first
    gap = span / (F.col("samples") - 1)
    ds = first - (t - F.lit(float(range_seconds)))
    de = t - last
    ds = F.when(ds >= gap * 1.1, gap / 2).otherwise(ds)
    de = F.when(de >= gap * 1.1, gap / 2).otherwise(de)
    inc = F.col("increase")
    ds = F.when((inc > 0) & (F.col("first_value") >= 0),
                F.least(ds, span * F.col("first_value") / inc)).otherwise(ds)
    return F.when(F.col("samples") >= 2, inc * (span + ds + de) / span / F.lit(float(range_seconds)))


def rate_from_stats(stats: DataFrame, range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Extrapolated per-second rate of ranges holding at least two samples."""
    return stats.filter(F.col("samples") >= 2).withColumn("rate", rate_value(range_seconds))


def counter_rate_from(samples: DataFrame, grid_end_micros: int) -> DataFrame:
    stats = range_stats(counter_samples(samples), grid_end_micros)
    return rate_from_stats(stats).select(*SERIES_KEYS, "eval_ts", "rate")


def counter_rate(samples: DataFrame) -> DataFrame:
    end = _grid_end(samples)
    return counter_rate_from(samples, end if end is not None else -1)


def irate_from_stats(stats: DataFrame) -> DataFrame:
    """Per-second rate of the last two samples of each range (reset-corrected); ranges with one sample drop out."""
    p = F.col("last_pair")
    dt = (F.unix_micros("last_ts") - F.unix_micros(p.prev_ts)) / F.lit(1e6)
    return stats.filter(p.ok).withColumn("irate", _step_increase(F.col("last_value"), p.prev_value) / dt)


def counter_irate(samples: DataFrame) -> DataFrame:
    end = _grid_end(samples)
    stats = range_stats(counter_samples(samples), end if end is not None else -1)
    return irate_from_stats(stats).select(*SERIES_KEYS, "eval_ts", "irate")


def last_value_from(samples: DataFrame, grid_end_micros: int) -> DataFrame:
    stats = range_stats(dedup_samples(samples), grid_end_micros)
    return stats.select(*SERIES_KEYS, "eval_ts", F.col("last_value").alias("value"),
                        F.col("last_ts").alias("sample_ts"))


def last_value(samples: DataFrame) -> DataFrame:
    end = _grid_end(samples)
    return last_value_from(samples, end if end is not None else -1)


def counter_resets(samples: DataFrame) -> DataFrame:
    s = counter_samples(samples)
    return s.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("prev_value")).alias("resets"),
    )


def stale_series(samples: DataFrame, lookback_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Gaps longer than the lookback between consecutive samples, and a tail gap up to the table's last ts."""
    lb = lookback_seconds * 1_000_000
    max_us = samples.agg(F.max(F.unix_micros("ts"))).first()[0]
    s = with_previous(dedup_samples(samples))
    inner = (
        s.filter(F.unix_micros("ts") - F.unix_micros("prev_ts") > F.lit(lb))
        .select(*SERIES_KEYS, F.col("prev_ts").alias("gap_from"), F.col("ts").alias("gap_to"))
    )
    if max_us is None:
        return inner.withColumn("gap_seconds", F.lit(None).cast("bigint"))
    tail = (
        s.groupBy(*SERIES_KEYS).agg(F.max("ts").alias("gap_from"))
        .filter(F.lit(max_us) - F.unix_micros("gap_from") > F.lit(lb))
        .withColumn("gap_to", F.lit(None).cast("timestamp"))
    )
    end_us = F.coalesce(F.unix_micros("gap_to"), F.lit(max_us))
    return inner.unionByName(tail).withColumn(
        "gap_seconds", F.floor((end_us - F.unix_micros("gap_from")) / F.lit(1_000_000)).cast("bigint"))


def late_sample_audit(samples: DataFrame, lateness_seconds: int = 600, chunk_seconds: int = 60) -> DataFrame:
    """Rows whose ts is more than ``lateness_seconds`` behind the largest ts of all rows received strictly earlier.

    The running maximum is computed per arrival chunk: a prefix maximum over chunk summaries (one row per
    chunk) plus a running maximum inside the row's own chunk, so no window covers the whole table.
    """
    us = F.unix_micros("received_at")
    c = samples.withColumn("rus", us).withColumn(
        "chunk", F.floor(F.col("rus") / F.lit(chunk_seconds * 1_000_000)))
    per_chunk = c.groupBy("chunk").agg(F.max("ts").alias("chunk_max"))
    prefix = per_chunk.select(
        "chunk",
        F.max("chunk_max").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"))
    inside = F.max("ts").over(
        Window.partitionBy("chunk").orderBy("rus").rangeBetween(Window.unboundedPreceding, -1))
    front = F.greatest(F.col("before"), F.col("inside"))
    lag_s = (F.unix_micros("front") - F.unix_micros("ts")) / F.lit(1e6)
    return (
        c.withColumn("inside", inside)
        .join(prefix, "chunk")
        .withColumn("front", front)
        .withColumn("lag_seconds", lag_s)
        .filter(F.col("lag_seconds") > lateness_seconds)
        .select(*SERIES_KEYS, "ts", "received_at", "lag_seconds")
    )


# Reference SQL (DuckDB) for the series selection.
SELECT_SERIES_SQL = """
SELECT * FROM metric_samples
WHERE metric = 'process_cpu_seconds_total' AND regexp_full_match(labels.job, 'mysql|mongodb')
"""
