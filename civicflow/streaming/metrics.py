"""Metric samples as a stream: deduplicated storage and five-minute counter rates.

Event time is ``ts``; the allowed lateness is a watermark on it.  Ranges (t - 300 s, t] are sliding event-time
windows over ``ts`` shifted back by one microsecond (windows are [start, end)), with the watermark on the
shifted column.  In append mode a range is emitted once, when the watermark passes its end, and never revised.
The samples of one range are few (one series, five minutes), so each window keeps them as a small array and the
rate is computed from it with higher-order functions when the window closes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.series import SERIES_KEYS, is_counter
from civicflow.operators.series import RANGE_SECONDS, STEP_SECONDS, counter_rate_from, rate_from_stats
from civicflow.schemas import METRIC_SAMPLE_SCHEMA
from civicflow.session import stream_settings

log = logging.getLogger(__name__)

LATENESS = "35 minutes"


def read_samples(spark, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(METRIC_SAMPLE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def closed_ranges(samples: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """What ``range_stats`` gives for each series and range, once the watermark has passed the range's end.

    ``closed_at`` carries the watermark on to further stateful steps.
    """
    shifted = (samples.withColumn("ts_key", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
               .withWatermark("ts_key", lateness))
    windows = (
        shifted.groupBy(F.window("ts_key", f"{RANGE_SECONDS} seconds", f"{STEP_SECONDS} seconds"), *SERIES_KEYS)
        .agg(F.collect_list(F.struct("ts", "received_at", F.negative("value").alias("neg"), "value")).alias("pts"))
    )
    # Sort by (ts, received_at, -value) so the first element per ts is the sample that wins deduplication.
    pts = F.array_sort(F.filter(F.col("pts"), lambda p: ~F.isnan(p.value)))
    return (
        windows.select(F.col("window.end").alias("eval_ts"), F.window_time("window").alias("closed_at"), *SERIES_KEYS, pts.alias("p"))
        .withColumn("p", F.expr("filter(p, (x, i) -> i = 0 OR p[i - 1].ts <> x.ts)"))
        .withColumn("samples", F.size("p"))
        .filter(F.col("samples") >= 1)
        .select(
            "eval_ts", "closed_at", *SERIES_KEYS, "samples",
            F.unix_micros("eval_ts").alias("t"),
            F.col("p")[0].ts.alias("first_ts"), F.col("p")[0].value.alias("first_value"),
            F.element_at("p", -1).ts.alias("last_ts"), F.element_at("p", -1).value.alias("last_value"),
            F.expr("IF(size(p) < 2, 0D, aggregate(sequence(1, size(p) - 1), 0D, (acc, i) -> acc + "
                   "IF(p[i].value < p[i - 1].value, p[i].value, p[i].value - p[i - 1].value)))").alias("increase"),
        )
    )


def rate_stream(samples: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per counter series and closed range: the extrapolated rate (as ``counter_rate``)."""
    counters = samples.filter(is_counter(F.col("metric")))
    return rate_from_stats(closed_ranges(counters, lateness)).select(*SERIES_KEYS, "eval_ts", "rate")


def start_rate_stream(spark, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True, lateness: str = LATENESS) -> StreamingQuery:
    rates = rate_stream(read_samples(spark, landing_dir, files_per_batch), lateness)
    w = (rates.writeStream.outputMode("append").format("parquet")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with stream_settings(spark):
        return w.start()


def await_counting_late(query: StreamingQuery, every_seconds: int = 5) -> int:
    """Wait until the stream ends; returns, and logs, how many rows it dropped as later than the allowed lateness.

    Spark remembers the progress of the last hundred batches only, so it is read again and again.
    """
    dropped, ended = {}, False
    while not ended:
        ended = query.awaitTermination(every_seconds)
        for p in query.recentProgress:
            dropped[p["batchId"]] = max(dropped.get(p["batchId"], 0), sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"]))
    total = sum(dropped.values())
    if total:
        log.warning("%d samples came too late and were dropped", total)
    return total


def final_watermark_micros(query: StreamingQuery) -> int | None:
    """The watermark the stream reached, as epoch microseconds."""
    import datetime as dt
    p = query.lastProgress
    wm = (p or {}).get("eventTime", {}).get("watermark") if p else None
    if not wm:
        return None
    t = dt.datetime.strptime(wm, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def close_open_ranges(samples: DataFrame, emitted_before_micros: int | None, grid_end_micros: int) -> DataFrame:
    """At end of input: the ranges the stream has not closed yet (eval_ts past its watermark), computed in batch
    from the samples that can fall in them, with the grid ending at the last sample."""
    lo = emitted_before_micros if emitted_before_micros is not None else -(1 << 62)
    tail = samples.filter(F.unix_micros("ts") > F.lit(lo - RANGE_SECONDS * 1_000_000))
    return counter_rate_from(tail, grid_end_micros).filter(F.unix_micros("eval_ts") > F.lit(lo))


def dedup_stream(samples: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each sample identity (series and ``ts``) once, as its earliest-received row; ties keep the larger value, NaN counting as smallest.

    Identities wait in the state until the allowed lateness has passed them, so a later row can't be earlier and nothing stored is
    ever read again.
    """
    order = F.struct(F.col("received_at"), F.when(F.isnan("value"), F.lit(float("inf"))).otherwise(-F.col("value")))
    return (samples.withWatermark("ts", lateness).groupBy(*SERIES_KEYS, "ts")
            .agg(F.min_by(F.struct("value", "received_at"), order).alias("s"))
            .select(*SERIES_KEYS, "ts", "s.value", "s.received_at"))


def start_sample_dedup(spark, landing_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1,
                       available_now: bool = True, lateness: str = LATENESS) -> StreamingQuery:
    """Append every sample identity once to ``sink_dir``, when it can't change any more."""
    kept = dedup_stream(read_samples(spark, landing_dir, files_per_batch), lateness)
    w = kept.writeStream.outputMode("append").format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    with stream_settings(spark):
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")).start()
