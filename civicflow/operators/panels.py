"""Dashboard panels over the metric samples, one DataFrame per panel.

Panels read ``metric_ranges``, which holds what the last five minutes of every series say at each minute, and so cost no pass over the
samples of their own.  Where several series have the same labels shown, a gauge panel keeps the latest sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.series import anchored, label
from civicflow.operators.isolation_forest import materialize
from civicflow.operators.series import irate_from_stats, metric_ranges, rate_from_stats

STORE_JOBS = "mysql|mongodb"


# All metrics that some panel shows.
SHOWN = (
    "node_cpu_seconds_total", "node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes", "process_cpu_seconds_total",
    "process_resident_memory_bytes", "mysql_global_status_queries", "mongodb_op_counters_total", "sync_mismatch_count",
    "sync_source_row_count", "sync_replica_doc_count", "mysql_global_status_threads_connected", "node_disk_read_bytes_total",
    "node_disk_written_bytes_total", "sync_status",
)


def _is(*metrics: str) -> Column:
    return F.col("metric").isin(*metrics)


def _of_stores() -> Column:
    return label("job").rlike(anchored(STORE_JOBS))


def _last(ranges: DataFrame, *keys: Column) -> DataFrame:
    """(keys, eval_ts, value): the latest value of each key's series."""
    latest = F.max_by("last_value", F.struct("last_ts", "last_value"))
    return ranges.groupBy(*keys, "eval_ts").agg(latest.alias("value"))


def system_cpu_percent(ranges: DataFrame) -> DataFrame:
    idle = irate_from_stats(ranges.where(_is("node_cpu_seconds_total") & (label("mode") == "idle")))
    return idle.groupBy("eval_ts").agg((F.lit(100.0) - F.avg("irate") * 100).alias("cpu_percent"))


def system_memory_percent(ranges: DataFrame) -> DataFrame:
    def gauge(name: str) -> Column:
        return F.max(F.when(_is(name), F.col("last_value")))

    total, free = "node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes"
    both = ranges.where(_is(total, free)).groupBy("labels", "eval_ts").agg(gauge(total).alias("total"), gauge(free).alias("free"))
    return both.where("total <> 0 AND free IS NOT NULL").select(
        label("instance").alias("instance"), "eval_ts", ((F.col("total") - F.col("free")) / F.col("total") * 100).alias("memory_percent"))


def store_cpu_percent(ranges: DataFrame) -> DataFrame:
    r = rate_from_stats(ranges.where(_is("process_cpu_seconds_total") & _of_stores()))
    return r.select(label("job").alias("job"), label("instance").alias("instance"), "eval_ts", (F.col("rate") * 100).alias("cpu_percent"))


def store_memory_mib(ranges: DataFrame) -> DataFrame:
    v = _last(ranges.where(_is("process_resident_memory_bytes") & _of_stores()), label("job").alias("job"), label("instance").alias("instance"))
    return v.select("job", "instance", "eval_ts", (F.col("value") / 1024 / 1024).alias("memory_mib"))


def db_queries_per_second(ranges: DataFrame) -> DataFrame:
    r = rate_from_stats(ranges.where(_is("mysql_global_status_queries")))
    return r.select(label("instance").alias("instance"), "eval_ts", F.col("rate").alias("queries_per_second"))


def doc_ops_per_second(ranges: DataFrame) -> DataFrame:
    r = rate_from_stats(ranges.where(_is("mongodb_op_counters_total")))
    return r.select(label("instance").alias("instance"), label("type").alias("type"), "eval_ts", F.col("rate").alias("ops_per_second"))


def sync_mismatch_status(ranges: DataFrame) -> DataFrame:
    v = _last(ranges.where(_is("sync_mismatch_count")), label("instance").alias("instance"))
    return v.select("instance", "eval_ts", F.col("value").alias("mismatch"), F.when(F.col("value") < 1, "green").otherwise("red").alias("color"))


def store_count_panels(ranges: DataFrame) -> DataFrame:
    v = _last(ranges.where(_is("sync_source_row_count", "sync_replica_doc_count")), F.col("metric"), label("instance").alias("instance"))
    return v.select("metric", "instance", "eval_ts", "value")


def db_connections(ranges: DataFrame) -> DataFrame:
    v = _last(ranges.where(_is("mysql_global_status_threads_connected")), label("instance").alias("instance"))
    return v.select("instance", "eval_ts", F.col("value").alias("connections"))


def disk_io_rates(ranges: DataFrame) -> DataFrame:
    r = rate_from_stats(ranges.where(_is("node_disk_read_bytes_total", "node_disk_written_bytes_total")))
    direction = F.when(_is("node_disk_read_bytes_total"), "read").otherwise("write")
    return r.select(label("instance").alias("instance"), label("device").alias("device"), direction.alias("direction"), "eval_ts",
                    F.col("rate").alias("bytes_per_second"))


def sync_status_indicator(ranges: DataFrame) -> DataFrame:
    v = _last(ranges.where(_is("sync_status")), label("instance").alias("instance"))
    return v.select("instance", "eval_ts", "value", (F.col("value") == 1).alias("in_sync"))


def metric_dashboard(samples: DataFrame) -> DataFrame:
    """All panels as one long table: panel, job, instance, detail (cpu mode, op type, device...), minute, value."""
    ranges = materialize(metric_ranges(samples.where(_is(*SHOWN))))
    parts = [
        system_cpu_percent(ranges).select(
            F.lit("system_cpu_percent").alias("panel"), F.lit(None).cast("string").alias("job"),
            F.lit(None).cast("string").alias("instance"), F.lit(None).cast("string").alias("detail"),
            "eval_ts", F.col("cpu_percent").alias("value")),
        system_memory_percent(ranges).select(
            F.lit("system_memory_percent").alias("panel"), F.lit("node").alias("job"), "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", F.col("memory_percent").alias("value")),
        store_cpu_percent(ranges).select(
            F.concat(F.col("job"), F.lit("_cpu_percent")).alias("panel"), "job", "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", F.col("cpu_percent").alias("value")),
        store_memory_mib(ranges).select(
            F.concat(F.col("job"), F.lit("_memory_mib")).alias("panel"), "job", "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", F.col("memory_mib").alias("value")),
        db_queries_per_second(ranges).select(
            F.lit("db_queries_per_second").alias("panel"), F.lit("mysql").alias("job"), "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", F.col("queries_per_second").alias("value")),
        doc_ops_per_second(ranges).select(
            F.lit("doc_ops_per_second").alias("panel"), F.lit("mongodb").alias("job"), "instance",
            F.col("type").alias("detail"), "eval_ts", F.col("ops_per_second").alias("value")),
        sync_mismatch_status(ranges).select(
            F.lit("sync_mismatch_status").alias("panel"), F.lit(None).cast("string").alias("job"), "instance",
            F.col("color").alias("detail"), "eval_ts", F.col("mismatch").alias("value")),
        store_count_panels(ranges).select(
            F.col("metric").alias("panel"), F.lit(None).cast("string").alias("job"), "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", "value"),
        db_connections(ranges).select(
            F.lit("db_connections").alias("panel"), F.lit("mysql").alias("job"), "instance",
            F.lit(None).cast("string").alias("detail"), "eval_ts", F.col("connections").alias("value")),
        disk_io_rates(ranges).select(
            F.lit("disk_io_rates").alias("panel"), F.lit("node").alias("job"), "instance",
            F.concat_ws(":", "device", "direction").alias("detail"), "eval_ts",
            F.col("bytes_per_second").alias("value")),
        sync_status_indicator(ranges).select(
            F.lit("sync_status_indicator").alias("panel"), F.lit(None).cast("string").alias("job"), "instance",
            F.col("in_sync").cast("string").alias("detail"), "eval_ts", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
