"""The consistency monitor as a stream: stored rows and replica documents are counted as they arrive, and each
check publishes five gauges as metric samples.  A clock stream beside the two makes a check due at every interval, also
while nothing arrives.  A failed check is logged and the monitor goes on."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.schemas import DOCUMENT_SCHEMA, LABEL_NAMES, METRIC_SAMPLE_SCHEMA, REQUEST_SCHEMA

log = logging.getLogger(__name__)

GAUGES = ("sync_source_row_count", "sync_replica_doc_count", "sync_mismatch_count", "sync_status",
          "sync_last_check_timestamp")


def gauge_rows(counts: DataFrame, instance: str, check_time: float) -> DataFrame:
    """Five metric samples from the per-side counts of one check."""
    c = counts.groupBy().pivot("side", ["source", "replica"]).agg(F.first("count"))
    src = F.coalesce(F.col("source"), F.lit(0)).cast("double")
    rep = F.coalesce(F.col("replica"), F.lit(0)).cast("double")
    mismatch = F.abs(src - rep)
    values = F.array(
        *[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in zip(GAUGES, [
            src, rep, mismatch, F.when(mismatch == 0, 1.0).otherwise(0.0), F.lit(check_time)])])
    labels = F.struct(*[F.lit({"job": "sync-metrics", "instance": instance}.get(n)).cast("string").alias(n)
                        for n in LABEL_NAMES])
    now = F.lit(check_time).cast("timestamp")
    return c.select(F.explode(values).alias("g")).select(
        "g.metric", labels.alias("labels"), now.alias("ts"), "g.value", now.alias("received_at"))


def start_consistency_monitor(spark, stored_dir: str, replica_dir: str, metrics_dir: str, checkpoint: str,
                              instance: str = "consistency-monitor", interval: str = "30 seconds",
                              available_now: bool = False) -> StreamingQuery:
    src = spark.readStream.schema(REQUEST_SCHEMA).parquet(stored_dir).select(F.lit("source").alias("side"))
    rep = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(replica_dir).select(F.lit("replica").alias("side"))
    sides = src.unionByName(rep)
    if not available_now:
        sides = sides.unionByName(spark.readStream.format("rate").load().select(F.lit("clock").alias("side")))
    counts = sides.groupBy("side").count()

    def check(batch: DataFrame, epoch_id: int) -> None:
        # A row for each side.  The counts must be taken in every batch, also in one that can't be published, to keep the stream's state.
        now = spark.createDataFrame(batch.collect(), batch.schema)
        try:
            gauge_rows(now, instance, time.time()).write.mode("append").parquet(metrics_dir)
        except Exception:
            log.exception("consistency check %d failed; the monitor goes on", epoch_id)

    w = (counts.writeStream.outputMode("complete").foreachBatch(check)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def latest_gauges(spark, metrics_dir: str) -> DataFrame:
    """One row: the five gauges of the latest check."""
    m = spark.read.schema(METRIC_SAMPLE_SCHEMA).parquet(metrics_dir)
    last = m.agg(F.max("ts").alias("ts"))
    row = m.join(last, "ts").groupBy().pivot("metric", list(GAUGES)).agg(F.max("value"))
    return row.select(
        F.col("sync_source_row_count").cast("bigint").alias("source_row_count"),
        F.col("sync_replica_doc_count").cast("bigint").alias("replica_doc_count"),
        F.col("sync_mismatch_count").cast("bigint").alias("mismatch_count"),
        F.col("sync_status").cast("int").alias("sync_status"),
        F.col("sync_last_check_timestamp").alias("last_check_timestamp"),
    )
