"""Incremental ingest: deliveries arrive as files in a landing folder and are loaded batch by batch.

A delivery may land as any number of files.  Its row in the delivery listing, added once the last of them is there, says
that it is complete.  Both folders are read as streams, but only to learn which deliveries have news: those that are listed
and have rows are then read whole from the landing folder and loaded in load order with the batch ingest, which
commits one snapshot version.  Others wait for their listing or their rows, whichever comes last.

Re-running a batch after a crash is harmless: its deliveries are then logged and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.plans.ingest import load
from civicflow.schemas import LISTING_SCHEMA, RAW_ROW_SCHEMA
from civicflow.sources.store import SnapshotStore


def read_news(spark: SparkSession, landing_dir: str, listing_dir: str) -> DataFrame:
    """The paths of deliveries with new rows or a new entry in the listing, as a stream."""
    rows = spark.readStream.schema(RAW_ROW_SCHEMA).parquet(landing_dir).select("file_path")
    return rows.unionByName(spark.readStream.schema(LISTING_SCHEMA).parquet(listing_dir).select("file_path"))


def start_incremental_ingest(store: SnapshotStore, landing_dir: str, listing_dir: str, checkpoint: str,
                             available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream over a folder of raw rows and a folder with the delivery listing, both Parquet."""
    spark = store.spark

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        news = [r[0] for r in batch.select("file_path").distinct().collect()]
        rows = spark.read.schema(RAW_ROW_SCHEMA).parquet(landing_dir).where(F.col("file_path").isin(*news))
        listing = spark.read.schema(LISTING_SCHEMA).parquet(listing_dir)
        complete = [r[0] for r in listing.join(rows, "file_path", "left_semi").select("file_path").collect()]
        if complete:
            load(store, rows, listing, only=complete)

    w = read_news(spark, landing_dir, listing_dir).writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
