"""The whole flow: ingest every delivery, replicate every loaded year, reconcile the copies per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.profile import counts_by_year
from civicflow.plans.ingest import ingest_all_exports
from civicflow.plans.sync import sync_years
from civicflow.sources.store import SnapshotStore


def end_to_end_refresh(store: SnapshotStore, rows: DataFrame, files: DataFrame) -> tuple[DataFrame, dict]:
    report = {"ingest": ingest_all_exports(store, rows, files)}
    stored = store.read("service_requests")
    years = sorted(r[0] for r in stored.select(F.year("created_date")).distinct().collect() if r[0] is not None)
    report["sync"] = sync_years(store, years)
    per_year = counts_by_year(store.read("service_requests"), store.read("replica_docs")).select(
        F.col("year").cast("int").alias("year"), "source_count", "replica_count",
        (F.col("replica_count") - F.col("source_count")).alias("difference"))
    return per_year, report
