"""Loading deliveries and publishing them to the document copy, file after file, as one job.

Each file is loaded, then the year in its name is replicated from the table as it then stands.  A loop would rewrite both
tables for every file; here the versions of all requests are worked out once, and each sync picks those that were
current at its place in load order.  Both tables and both logs are committed together, so a run that dies leaves all four as
they were, and a rerun starts with the same files.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.history import count_synced, document_spans, merge_unchanged, version_spans
from civicflow.operators.isolation_forest import materialize
from civicflow.plans.ingest import decide, new_log_rows, prepare, read_deliveries
from civicflow.plans.sync import _attempt_rows
from civicflow.schemas import DOCUMENT_COLUMNS, INGESTION_LOG_SCHEMA, REQUEST_COLUMNS, SYNC_LOG_SCHEMA
from civicflow.sources.store import SnapshotStore

log = logging.getLogger(__name__)


def write_request_history(store: SnapshotStore, rows: DataFrame, files: DataFrame) -> dict:
    """Commit ``request_history``: one row for each version of a request over the loads of all deliveries.

    Rejected and skipped deliveries begin and end nothing; the stored table itself is left as it is.
    """
    plan, cleaned = prepare(rows, files, store.read("ingestion_log"))
    report = decide(plan)
    loads = plan.where("action = 'load'")
    spans = merge_unchanged(version_spans(store.read("service_requests"), cleaned, loads))
    for end, name, time_name in (("from_rank", "from_file", "valid_from"), ("to_rank", "to_file", "valid_to")):
        spans = spans.join(loads.select(F.col("load_rank").alias(end), F.col("file_path").alias(name), F.col("received_at").alias(time_name)), end, "left")
    store.commit({"request_history": spans.select(*REQUEST_COLUMNS, "from_file", "valid_from", "to_file", "valid_to")}, note={"job": "history"})
    plan.unpersist()
    return report


def publish_csv_exports(store: SnapshotStore, files: DataFrame, year_without_name: int) -> dict:
    """Load each delivered CSV file in load order and replicate the year in its name right after it.

    A rejected file changes nothing and replicates nothing; one whose name is logged is still replicated.  Files without a year
    in their name replicate ``year_without_name``.
    """
    started, now = time.time(), dt.datetime.now(dt.timezone.utc)
    rows, faults = read_deliveries(files)
    ingestion_log = store.read("ingestion_log")
    plan, cleaned = prepare(rows, files.drop("content"), ingestion_log, faults=faults)
    report = decide(plan)
    spans = materialize(version_spans(store.read("service_requests"), cleaned, plan.where("action = 'load'")))
    syncs = plan.where("action <> 'rejected'").select("load_rank", F.coalesce("year", F.lit(year_without_name)).alias("year"))
    documents = materialize(document_spans(store.read("replica_docs"), spans, syncs))

    # One row for each file reaches the driver, as in the logs themselves.
    counts = (syncs.join(count_synced(spans, syncs).withColumnRenamed("n", "requests"), "load_rank", "left")
              .join(count_synced(documents, syncs).withColumnRenamed("n", "documents"), "load_rank", "left")
              .fillna(0).orderBy("load_rank").collect())
    for r in counts:
        if r["requests"] != r["documents"]:
            log.warning("window %d differs after sync: %d requests, %d documents", r["year"], r["requests"], r["documents"])

    def loaded() -> DataFrame:
        return ingestion_log.select(*INGESTION_LOG_SCHEMA.fieldNames()).unionByName(new_log_rows(plan, cleaned, time.time() - started))

    def synced() -> DataFrame:
        """One finished attempt for each file; the time of the run is shared out evenly."""
        done = dt.datetime.now(dt.timezone.utc)
        attempts = [{"_id": uuid.uuid4().hex[:24], "window_start": f"{r['year']:04d}-01-01", "window_end": f"{r['year'] + 1:04d}-01-01",
                     "status": "success" if r["requests"] else "no_data", "rows_synced": r["requests"], "started_at": now,
                     "duration_seconds": round((time.time() - started) / len(counts), 2), "synced_at": done} for r in counts]
        return store.read("sync_log").select(*SYNC_LOG_SCHEMA.fieldNames()).unionByName(_attempt_rows(store.spark, attempts))

    version = store.commit({
        "service_requests": spans.where("to_rank IS NULL").select(*REQUEST_COLUMNS), "ingestion_log": loaded,
        "replica_docs": documents.where("to_rank IS NULL").select(*DOCUMENT_COLUMNS), "sync_log": synced},
        note={"job": "publish", "loaded": report["loaded"]})
    plan.unpersist()
    return report | {"version": version, "syncs": [r.asDict() for r in counts]}
