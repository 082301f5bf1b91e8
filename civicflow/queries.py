"""Every job of the library as a function of (spark, data_dir) over the tables of one data folder.

``data_dir`` holds one Parquet table per name (``export_files``, ``request_rows``, ``service_requests``,
``replica_docs``, ``ingestion_log``, ``sync_log``, ``metric_samples``, ``anomaly_flags``, ``csv_exports``).  Read-only queries
return a lazy DataFrame.  Jobs that change tables (ingest, sync, anomaly upsert, quarantine) commit to a fresh
snapshot store under the cluster's shared folder, seeded with the data folder's tables, and return the
resulting table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import anomalies, cleaning, panels, profile, replica, screening, series, trends
from civicflow.operators import isolation_forest as iforest
from civicflow.plans import anomaly as anomaly_plan
from civicflow.plans import publish as publish_plan
from civicflow.plans import refresh as refresh_plan
from civicflow.schemas import REQUEST_COLUMNS
from civicflow.session import configure, run_folder
from civicflow.sources import json_documents
from civicflow.sources.csv_files import parse_csv_files
from civicflow.sources.store import SnapshotStore
from civicflow.sources.tables import TABLES, Tables, table_path

log = logging.getLogger(__name__)

AS_OF = anomalies.DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


def open_store(spark: SparkSession, data_dir: str, job: str) -> SnapshotStore:
    """A new snapshot store for one run, seeded (read-only) with the data folder's tables."""
    configure(spark)
    return SnapshotStore(spark, run_folder(spark, job), seeds={n: table_path(data_dir, n) for n in TABLES})


def parse_request_times(spark, data_dir):
    return cleaning.parse_request_times(_t(spark, data_dir).request_rows)


def coerce_coordinates(spark, data_dir):
    return cleaning.coerce_coordinates(_t(spark, data_dir).request_rows)


def drop_missing_required(spark, data_dir):
    return cleaning.drop_missing_required(_t(spark, data_dir).request_rows)


def dedup_keep_last(spark, data_dir):
    return cleaning.dedup_keep_last(_t(spark, data_dir).request_rows)


def impute_borough(spark, data_dir):
    return cleaning.impute_borough(_t(spark, data_dir).request_rows)


def bounds_filter(spark, data_dir):
    return cleaning.bounds_filter(_t(spark, data_dir).request_rows)


def clean_requests(spark, data_dir):
    return cleaning.clean_requests(_t(spark, data_dir).request_rows)


def cleaning_stats(spark, data_dir):
    return cleaning.cleaning_stats(_t(spark, data_dir).request_rows)


def rejected_rows(spark, data_dir):
    """Quarantine: rejected lines are committed to the run's ``rejected_rows`` table and read back."""
    store = open_store(spark, data_dir, "quarantine")
    store.commit({"rejected_rows": cleaning.rejected_rows(store.read("request_rows"))},
                 note={"job": "quarantine"})
    return store.read("rejected_rows")


def constraint_violations(spark, data_dir):
    return cleaning.constraint_violations(_t(spark, data_dir).request_rows)


def request_history(spark, data_dir):
    """Every version of every request over the loads of all export files, and which deliveries began and ended it."""
    store = open_store(spark, data_dir, "history")
    publish_plan.write_request_history(store, store.read("request_rows"), store.read("export_files"))
    return store.read("request_history")


def publish_csv_exports(spark, data_dir, as_of: str = AS_OF):
    """The document copy after loading each CSV file and replicating the year in its name."""
    store = open_store(spark, data_dir, "publish-csv")
    publish_plan.publish_csv_exports(store, store.read("csv_exports"), int(as_of[:4]))
    return store.read("replica_docs")


# --- profiles of the stored table -----------------------------------------------------------------------
def request_range_profile(spark, data_dir):
    return profile.request_range_profile(_t(spark, data_dir).service_requests)


def hourly_histogram(spark, data_dir):
    return profile.hourly_histogram(_t(spark, data_dir).service_requests)


def borough_counts(spark, data_dir):
    return profile.borough_counts(_t(spark, data_dir).service_requests)


def document_borough_counts(spark, data_dir):
    return profile.document_borough_counts(_t(spark, data_dir).replica_docs)


def recent_requests(spark, data_dir, as_of: str = "2025-01-01 00:00:00"):
    return profile.recent_requests(_t(spark, data_dir).service_requests, as_of)


def anomaly_breakdown(spark, data_dir):
    return profile.anomaly_breakdown(_t(spark, data_dir).anomaly_flags)


def complaint_trends(spark, data_dir):
    return trends.complaint_trends(_t(spark, data_dir).service_requests)


def open_backlog(spark, data_dir, as_of: str = AS_OF):
    return trends.open_backlog(_t(spark, data_dir).service_requests, as_of)


# --- replica ----------------------------------------------------------------------------------------------
def window_extract(spark, data_dir, year: int = 2023, cap=None):
    return replica.window_extract(_t(spark, data_dir).service_requests, year, cap)


def to_documents(spark, data_dir):
    return replica.to_documents(_t(spark, data_dir).service_requests)


def upsert_documents(spark, data_dir):
    """The merged replica is committed as a new version, so a failed write leaves the old one as it was."""
    store = open_store(spark, data_dir, "upsert-documents")
    incoming = replica.to_documents(store.read("service_requests"))
    store.commit({"replica_docs": replica.upsert_documents(store.read("replica_docs"), incoming)}, note={"job": "upsert documents"})
    return store.read("replica_docs")


def document_backup(spark, data_dir):
    """The document copy, restored from its backup; lines that can't be restored go to the run's ``unusable_lines`` table."""
    store = open_store(spark, data_dir, "backup")
    docs, folder = store.read("replica_docs"), f"{store.root}/backup"
    json_documents.write_documents(docs, folder)
    lines = json_documents.read_lines(spark, folder)
    store.commit({"restored": json_documents.usable_documents(lines), "unusable_lines": json_documents.unusable_lines(lines)}, note={"job": "backup"})
    before, after = docs.count(), store.read("restored").count()
    if before != after:
        log.warning("backup restored %d of %d documents", after, before)
    return store.read("restored")


def upsert_outcome(spark, data_dir):
    t = _t(spark, data_dir)
    return replica.upsert_outcome(t.replica_docs, replica.to_documents(t.service_requests))


def replica_key_diff(spark, data_dir):
    t = _t(spark, data_dir)
    return replica.replica_key_diff(t.service_requests, t.replica_docs)


def reconcile_window(spark, data_dir, year: int = 2022):
    """One row that compares a year's counts; a difference is also logged as a warning."""
    t = _t(spark, data_dir)
    result = profile.reconcile_window(t.service_requests, t.replica_docs, year)
    row = result.first()
    if not row["matches"]:
        log.warning("window %d differs between table and replica: %s", year, row.asDict())
    return spark.createDataFrame([row], result.schema)


def reconcile_by_year(spark, data_dir):
    t = _t(spark, data_dir)
    return profile.reconcile_by_year(t.service_requests, t.replica_docs)


def validate_consistency(spark, data_dir):
    t = _t(spark, data_dir)
    return profile.validate_consistency(t.service_requests, t.replica_docs)


def end_to_end_refresh(spark, data_dir):
    store = open_store(spark, data_dir, "refresh")
    per_year, _ = refresh_plan.end_to_end_refresh(store, store.read("request_rows"), store.read("export_files"))
    return per_year


# --- anomalies --------------------------------------------------------------------------------------------
def missing_location(spark, data_dir):
    return anomalies.missing_location(_t(spark, data_dir).service_requests)


def long_open_case(spark, data_dir, as_of: str = AS_OF):
    return anomalies.long_open_case(_t(spark, data_dir).service_requests, as_of)


def anomaly_rule_flags(spark, data_dir, as_of: str = AS_OF):
    return anomalies.anomaly_rule_flags(_t(spark, data_dir).service_requests, as_of)


def anomaly_flags_all_reasons(spark, data_dir, as_of: str = AS_OF):
    return anomalies.anomaly_flags_all_reasons(_t(spark, data_dir).service_requests, as_of)


def location_features(spark, data_dir):
    return anomalies.location_features(_t(spark, data_dir).service_requests)


def location_outlier(spark, data_dir, seed: int = 42):
    stored = _t(spark, data_dir).service_requests
    return iforest.location_outlier(anomalies.location_features(stored), seed=seed).scores


def outlier_score_cutoff(spark, data_dir, seed: int = 42):
    stored = _t(spark, data_dir).service_requests
    feats = anomalies.location_features(stored)
    model = iforest.fit(feats, "unique_key", ["feature_lat", "feature_lon"], seed=seed)
    scores = iforest.materialize(iforest.score(feats, model, "unique_key", ["feature_lat", "feature_lon"]))
    return iforest.approximate_cutoff(scores)


def save_anomalies(spark, data_dir, as_of: str = AS_OF):
    store = open_store(spark, data_dir, "save-anomalies")
    flags = anomalies.anomaly_rule_flags(store.read("service_requests"), as_of)
    if not flags.isEmpty():
        store.commit({"anomaly_flags": anomalies.save_anomalies(store.read("anomaly_flags"), flags)},
                     note={"job": "save_anomalies", "as_of": as_of})
    return store.read("anomaly_flags")


def detect_anomalies(spark, data_dir, as_of: str = AS_OF, seed: int = 42):
    store = open_store(spark, data_dir, "anomalies")
    return anomaly_plan.run_anomaly_job(store, as_of, seed)


def screen_csv_exports(spark, data_dir, as_of: str = AS_OF, seed: int = 42):
    """Anomalous requests of each delivered CSV file; detectors that a file has no columns for are logged."""
    parsed = iforest.materialize(parse_csv_files(_t(spark, data_dir).csv_exports))
    for row in screening.skipped_detectors(parsed).collect():
        log.warning("file %s screened without %s", row["file_path"], ", ".join(row["skipped"]))
    return screening.screen_csv_files(parsed, as_of, seed)


# --- metric series ----------------------------------------------------------------------------------------
def select_series(spark, data_dir):
    return series.select_series(_t(spark, data_dir).metric_samples)


def range_sample_counts(spark, data_dir):
    return series.range_sample_counts(_t(spark, data_dir).metric_samples)


def counter_rate(spark, data_dir):
    return series.counter_rate(_t(spark, data_dir).metric_samples)


def counter_irate(spark, data_dir):
    return series.counter_irate(_t(spark, data_dir).metric_samples)


def last_value(spark, data_dir):
    return series.last_value(_t(spark, data_dir).metric_samples)


def counter_resets(spark, data_dir):
    return series.counter_resets(_t(spark, data_dir).metric_samples)


def stale_series(spark, data_dir):
    return series.stale_series(_t(spark, data_dir).metric_samples)


def late_sample_audit(spark, data_dir):
    return series.late_sample_audit(_t(spark, data_dir).metric_samples)


def system_cpu_percent(spark, data_dir):
    return panels.system_cpu_percent(series.metric_ranges(_t(spark, data_dir).metric_samples))


def system_memory_percent(spark, data_dir):
    return panels.system_memory_percent(series.metric_ranges(_t(spark, data_dir).metric_samples))


def store_cpu_percent(spark, data_dir):
    return panels.store_cpu_percent(series.metric_ranges(_t(spark, data_dir).metric_samples))


def store_memory_mib(spark, data_dir):
    return panels.store_memory_mib(series.metric_ranges(_t(spark, data_dir).metric_samples))


def db_queries_per_second(spark, data_dir):
    return panels.db_queries_per_second(series.metric_ranges(_t(spark, data_dir).metric_samples))


def doc_ops_per_second(spark, data_dir):
    return panels.doc_ops_per_second(series.metric_ranges(_t(spark, data_dir).metric_samples))


def sync_mismatch_status(spark, data_dir):
    return panels.sync_mismatch_status(series.metric_ranges(_t(spark, data_dir).metric_samples))


def store_count_panels(spark, data_dir):
    return panels.store_count_panels(series.metric_ranges(_t(spark, data_dir).metric_samples))


def db_connections(spark, data_dir):
    return panels.db_connections(series.metric_ranges(_t(spark, data_dir).metric_samples))


def disk_io_rates(spark, data_dir):
    return panels.disk_io_rates(series.metric_ranges(_t(spark, data_dir).metric_samples))


def sync_status_indicator(spark, data_dir):
    return panels.sync_status_indicator(series.metric_ranges(_t(spark, data_dir).metric_samples))


def metric_dashboard(spark, data_dir):
    return panels.metric_dashboard(_t(spark, data_dir).metric_samples)


