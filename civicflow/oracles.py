"""DuckDB SQL stating what deterministic queries return, keyed by query name.

Each statement lives beside the code of its query; this module only collects them.  The tables are expected as
views under their own names; the statements use each query's default parameters.
"""

from civicflow.operators import anomalies, cleaning, profile, replica, series, trends

ORACLE_SQL: dict[str, str] = {
    "request_range_profile": profile.REQUEST_RANGE_PROFILE_SQL,
    "hourly_histogram": profile.HOURLY_HISTOGRAM_SQL,
    "borough_counts": profile.BOROUGH_COUNTS_SQL,
    "document_borough_counts": profile.DOCUMENT_BOROUGH_COUNTS_SQL,
    "anomaly_breakdown": profile.ANOMALY_BREAKDOWN_SQL,
    "recent_requests": profile.RECENT_REQUESTS_SQL,
    "reconcile_window": profile.RECONCILE_WINDOW_SQL,
    "reconcile_by_year": profile.RECONCILE_BY_YEAR_SQL,
    "validate_consistency": profile.VALIDATE_CONSISTENCY_SQL,
    "complaint_trends": trends.COMPLAINT_TRENDS_SQL,
    "open_backlog": trends.OPEN_BACKLOG_SQL,
    "missing_location": anomalies.MISSING_LOCATION_SQL,
    "long_open_case": anomalies.LONG_OPEN_CASE_SQL,
    "anomaly_rule_flags": anomalies.ANOMALY_RULE_FLAGS_SQL,
    "anomaly_flags_all_reasons": anomalies.ANOMALY_FLAGS_ALL_REASONS_SQL,
    "location_features": anomalies.LOCATION_FEATURES_SQL,
    "save_anomalies": anomalies.SAVE_ANOMALIES_SQL,
    "to_documents": replica.TO_DOCUMENTS_SQL,
    "window_extract": replica.WINDOW_EXTRACT_SQL,
    "upsert_outcome": replica.UPSERT_OUTCOME_SQL,
    "replica_key_diff": replica.REPLICA_KEY_DIFF_SQL,
    "upsert_documents": replica.UPSERT_DOCUMENTS_SQL,
    "select_series": series.SELECT_SERIES_SQL,
    "clean_requests": cleaning.CLEAN_REQUESTS_SQL,
    "cleaning_stats": cleaning.CLEANING_STATS_SQL,
    "rejected_rows": cleaning.REJECTED_ROWS_SQL,
    "parse_request_times": cleaning.PARSE_REQUEST_TIMES_SQL,
    "drop_missing_required": cleaning.DROP_MISSING_REQUIRED_SQL,
    "dedup_keep_last": cleaning.DEDUP_KEEP_LAST_SQL,
    "bounds_filter": cleaning.BOUNDS_FILTER_SQL,
    "coerce_coordinates": cleaning.COERCE_COORDINATES_SQL,
}
