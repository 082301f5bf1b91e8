"""The anomaly job: rule flags plus Isolation Forest outliers, upserted into the anomaly table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicflow.operators.anomalies import (
    DEFAULT_AS_OF, anomaly_rule_flags, combine_flags, location_features, save_anomalies,
)
from civicflow.operators.isolation_forest import location_outlier, materialize
from civicflow.sources.store import SnapshotStore


def detect_anomalies(stored: DataFrame, as_of: str = DEFAULT_AS_OF, seed: int = 42,
                     contamination: float = 0.3) -> DataFrame:
    """One row per flagged key: missing_location, then long_open_case, then location_outlier."""
    result = location_outlier(location_features(stored), contamination=contamination, seed=seed)
    rules = anomaly_rule_flags(stored, as_of)
    return combine_flags(rules, result.scores, stored)


def run_anomaly_job(store: SnapshotStore, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Detect, then upsert the flags into ``anomaly_flags`` (old flags are never deleted)."""
    flags = materialize(detect_anomalies(store.read("service_requests"), as_of, seed))
    if flags.isEmpty():
        return flags
    store.commit({"anomaly_flags": save_anomalies(store.read("anomaly_flags"), flags)},
                 note={"job": "anomalies", "as_of": as_of, "seed": seed})
    return flags
