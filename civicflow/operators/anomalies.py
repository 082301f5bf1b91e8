"""Rule-based anomaly flags on the stored request table, and the keyed upsert into the anomaly table.

Stored keys are unique, so choosing one reason per key by priority is a column expression, not a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.merge import upsert_by_key
from civicflow.schemas import ANOMALY_COLUMNS

DEFAULT_AS_OF = "2025-03-01 00:00:00"
OPEN_DAYS = 90

# Reasons in priority order: a key flagged by several detectors keeps the first.
REASON_PRIORITY = ("missing_location", "long_open_case", "location_outlier")


def missing_location_cond() -> F.Column:
    return F.col("latitude").isNull() | F.col("longitude").isNull()


def long_open_cond(as_of: str = DEFAULT_AS_OF, days: int = OPEN_DAYS) -> F.Column:
    """Open and created at least ``days + 1`` whole days before ``as_of`` (whole elapsed days exceed ``days``)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days + 1))
    return F.col("closed_date").isNull() & (F.col("created_date") <= cutoff)


def _flag(stored: DataFrame, reason: F.Column) -> DataFrame:
    return stored.select(
        "unique_key", reason.alias("anomaly_reason"), "created_date", "closed_date", "latitude", "longitude")


def missing_location(stored: DataFrame) -> DataFrame:
    return _flag(stored.filter(missing_location_cond()), F.lit("missing_location"))


def long_open_case(stored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _flag(stored.filter(long_open_cond(as_of)), F.lit("long_open_case"))


def anomaly_rule_flags(stored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    reason = (F.when(missing_location_cond(), "missing_location")
              .when(long_open_cond(as_of), "long_open_case"))
    return _flag(stored, reason).filter(F.col("anomaly_reason").isNotNull())


def anomaly_flags_all_reasons(stored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every rule reason a request earns, one row per (request, reason)."""
    reasons = F.filter(
        F.array(F.when(missing_location_cond(), "missing_location"),
                F.when(long_open_cond(as_of), "long_open_case")),
        lambda r: r.isNotNull())
    return _flag(stored, F.explode(reasons))


def location_features(stored: DataFrame) -> DataFrame:
    """The outlier model's input: coordinates as DOUBLE with gaps filled by 0.0; stored values kept beside."""
    return stored.select(
        "unique_key", "latitude", "longitude",
        F.coalesce(F.col("latitude").cast("double"), F.lit(0.0)).alias("feature_lat"),
        F.coalesce(F.col("longitude").cast("double"), F.lit(0.0)).alias("feature_lon"),
    )


def combine_flags(rule_flags: DataFrame, outliers: DataFrame, stored: DataFrame) -> DataFrame:
    """Rule flags plus model outliers whose key no rule flagged (rules take priority)."""
    learned = (
        outliers.filter("is_outlier").select("unique_key")
        .join(rule_flags.select("unique_key"), "unique_key", "left_anti")
        .join(stored, "unique_key")
    )
    return rule_flags.unionByName(_flag(learned, F.lit("location_outlier")))


def save_anomalies(existing: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Upsert new flags by key; flags of keys not newly flagged stay unchanged."""
    return upsert_by_key(existing.select(*ANOMALY_COLUMNS), new_flags.select(*ANOMALY_COLUMNS))


# Reference SQL (DuckDB) for the rule detectors at the default as_of.
MISSING_LOCATION_SQL = """
SELECT unique_key, 'missing_location' AS anomaly_reason, created_date, closed_date, latitude, longitude
FROM service_requests WHERE latitude IS NULL OR longitude IS NULL
"""

LONG_OPEN_CASE_SQL = """
SELECT unique_key, 'long_open_case' AS anomaly_reason, created_date, closed_date, latitude, longitude
FROM service_requests
WHERE closed_date IS NULL AND created_date <= TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 91 DAY
"""

ANOMALY_RULE_FLAGS_SQL = """
SELECT unique_key,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_location' ELSE 'long_open_case' END
         AS anomaly_reason,
       created_date, closed_date, latitude, longitude
FROM service_requests
WHERE latitude IS NULL OR longitude IS NULL
   OR (closed_date IS NULL AND created_date <= TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 91 DAY)
"""

ANOMALY_FLAGS_ALL_REASONS_SQL = f"""
SELECT * FROM ({MISSING_LOCATION_SQL}) UNION SELECT * FROM ({LONG_OPEN_CASE_SQL})
"""

LOCATION_FEATURES_SQL = """
SELECT unique_key, latitude, longitude, coalesce(latitude::DOUBLE, 0.0) AS feature_lat,
       coalesce(longitude::DOUBLE, 0.0) AS feature_lon
FROM service_requests
"""

SAVE_ANOMALIES_SQL = f"""
WITH new AS ({ANOMALY_RULE_FLAGS_SQL})
SELECT unique_key, anomaly_reason, created_date, closed_date, latitude, longitude FROM anomaly_flags
WHERE unique_key NOT IN (SELECT unique_key FROM new)
UNION ALL SELECT * FROM new
"""
