"""Counts and profiles of the stored table and the replica, and the consistency verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.times import in_year

# Mismatch above which the consistency check fails.
MISMATCH_LIMIT = 1000


def request_range_profile(stored: DataFrame) -> DataFrame:
    return stored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("created_date").alias("min_created"), F.max("created_date").alias("max_created"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )


def hourly_histogram(stored: DataFrame, hours: int = 5) -> DataFrame:
    """Requests per hour of day of created_date; the ``hours`` smallest hours that occur."""
    return (
        stored.groupBy(F.hour("created_date").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("hour").limit(hours)
    )


def borough_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("borough").agg(F.count(F.lit(1)).alias("requests"))


def document_borough_counts(replica: DataFrame) -> DataFrame:
    return replica.groupBy("borough").agg(F.count(F.lit(1)).alias("documents"))


def anomaly_breakdown(flags: DataFrame) -> DataFrame:
    return flags.groupBy("anomaly_reason").agg(F.count(F.lit(1)).alias("flags"))


def recent_requests(stored: DataFrame, as_of: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Requests created at or after ``as_of`` minus ``days`` whole days (no upper bound)."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return stored.filter(F.col("created_date") >= since).select(
        "unique_key", "created_date", "closed_date", "latitude", "longitude")


def reconcile_window(stored: DataFrame, replica: DataFrame, year: int) -> DataFrame:
    """Stored rows and documents created inside one calendar year; both sides filtered before counting."""
    tagged = (
        stored.select("created_date", F.lit(True).alias("src"))
        .unionByName(replica.select("created_date", F.lit(False).alias("src")))
        .filter(in_year(F.col("created_date"), year))
    )
    return tagged.agg(
        F.count_if("src").alias("source_count"), F.count_if(~F.col("src")).alias("replica_count"),
    ).select(
        F.lit(year).cast("int").alias("year"), "source_count", "replica_count",
        (F.col("replica_count") - F.col("source_count")).alias("difference"),
        (F.col("replica_count") == F.col("source_count")).alias("matches"),
    )


def counts_by_year(stored: DataFrame, replica: DataFrame) -> DataFrame:
    """Per created year (NULL for documents without a created time): rows in each copy."""
    tagged = (
        stored.select(F.year("created_date").alias("year"), F.lit(True).alias("src"))
        .unionByName(replica.select(F.year("created_date").alias("year"), F.lit(False).alias("src")))
    )
    return tagged.groupBy("year").agg(
        F.count_if("src").alias("source_count"), F.count_if(~F.col("src")).alias("replica_count"))


def reconcile_by_year(stored: DataFrame, replica: DataFrame) -> DataFrame:
    return counts_by_year(stored, replica).select(
        F.col("year").cast("int").alias("year"), "source_count", "replica_count",
        F.abs(F.col("source_count") - F.col("replica_count")).alias("mismatch"),
    )


def validate_consistency(stored: DataFrame, replica: DataFrame, limit: int = MISMATCH_LIMIT) -> DataFrame:
    """Totals of both copies, their difference and the verdict of the consistency check."""
    tagged = stored.select(F.lit(True).alias("src")).unionByName(replica.select(F.lit(False).alias("src")))
    c = tagged.agg(F.count_if("src").alias("source_count"), F.count_if(~F.col("src")).alias("replica_count"))
    mismatch = F.abs(F.col("source_count") - F.col("replica_count"))
    verdict = (
        F.when((F.col("source_count") == 0) | (F.col("replica_count") == 0), "empty")
        .when(F.col("mismatch") > limit, "too_large")
        .when(F.col("mismatch") == 0, "in_sync")
        .otherwise("tolerated")
    )
    return (
        c.withColumn("mismatch", mismatch)
        .select("source_count", "replica_count", "mismatch", (F.col("mismatch") == 0).alias("in_sync"),
                verdict.alias("verdict"))
    )


class ConsistencyError(RuntimeError):
    """The stored table and the replica failed the consistency check."""


def check_consistency(stored: DataFrame, replica: DataFrame, monitoring: bool = False,
                      limit: int = MISMATCH_LIMIT) -> dict:
    """Run the check; raise when the verdict is 'empty' or 'too_large' unless run for monitoring."""
    row = validate_consistency(stored, replica, limit).first().asDict()
    if not monitoring and row["verdict"] in ("empty", "too_large"):
        raise ConsistencyError(f"consistency check failed: {row}")
    return row


# Reference SQL (DuckDB, tables as views under their names) stating what the queries above return.
REQUEST_RANGE_PROFILE_SQL = """
SELECT count(*)::BIGINT AS row_count, min(created_date) AS min_created, max(created_date) AS max_created,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM service_requests
"""

HOURLY_HISTOGRAM_SQL = """
SELECT hour(created_date)::INT AS hour, count(*)::BIGINT AS requests
FROM service_requests GROUP BY 1 ORDER BY 1 LIMIT 5
"""

BOROUGH_COUNTS_SQL = "SELECT borough, count(*)::BIGINT AS requests FROM service_requests GROUP BY borough"

DOCUMENT_BOROUGH_COUNTS_SQL = "SELECT borough, count(*)::BIGINT AS documents FROM replica_docs GROUP BY borough"

ANOMALY_BREAKDOWN_SQL = "SELECT anomaly_reason, count(*)::BIGINT AS flags FROM anomaly_flags GROUP BY anomaly_reason"

RECENT_REQUESTS_SQL = """
SELECT unique_key, created_date, closed_date, latitude, longitude FROM service_requests
WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""

RECONCILE_WINDOW_SQL = """
WITH s AS (SELECT count(*)::BIGINT AS n FROM service_requests
           WHERE created_date >= TIMESTAMP '2022-01-01' AND created_date < TIMESTAMP '2023-01-01'),
     r AS (SELECT count(*)::BIGINT AS n FROM replica_docs
           WHERE created_date >= TIMESTAMP '2022-01-01' AND created_date < TIMESTAMP '2023-01-01')
SELECT 2022 AS year, s.n AS source_count, r.n AS replica_count, r.n - s.n AS difference, r.n = s.n AS matches
FROM s, r
"""

RECONCILE_BY_YEAR_SQL = """
WITH s AS (SELECT year(created_date)::INT AS year, count(*)::BIGINT AS n FROM service_requests GROUP BY 1),
     r AS (SELECT year(created_date)::INT AS year, count(*)::BIGINT AS n FROM replica_docs GROUP BY 1)
SELECT coalesce(s.year, r.year) AS year, coalesce(s.n, 0)::BIGINT AS source_count,
       coalesce(r.n, 0)::BIGINT AS replica_count, abs(coalesce(s.n, 0) - coalesce(r.n, 0))::BIGINT AS mismatch
FROM s FULL OUTER JOIN r ON s.year IS NOT DISTINCT FROM r.year
"""

VALIDATE_CONSISTENCY_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM service_requests)::BIGINT AS source_count,
                  (SELECT count(*) FROM replica_docs)::BIGINT AS replica_count)
SELECT source_count, replica_count, abs(source_count - replica_count)::BIGINT AS mismatch,
       source_count = replica_count AS in_sync,
       CASE WHEN source_count = 0 OR replica_count = 0 THEN 'empty'
            WHEN abs(source_count - replica_count) > 1000 THEN 'too_large'
            WHEN source_count = replica_count THEN 'in_sync' ELSE 'tolerated' END AS verdict
FROM c
"""
