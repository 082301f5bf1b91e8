"""Cleaning raw export lines into typed requests.

The chain, in order (the order is part of the result):

1. required fields: a request number and a parseable created time;
2. last line per (delivery, trimmed request number), in file order;
3. borough imputed from the ZIP prefix where missing;
4. the city bounding box;
5. request numbers that are integers.

Every stage is a column expression except step 2, which is one keyed aggregate.  Keys are aggregated with
``max_by``/``max`` rather than a window so that a hot key is combined map-side instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.geo import borough_from_zip, in_city_box, parse_coordinate, to_stored_coordinate
from civicflow.functions.text import is_missing, key_as_long, null_if_missing, trimmed_key
from civicflow.functions.times import parse_export_time
from civicflow.schemas import COLUMN_LIMITS

REASONS = ("missing_required", "superseded", "out_of_bounds", "invalid_key")


def parse_request_times(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_path", "line_no",
        parse_export_time(F.col("created_date")).alias("created_at"),
        parse_export_time(F.col("closed_date")).alias("closed_at"),
    )


def coerce_coordinates(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_path", "line_no",
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
    )


def _with_required(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("key_text", trimmed_key(F.col("unique_key")))
        .withColumn("created_at", parse_export_time(F.col("created_date")))
        .withColumn("has_required", F.col("key_text").isNotNull() & F.col("created_at").isNotNull())
    )


def drop_missing_required(rows: DataFrame) -> DataFrame:
    return (
        _with_required(rows).filter("has_required")
        .select("file_path", "line_no", F.col("key_text").alias("unique_key"))
    )


def imputed_borough(borough: F.Column, zip_text: F.Column) -> F.Column:
    """A present borough as delivered; a missing one from the ZIP prefix."""
    return F.when(is_missing(borough), borough_from_zip(zip_text)).otherwise(borough)


def impute_borough(rows: DataFrame) -> DataFrame:
    missing = is_missing(F.col("borough"))
    return rows.select(
        "file_path", "line_no",
        imputed_borough(F.col("borough"), F.col("incident_zip")).alias("borough"),
        (missing & borough_from_zip(F.col("incident_zip")).isNotNull()).alias("imputed"),
    )


def bounds_filter(rows: DataFrame) -> DataFrame:
    parsed = coerce_coordinates(rows)
    return parsed.filter(in_city_box(F.col("latitude"), F.col("longitude")))


def dedup_keep_last(rows: DataFrame) -> DataFrame:
    """Per delivery and trimmed key, the line with the largest line_no among lines passing the required check."""
    return (
        drop_missing_required(rows)
        .groupBy("file_path", "unique_key")
        .agg(F.max("line_no").alias("line_no"))
        .select("file_path", "line_no", "unique_key")
    )


_PAYLOAD = ["line_no", "created_at", "closed_date", "agency", "complaint_type", "descriptor",
            "borough", "incident_zip", "lat", "lon"]


def _survivors(rows: DataFrame) -> DataFrame:
    """Steps 1-4: the last required line per (delivery, key), borough imputed, inside the box.

    Keeps the trimmed key text so that invalid keys can still be reported.  Coordinates are parsed before the aggregate: a filter
    right on top of them would parse them again for every bound of the box.
    """
    last = (
        _with_required(rows).filter("has_required")
        .withColumns({"lat": parse_coordinate(F.col("latitude")), "lon": parse_coordinate(F.col("longitude"))})
        .groupBy("file_path", "key_text")
        .agg(F.max_by(F.struct(*_PAYLOAD), "line_no").alias("r"))
        .select("file_path", "key_text", "r.*")
    )
    return (
        last.filter(in_city_box(F.col("lat"), F.col("lon")))
        .withColumn("borough", imputed_borough(F.col("borough"), F.col("incident_zip")))
        .withColumn("key", key_as_long(F.col("key_text")))
    )


def clean_requests(rows: DataFrame) -> DataFrame:
    """Valid typed requests, one per (delivery, request number)."""
    return _survivors(rows).filter(F.col("key").isNotNull()).select("file_path", *clean_projection())


def staged_rows(rows: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: the first cleaning stage that rejects it, NULL for lines that are kept.

    The last line per key is found with an aggregate and joined back on (file, key); lines without a required
    key never enter the join, so NULL keys cannot pile up in one partition.
    """
    req = _with_required(rows)
    failing = req.filter(~F.col("has_required")).withColumn("reason", F.lit("missing_required"))
    passing = req.filter("has_required")
    last = passing.groupBy("file_path", "key_text").agg(F.max("line_no").alias("last_line"))
    ranked = passing.join(last, ["file_path", "key_text"])
    box = in_city_box(parse_coordinate(F.col("latitude")), parse_coordinate(F.col("longitude")))
    reason = (
        F.when(F.col("line_no") < F.col("last_line"), "superseded")
        .when(~box, "out_of_bounds")
        .when(key_as_long(F.col("key_text")).isNull(), "invalid_key")
    )
    kept = ranked.withColumn("reason", reason).drop("last_line")
    return failing.unionByName(kept)


def cleaning_stats(rows: DataFrame) -> DataFrame:
    """Per delivery: raw lines and the lines dropped at each stage; the drops and ``cleaned`` add up to ``original``."""
    s = staged_rows(rows)
    return s.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("original"),
        F.count_if(F.col("reason") == "missing_required").alias("dropped_required"),
        F.count_if(F.col("reason") == "superseded").alias("dropped_dupes"),
        F.count_if(F.col("reason") == "out_of_bounds").alias("dropped_bounds"),
        F.count_if(F.col("reason") == "invalid_key").alias("invalid_key"),
        F.count_if(F.col("reason").isNull()).alias("cleaned"),
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Every raw line the cleaning does not keep, with the stage that rejected it and its original text."""
    return staged_rows(rows).filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "unique_key", "created_date", "latitude", "longitude", "borough",
    )


def constraint_violations(rows: DataFrame) -> DataFrame:
    """Surviving lines (invalid keys included) that break the stored table's limits, one row per broken rule."""
    return constraint_violations_from(_survivors(rows))


def clean_projection() -> list:
    """Columns of a cleaned request, computed from the surviving line's fields."""
    return [
        F.col("key").alias("unique_key"),
        F.col("created_at").alias("created_date"),
        parse_export_time(F.col("closed_date")).alias("closed_date"),
        null_if_missing(F.col("agency")).alias("agency"),
        null_if_missing(F.col("complaint_type")).alias("complaint_type"),
        null_if_missing(F.col("descriptor")).alias("descriptor"),
        F.col("borough"),
        to_stored_coordinate(F.col("lat")).alias("latitude"),
        to_stored_coordinate(F.col("lon")).alias("longitude"),
    ]


def constraint_violations_from(survivors: DataFrame) -> DataFrame:
    """Limit violations of already computed survivors (see ``constraint_violations``)."""
    checks = [
        F.when(F.col("key").isNull(), F.struct(
            F.lit("unique_key").alias("column"), F.lit("not_integer").alias("violation"),
            F.col("key_text").alias("value")))
    ] + [
        F.when(F.length(F.col(c)) > n, F.struct(
            F.lit(c).alias("column"), F.lit("too_long").alias("violation"), F.col(c).alias("value")))
        for c, n in COLUMN_LIMITS.items()
    ]
    return (
        survivors.select("file_path", "line_no",
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        .select("file_path", "line_no", "v.column", "v.violation", "v.value")
    )


# Reference SQL (DuckDB) for the cleaning chain: every stage spelled out over request_rows.
_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "N/A", "NA", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "None", "n/a",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"))

STAGED_ROWS_SQL = f"""
WITH p AS (
  SELECT *,
    CASE WHEN unique_key IS NULL OR unique_key IN ({_NA_LIST}) OR trim(unique_key) = '' THEN NULL
         ELSE trim(unique_key) END AS k,
    CASE WHEN regexp_full_match(created_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
         THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') END AS c,
    CASE WHEN regexp_full_match(closed_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
         THEN try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') END AS cl,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM request_rows),
q AS (
  SELECT *, max(line_no) FILTER (WHERE k IS NOT NULL AND c IS NOT NULL)
              OVER (PARTITION BY file_path, k) AS last_line
  FROM p)
SELECT *,
  CASE WHEN k IS NULL OR c IS NULL THEN 'missing_required'
       WHEN line_no < last_line THEN 'superseded'
       WHEN NOT coalesce(lat BETWEEN 40.5 AND 40.9 AND lon BETWEEN -74.3 AND -73.7, false) THEN 'out_of_bounds'
       WHEN NOT regexp_full_match(k, '[+-]?[0-9]+') OR TRY_CAST(k AS BIGINT) IS NULL THEN 'invalid_key'
  END AS reason
FROM q
"""

CLEAN_REQUESTS_SQL = f"""
SELECT file_path, TRY_CAST(k AS BIGINT) AS unique_key, c AS created_date, cl AS closed_date,
  CASE WHEN agency IN ({_NA_LIST}) THEN NULL ELSE agency END AS agency,
  CASE WHEN complaint_type IN ({_NA_LIST}) THEN NULL ELSE complaint_type END AS complaint_type,
  CASE WHEN descriptor IN ({_NA_LIST}) THEN NULL ELSE descriptor END AS descriptor,
  CASE WHEN borough IS NULL OR borough IN ({_NA_LIST}) THEN
    CASE WHEN length(incident_zip) >= 3 THEN CASE substr(incident_zip, 1, 3)
      WHEN '100' THEN 'MANHATTAN' WHEN '101' THEN 'MANHATTAN' WHEN '102' THEN 'MANHATTAN'
      WHEN '103' THEN 'STATEN ISLAND' WHEN '104' THEN 'BRONX' WHEN '112' THEN 'BROOKLYN'
      WHEN '111' THEN 'QUEENS' WHEN '113' THEN 'QUEENS' WHEN '114' THEN 'QUEENS' WHEN '116' THEN 'QUEENS' END END
  ELSE borough END AS borough,
  round(lat::DECIMAL(20, 10), 6)::DECIMAL(9, 6) AS latitude, round(lon::DECIMAL(20, 10), 6)::DECIMAL(9, 6) AS longitude
FROM ({STAGED_ROWS_SQL}) WHERE reason IS NULL
"""

CLEANING_STATS_SQL = f"""
SELECT file_path, count(*)::BIGINT AS original,
  count(*) FILTER (WHERE reason = 'missing_required')::BIGINT AS dropped_required,
  count(*) FILTER (WHERE reason = 'superseded')::BIGINT AS dropped_dupes,
  count(*) FILTER (WHERE reason = 'out_of_bounds')::BIGINT AS dropped_bounds,
  count(*) FILTER (WHERE reason = 'invalid_key')::BIGINT AS invalid_key,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS cleaned
FROM ({STAGED_ROWS_SQL}) GROUP BY file_path
"""

REJECTED_ROWS_SQL = f"""
SELECT file_path, line_no, reason, unique_key, created_date, latitude, longitude, borough
FROM ({STAGED_ROWS_SQL}) WHERE reason IS NOT NULL
"""

PARSE_REQUEST_TIMES_SQL = f"""
SELECT file_path, line_no, c AS created_at, cl AS closed_at FROM ({STAGED_ROWS_SQL})
"""

DROP_MISSING_REQUIRED_SQL = f"""
SELECT file_path, line_no, k AS unique_key FROM ({STAGED_ROWS_SQL}) WHERE k IS NOT NULL AND c IS NOT NULL
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT file_path, line_no, k AS unique_key FROM ({STAGED_ROWS_SQL})
WHERE k IS NOT NULL AND c IS NOT NULL AND line_no = last_line
"""

BOUNDS_FILTER_SQL = f"""
SELECT file_path, line_no, lat AS latitude, lon AS longitude FROM ({STAGED_ROWS_SQL})
WHERE lat BETWEEN 40.5 AND 40.9 AND lon BETWEEN -74.3 AND -73.7
"""

COERCE_COORDINATES_SQL = f"""
SELECT file_path, line_no, lat AS latitude, lon AS longitude FROM ({STAGED_ROWS_SQL})
"""
