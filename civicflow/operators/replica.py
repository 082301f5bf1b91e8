"""The document replica: shaping stored rows as documents, keyed upserts and diffs by ``_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.times import in_year
from civicflow.schemas import DOCUMENT_COLUMNS, REQUEST_COLUMNS

# Fields a sync copies from the stored row; ``tags`` belongs to the replica only.
COPIED_FIELDS = ["unique_key"] + REQUEST_COLUMNS[1:]
COMPARED_FIELDS = REQUEST_COLUMNS[1:]


def to_documents(stored: DataFrame) -> DataFrame:
    """One document per stored request: ``_id`` = key, coordinates as DOUBLE, NULLs kept."""
    return stored.select(
        F.col("unique_key").alias("_id"), "unique_key", "created_date", "closed_date", "agency",
        "complaint_type", "descriptor", "borough",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def window_extract(stored: DataFrame, year: int, cap: str | int | None = None) -> DataFrame:
    """Stored rows created in the year; with a positive numeric cap, only the rows with the smallest keys."""
    rows = stored.filter(in_year(F.col("created_date"), year)).select(*REQUEST_COLUMNS)
    n = parse_cap(cap)
    return rows.orderBy("unique_key").limit(n) if n else rows


def parse_cap(cap: str | int | None) -> int | None:
    """A row cap: 0, empty, or text that is not all digits means no cap."""
    if cap is None:
        return None
    text = str(cap).strip()
    if not text.isdigit() or int(text) == 0:
        return None
    return int(text)


def upsert_documents(replica: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Upsert by ``_id``: copied fields take the source values, ``tags`` keeps the replica's value;
    new ids are inserted with NULL tags; replica-only documents stay unchanged."""
    src = source_docs.select("_id", *COPIED_FIELDS).withColumn("_src", F.lit(True))
    rep = replica.select(*DOCUMENT_COLUMNS).withColumnRenamed("tags", "_rep_tags")
    joined = rep.alias("r").join(src.alias("s"), "_id", "full_outer")
    from_src = F.col("s._src").isNotNull()
    return joined.select(
        "_id",
        *[F.when(from_src, F.col(f"s.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in COPIED_FIELDS],
        F.col("_rep_tags").alias("tags"),
    )


def _differs(left: str, right: str, fields: list[str]) -> F.Column:
    """True when any field differs; NULL equals NULL and differs from a value."""
    return ~_all([F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in fields])


def _all(conds: list[F.Column]) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def upsert_outcome(replica: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Counts of inserted, changed and unchanged documents an upsert of ``source_docs`` would produce."""
    src = source_docs.select("_id", *COPIED_FIELDS)
    rep = replica.select("_id", *COPIED_FIELDS).withColumn("_rep", F.lit(True))
    j = src.alias("s").join(rep.alias("r"), "_id", "left")
    matched = F.col("r._rep").isNotNull()
    changed = matched & _differs("s", "r", COPIED_FIELDS)
    return j.agg(
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("inserted"),
        F.count_if(changed).alias("changed"),
        F.count_if(matched & ~changed).alias("unchanged"),
    )


def replica_key_diff(stored: DataFrame, replica: DataFrame) -> DataFrame:
    """Requests whose replica copy is missing, stale, or has no stored request behind it."""
    s = to_documents(stored).select("_id", *COMPARED_FIELDS).withColumn("_s", F.lit(True))
    r = replica.select("_id", *COMPARED_FIELDS).withColumn("_r", F.lit(True))
    j = s.alias("s").join(r.alias("r"), "_id", "full_outer")
    status = (
        F.when(F.col("r._r").isNull(), "missing")
        .when(F.col("s._s").isNull(), "orphan")
        .when(_differs("s", "r", COMPARED_FIELDS), "stale")
    )
    return (
        j.select(
            F.col("_id").alias("unique_key"), status.alias("status"),
            F.coalesce(F.col("s.created_date"), F.col("r.created_date")).alias("created_date"),
        ).filter(F.col("status").isNotNull())
    )


def replace_year_documents(replica: DataFrame, stored: DataFrame, years: list[int]) -> DataFrame:
    """Replica after syncing calendar years: their documents removed, then their stored rows upserted.

    The windows are disjoint, so syncing several years one after another equals this single pass.
    """
    in_years = F.year("created_date").isin(*years)
    kept = replica.filter(~F.coalesce(in_years, F.lit(False)))
    docs = to_documents(stored.filter(in_years))
    return upsert_documents(kept, docs)


# Reference SQL (DuckDB) for the replica queries.
TO_DOCUMENTS_SQL = """
SELECT unique_key AS _id, unique_key, created_date, closed_date, agency, complaint_type, descriptor, borough,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM service_requests
"""

WINDOW_EXTRACT_SQL = """
SELECT * FROM service_requests
WHERE created_date >= TIMESTAMP '2023-01-01' AND created_date < TIMESTAMP '2024-01-01'
"""

UPSERT_OUTCOME_SQL = f"""
WITH s AS ({TO_DOCUMENTS_SQL}),
j AS (
  SELECT s.*, r._id IS NOT NULL AS matched,
         r._id IS NOT NULL AND NOT (s.unique_key IS NOT DISTINCT FROM r.unique_key
           AND s.created_date IS NOT DISTINCT FROM r.created_date AND s.closed_date IS NOT DISTINCT FROM r.closed_date
           AND s.agency IS NOT DISTINCT FROM r.agency AND s.complaint_type IS NOT DISTINCT FROM r.complaint_type
           AND s.descriptor IS NOT DISTINCT FROM r.descriptor AND s.borough IS NOT DISTINCT FROM r.borough
           AND s.latitude IS NOT DISTINCT FROM r.latitude AND s.longitude IS NOT DISTINCT FROM r.longitude) AS changed
  FROM s LEFT JOIN replica_docs r ON s._id = r._id)
SELECT count(*) FILTER (WHERE matched)::BIGINT AS matched, count(*) FILTER (WHERE NOT matched)::BIGINT AS inserted,
       count(*) FILTER (WHERE changed)::BIGINT AS changed,
       count(*) FILTER (WHERE matched AND NOT changed)::BIGINT AS unchanged
FROM j
"""

REPLICA_KEY_DIFF_SQL = """
SELECT coalesce(s.unique_key, r._id) AS unique_key,
       CASE WHEN r._id IS NULL THEN 'missing' WHEN s.unique_key IS NULL THEN 'orphan' ELSE 'stale' END AS status,
       coalesce(s.created_date, r.created_date) AS created_date
FROM service_requests s FULL OUTER JOIN replica_docs r ON s.unique_key = r._id
WHERE r._id IS NULL OR s.unique_key IS NULL OR NOT (
      s.created_date IS NOT DISTINCT FROM r.created_date AND s.closed_date IS NOT DISTINCT FROM r.closed_date
  AND s.agency IS NOT DISTINCT FROM r.agency AND s.complaint_type IS NOT DISTINCT FROM r.complaint_type
  AND s.descriptor IS NOT DISTINCT FROM r.descriptor AND s.borough IS NOT DISTINCT FROM r.borough
  AND s.latitude::DOUBLE IS NOT DISTINCT FROM r.latitude AND s.longitude::DOUBLE IS NOT DISTINCT FROM r.longitude)
"""

UPSERT_DOCUMENTS_SQL = f"""
WITH s AS ({TO_DOCUMENTS_SQL})
SELECT s.*, r.tags FROM s LEFT JOIN replica_docs r ON s._id = r._id
UNION ALL
SELECT * FROM replica_docs WHERE _id NOT IN (SELECT unique_key FROM service_requests)
"""
