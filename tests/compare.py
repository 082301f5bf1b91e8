"""Comparing Spark results with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("export_files", "request_rows", "service_requests", "replica_docs", "ingestion_log", "sync_log",
          "metric_samples", "anomaly_flags")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_rows(spark_df, expected: list[tuple]) -> tuple[bool, str]:
    got = Counter(norm(tuple(r)) for r in spark_df.collect())
    exp = Counter(norm(tuple(r)) for r in expected)
    if got == exp:
        return True, ""
    extra = list((got - exp).items())[:5]
    missing = list((exp - got).items())[:5]
    return False, f"spark-only {extra}; duckdb-only {missing}; sizes {sum(got.values())} vs {sum(exp.values())}"
