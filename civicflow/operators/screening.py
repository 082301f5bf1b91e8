"""Screening delivered CSV files for anomalous requests before they are loaded.

Each file is judged for itself, as delivered.  A detector needs certain columns; where a file lacks them it is skipped and its result is
NULL.  The outlier model is fitted on the file's own records: only the two coordinates of each record reach the task that grows the
file's forest.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.geo import parse_coordinate
from civicflow.functions.text import trimmed_key
from civicflow.functions.times import parse_export_time
from civicflow.operators.anomalies import DEFAULT_AS_OF, REASON_PRIORITY, long_open_cond, missing_location_cond
from civicflow.operators.isolation_forest import flag_outliers
from civicflow.sources.csv_files import csv_rows


def _has(*columns: str) -> Column:
    return F.size(F.array_except(F.array(*map(F.lit, columns)), "columns")) == 0


# Whether a file has the columns that each detector needs.
CAN_RUN = {
    "missing_location": lambda: _has("latitude", "longitude"),
    "long_open_case": lambda: _has("created_date", "closed_date"),
    "location_outlier": lambda: _has("latitude") | _has("longitude"),
}


def _screenable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("fault").isNull() & _has("unique_key"))


def skipped_detectors(parsed: DataFrame) -> DataFrame:
    """(file_path, skipped) for the readable files that lack columns of some detectors."""
    names = F.array(*[F.when(~can(), name) for name, can in CAN_RUN.items()])
    return _screenable(parsed).select("file_path", F.filter(names, lambda n: n.isNotNull()).alias("skipped")).where(F.size("skipped") > 0)


def _flag_file(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def flag(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("line_no")
        # A missing column is 0 throughout, and a forest never splits by what doesn't vary.
        x = rows[["latitude", "longitude"]].fillna(0.0).to_numpy("float64")
        return rows.drop(columns=["latitude", "longitude"]).assign(location_outlier=flag_outliers(x, seed=seed))

    return flag


def screen_csv_files(parsed: DataFrame, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """One row for each file and request number: what each detector says of any of its records, and the first reason.

    ``parsed`` comes from ``parse_csv_files``.  Malformed files and files without request numbers give no rows.
    """
    files = _screenable(parsed)
    records = csv_rows(files).select(
        "file_path", "line_no", trimmed_key(F.col("unique_key")).alias("unique_key"), parse_export_time(F.col("created_date")).alias("created_date"),
        parse_export_time(F.col("closed_date")).alias("closed_date"), parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"))
    judged = records.select(
        "file_path", "line_no", "unique_key", missing_location_cond().alias("missing_location"),
        F.coalesce(long_open_cond(as_of), F.lit(False)).alias("long_open_case"), "latitude", "longitude")
    flagged = judged.groupBy("file_path").applyInPandas(
        _flag_file(seed), "file_path string, line_no long, unique_key string, missing_location boolean, long_open_case boolean, location_outlier boolean")
    found = flagged.where("unique_key IS NOT NULL").groupBy("file_path", "unique_key").agg(*[F.bool_or(name).alias(name) for name in CAN_RUN])
    able = files.select("file_path", *[can().alias(f"can_{name}") for name, can in CAN_RUN.items()])
    valid = found.join(able, "file_path").select("file_path", "unique_key", *[F.when(F.col(f"can_{name}"), F.col(name)).alias(name) for name in CAN_RUN])
    return valid.withColumn("anomaly_reason", F.coalesce(*[F.when(F.col(name), name) for name in REASON_PRIORITY]))
