"""Schemas and column lists of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored request table, in column order.
REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "complaint_type",
    "descriptor", "borough", "latitude", "longitude",
]

REQUEST_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("closed_date", T.TimestampNTZType()),
    T.StructField("agency", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
])

# Stored column limits: a longer value fails the load of its file.
COLUMN_LIMITS = {"agency": 16, "complaint_type": 128, "descriptor": 255, "borough": 32}

# Raw export columns after header normalisation; every value is text.
RAW_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type", "descriptor",
    "location_type", "incident_zip", "borough", "latitude", "longitude", "status", "resolution_description",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Raw rows as landed: delivery path and line number, then the text columns.
RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())] + RAW_SCHEMA.fields
)

# What the jobs read of the delivery listing.
LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

DOCUMENT_COLUMNS = ["_id"] + REQUEST_COLUMNS + ["tags"]
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("closed_date", T.TimestampNTZType()),
    T.StructField("agency", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

ANOMALY_COLUMNS = ["unique_key", "anomaly_reason", "created_date", "closed_date", "latitude", "longitude"]

INGESTION_LOG_SCHEMA = T.StructType([
    T.StructField("dataset_file", T.StringType()),
    T.StructField("ingested_rows", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("elapsed_seconds", T.DecimalType(10, 2)),
    T.StructField("rows_per_sec", T.DecimalType(10, 2)),
])

SYNC_LOG_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_synced", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("synced_at", T.TimestampType()),
])

LABEL_NAMES = ["job", "instance", "service", "database", "mode", "cpu", "type", "device"]
LABELS_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in LABEL_NAMES])

METRIC_SAMPLE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", LABELS_TYPE),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
