"""Reading the Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "export_files", "request_rows", "service_requests", "replica_docs",
    "ingestion_log", "sync_log", "metric_samples", "anomaly_flags", "csv_exports",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder. Filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).request_rows``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
