"""Metric series identity and counter detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A series is the metric name plus all label values (NULL equals NULL in grouping and joins on the struct).
SERIES_KEYS = ["metric", "labels"]

# Metrics that only grow (apart from resets): names ending in _total and these two query counters.
COUNTER_METRICS = ("mysql_global_status_queries", "mysql_global_status_slow_queries")


def is_counter(metric: Column) -> Column:
    return metric.endswith("_total") | metric.isin(*COUNTER_METRICS)


def label(name: str) -> Column:
    return F.col("labels").getField(name)


def anchored(pattern: str) -> str:
    """A label matcher that must match the whole value."""
    return f"^(?:{pattern})$"
