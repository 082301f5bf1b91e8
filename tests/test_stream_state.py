"""Streams keep their state in a few parts, whatever number of shuffle partitions the session has for batch jobs."""

import datetime as dt
import json

import pytest

from civicflow.schemas import METRIC_SAMPLE_SCHEMA
from civicflow.streaming import alerts, metrics

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("start", [metrics.start_sample_dedup, metrics.start_rate_stream, alerts.start_alert_stream])
def test_state_has_no_more_parts_than_cores(spark, tmp_path, start):
    rows = [("process_cpu_seconds_total", ("j", "a", *[None] * 6), T0, 1.0, T0)]      # made up
    spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA).write.parquet(str(tmp_path / "in" / "0"))
    parts, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(parts)
    spark.conf.set(parts, cores + 3)
    try:
        more = [0] if start is alerts.start_alert_stream else []
        query = start(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), str(tmp_path / "state"), *more)
        assert spark.conf.get(parts) == str(cores + 3)
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set(parts, before)
    settings = json.loads((tmp_path / "state" / "offsets" / "0").read_text().splitlines()[1])["conf"]
    assert settings[parts] == str(cores)
