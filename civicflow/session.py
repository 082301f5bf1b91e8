"""Spark session settings for the jobs, and the shared folder jobs write their state under."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock and adaptive execution (partition coalescing, skew joins).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


@contextmanager
def stream_settings(spark: SparkSession, **more: str) -> Iterator[None]:
    """Settings for a stream with state that is started inside; it keeps them, while the session gets its own back.

    Every batch reads and writes every part of the state, however few rows come, so there is a part for each core and not one for each
    shuffle partition of a large batch job.  A restarted stream keeps the parts of its checkpoint.
    """
    parts = "spark.sql.shuffle.partitions"
    new = {parts: str(min(int(spark.conf.get(parts)), spark.sparkContext.defaultParallelism)), **more}
    before = {k: spark.conf.get(k) for k in new}
    try:
        for k, v in new.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), also used for job state."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        cp = sc.getCheckpointDir()
        folder = cp.rsplit("/", 1)[0] if cp else None
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/civicflow/{job}-{uuid.uuid4().hex[:12]}"
