"""The streams lose nothing: deliveries in several files, late listings and rows, restarts, idle inputs."""

import time

import pytest
from civicflow.sources.tables import Tables
from civicflow.streaming import monitor
from civicflow.streaming.ingest import start_incremental_ingest


def test_monitor_checks_idle_tables_and_survives_a_failed_check(spark, data_root, tmp_path, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    stored, replica, gauges = (str(tmp_path / n) for n in ("stored", "replica", "gauges"))
    t.service_requests.write.parquet(stored)
    t.replica_docs.write.parquet(replica)
    publish, failed = monitor.gauge_rows, []

    def fail_once(*args):
        if not failed:
            failed.append(True)
            raise OSError("storage is away")
        return publish(*args)

    monkeypatch.setattr(monitor, "gauge_rows", fail_once)
    running = monitor.start_consistency_monitor(spark, stored, replica, gauges, str(tmp_path / "checkpoint"), interval="1 second")
    try:
        checks, deadline = 0, time.time() + 90
        while checks < 2 and time.time() < deadline:
            time.sleep(2)
            if (tmp_path / "gauges" / "_SUCCESS").exists():
                checks = spark.read.parquet(gauges).select("ts").distinct().count()
        assert failed and checks >= 2 and running.isActive
    finally:
        running.stop()
    last = monitor.latest_gauges(spark, gauges).first()
    assert (last["source_row_count"], last["replica_doc_count"]) == (t.service_requests.count(), t.replica_docs.count())
