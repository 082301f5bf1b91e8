"""Each panel over a few made-up samples, with values worked out by hand."""

import datetime as dt

import pytest

from civicflow.operators import panels
from civicflow.operators.series import metric_ranges
from civicflow.schemas import LABEL_NAMES, METRIC_SAMPLE_SCHEMA

T0 = dt.datetime(2024, 3, 4)


def series(metric, values, step=15, **labels):
    times = [T0 + dt.timedelta(seconds=step * i) for i in range(len(values))]
    return [(metric, tuple(labels.get(n) for n in LABEL_NAMES), t.replace(tzinfo=dt.timezone.utc), float(v), t.replace(tzinfo=dt.timezone.utc))
            for t, v in zip(times, values)]


@pytest.fixture(scope="module")
def samples(spark):
    n = range(9)        # two minutes
    rows = [
        *series("node_cpu_seconds_total", [12 * i for i in n], cpu="0", mode="idle", instance="n1"),
        *series("node_cpu_seconds_total", [9 * i for i in n], cpu="1", mode="idle", instance="n1"),
        *series("node_cpu_seconds_total", [99 * i for i in n], cpu="1", mode="user", instance="n1"),
        *series("node_memory_MemTotal_bytes", [200] * 9, instance="n1"), *series("node_memory_MemAvailable_bytes", [*[100] * 8, 50], instance="n1"),
        *series("node_memory_MemTotal_bytes", [0] * 9, instance="n2"), *series("node_memory_MemAvailable_bytes", [0] * 9, instance="n2"),
        *series("process_cpu_seconds_total", [3 * i for i in n], job="mysql", instance="s1"),
        *series("process_cpu_seconds_total", [3 * i for i in n], job="mysql-exporter", instance="s1"),
        *series("process_resident_memory_bytes", [2**20] * 9, job="mongodb", instance="s2"),
        *series("process_resident_memory_bytes", [3 * 2**20] * 8, job="mongodb", instance="s2", service="older"),
        *series("mysql_global_status_queries", [100, 130, 160, 5, 35, 65, 95, 125, 155], job="mysql", instance="s1"),
        *series("mongodb_op_counters_total", [15 * i for i in n], type="insert", instance="s2"),
        *series("sync_mismatch_count", [0, 0.5, 1], step=60, instance="m"), *series("sync_status", [1, 1, 0], step=60, instance="m"),
        *series("sync_source_row_count", [7], instance="m"), *series("sync_replica_doc_count", [6], instance="m"),
        *series("mysql_global_status_threads_connected", [4, 5, 6], step=60, instance="s1"),
        *series("node_disk_read_bytes_total", [150 * i for i in n], device="sda", instance="n1"),
        *series("node_disk_written_bytes_total", [0] * 9, device="sda", instance="n1"),
    ]
    return spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA)


@pytest.mark.parametrize("panel,last", [
    ("system_cpu_percent", {(30.0,)}),                          # the CPUs are idle for 80 and 60 percent
    ("system_memory_percent", {("n1", 75.0)}),                  # a host without memory has no share
    ("store_cpu_percent", {("mysql", "s1", 20.0)}),
    ("store_memory_mib", {("mongodb", "s2", 1.0)}),             # of two series the one with the later sample
    ("doc_ops_per_second", {("s2", "insert", 1.0)}),
    ("sync_mismatch_status", {("m", 1.0, "red")}),
    ("store_count_panels", {("sync_source_row_count", "m", 7.0), ("sync_replica_doc_count", "m", 6.0)}),
    ("db_connections", {("s1", 6.0)}),
    ("disk_io_rates", {("n1", "sda", "read", 10.0), ("n1", "sda", "write", 0.0)}),
    ("sync_status_indicator", {("m", 0.0, False)}),
])
def test_value_after_two_minutes(samples, panel, last):
    def scaled(row):
        """Rates cover the two of five minutes that have samples."""
        return tuple(round(v * (2.5 if panel in ("store_cpu_percent", "doc_ops_per_second", "disk_io_rates") else 1), 6)
                     if isinstance(v, float) else v for v in row)

    rows = getattr(panels, panel)(metric_ranges(samples)).where("eval_ts = TIMESTAMP '2024-03-04 00:02:00'").drop("eval_ts").collect()
    assert {scaled(r) for r in rows} == last and len(rows) == len(last)


def test_reset_counts_from_zero(samples):
    """100, 130, 160, 5, ... 155: 60 before the reset, 5 with it and 150 after it."""
    row = panels.db_queries_per_second(metric_ranges(samples)).where("eval_ts = TIMESTAMP '2024-03-04 00:02:00'").first()
    assert row["queries_per_second"] == pytest.approx((215 + 215 / 120 * 7.5) / 300)


def test_dashboard_holds_every_panel(samples):
    rows = panels.metric_dashboard(samples).collect()
    assert len({r["panel"] for r in rows}) == 12 and len(rows) == len({tuple(r)[:5] for r in rows})
    assert {r["value"] for r in rows if r["panel"] == "db_connections"} == {4.0, 5.0, 6.0}
