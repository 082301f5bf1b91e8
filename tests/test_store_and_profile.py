import datetime as dt

import pytest
from civicflow.operators.profile import ConsistencyError, check_consistency, validate_consistency
from civicflow.sources.store import SnapshotStore


@pytest.mark.parametrize("counts,verdict", [((0, 0), "empty"), ((5, 5), "in_sync"), ((2000, 1000), "tolerated"),
                                            ((2001, 1000), "too_large")])
def test_verdicts(spark, counts, verdict):
    s = spark.range(counts[0]).withColumnRenamed("id", "unique_key")
    r = spark.range(counts[1]).withColumnRenamed("id", "_id")
    assert validate_consistency(s, r).first()["verdict"] == verdict
    if verdict in ("empty", "too_large"):
        with pytest.raises(ConsistencyError):
            check_consistency(s, r)
        assert check_consistency(s, r, monitoring=True)["verdict"] == verdict


def test_snapshot_versions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert store.version() == 0
    store.commit({"a": spark.range(3)})
    store.commit({"b": spark.range(5)})
    assert store.version() == 2
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    bad = spark.range(2).selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        store.commit({"a": bad})
    assert store.version() == 2 and store.read("a").count() == 3


def files_of(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}
