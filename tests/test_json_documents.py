"""Documents survive a backup unchanged, and damaged lines are set aside with their reason."""

import datetime as dt
import math

import pytest

from civicflow import queries as q
from civicflow.schemas import DOCUMENT_SCHEMA
from civicflow.sources import json_documents as jd


def test_round_trip_of_odd_values(spark, tmp_path):
    text = ' "quoted"\n\r\t\\   é 👍🏽 \x01 '
    when = dt.datetime(2021, 3, 4, 5, 6, 7, 123456)
    rows = [
        (1, 1, when, None, text, "", None, " ", 0.1 + 0.2, -1e-300, [text, None, ""]), (2, None, None, when.replace(microsecond=0), *[None] * 4, math.nan, math.inf, []),
        (2**63 - 1, -2**63, dt.datetime(1999, 12, 31), None, "5", "null", "{}", "[]", -math.inf, 3.0, None), (4, *[None] * 10), (5, *[None] * 9, [None])]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    jd.write_documents(docs, str(tmp_path / "b"))
    assert {p.name for p in (tmp_path / "b").iterdir() if p.is_dir()} == {"created_year=1999", "created_year=2021", "created_year=__HIVE_DEFAULT_PARTITION__"}
    lines = jd.read_lines(spark, str(tmp_path / "b"))
    assert jd.unusable_lines(lines).count() == 0
    assert sorted(map(repr, jd.usable_documents(lines).collect())) == sorted(map(repr, docs.collect()))


def test_damaged_lines(spark, tmp_path):
    """Made-up damage."""
    lines = {
        '{"agency": "PD", "extra": {"a": 1}, "_id": 7, "latitude": 40}': None,
        '{"_id": 8, "created_date": "2021-01-01T00:00:00", "tags": null}': None,
        '{"_id": 9, "agency": "P': "no_object", "[1]": "no_object", '[{"_id": 1}]': "no_object", "": "no_object", "12": "no_object",
        '{"agency": "PD"}': "no_integer_id", '{"_id": "7"}': "no_integer_id", '{"_id": 7.5}': "no_integer_id", '{"_id": null}': "no_integer_id",
        '{"_id": 7, "agency": 5}': "wrong_type agency", '{"_id": 7, "latitude": "north"}': "wrong_type latitude",
        '{"_id": 7, "tags": "t"}': "wrong_type tags", '{"_id": 7, "tags": [1]}': "wrong_type tags", '{"_id": 7, "created_date": "soon"}': "wrong_type",
        '{"_id": 7, "unique_key": 1.5}': "wrong_type unique_key", '{"_id": 99999999999999999999}': "no_integer_id",
    }
    (tmp_path / "x.txt").write_text("\n".join(lines) + "\n")
    found = jd.read_lines(spark, str(tmp_path / "x.txt")).cache()
    assert {r["line"]: r["reason"] for r in found.collect()} == lines
    assert {tuple(r)[:2] + (r["agency"], r["latitude"]) for r in jd.usable_documents(found).collect()} == {(7, None, "PD", 40.0), (8, None, None, None)}
    assert all(r["file"].endswith("x.txt") for r in jd.unusable_lines(found).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backup_of_the_copy(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{d}/replica_docs.parquet").select(*DOCUMENT_SCHEMA.fieldNames())
    assert sorted(map(repr, q.document_backup(spark, d).collect())) == sorted(map(repr, docs.collect()))
