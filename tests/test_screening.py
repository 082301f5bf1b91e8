"""Screening CSV files: made-up records with known anomalies, and files that lack a detector's columns."""

import datetime as dt

import pytest

from civicflow import queries as q
from civicflow.operators.screening import screen_csv_files, skipped_detectors
from civicflow.sources.csv_files import parse_csv_files

HEADER = "Unique Key,Created Date,Closed Date,Latitude,Longitude"
OLD, EDGE, NEW = "01/01/2024 01:00:00 AM", "11/30/2024 12:00:00 AM", "11/30/2024 12:00:01 AM"     # the edge is 91 days before March 1st


def screened(spark, texts):
    rows = [(name, name, dt.datetime(2025, 1, 1), text) for name, text in texts.items()]
    parsed = parse_csv_files(spark.createDataFrame(rows, "file_path string, file_name string, received_at timestamp, content string"))
    found = {(r["file_path"], r["unique_key"]): tuple(r)[2:] for r in screen_csv_files(parsed).collect()}
    return found, {r["file_path"]: r["skipped"] for r in skipped_detectors(parsed).collect()}


def test_detectors_and_priority(spark):
    near = "".join(f"{100 + i},{NEW},{NEW},40.7{i:02d},-73.9{i:02d}\n" for i in range(60))
    text = f"{HEADER}\n{near}1,{OLD},,40.71,\n2,{EDGE},,40.71,-73.91\n3,{NEW},,40.71,-73.91\n 4 ,{NEW},,48.0,-60\n5,junk,,40.71,-73.91\n,{OLD},,1,1\n" \
           f"6,{NEW},,40.71,-73.91\n6,{OLD},,40.71,-73.91\nNA,{OLD},,,\n"
    cut = "\n".join(",".join(line.split(",")[:3]) for line in text.splitlines())
    one = "\n".join(",".join(line.split(",")[:2] + line.split(",")[3:4]) for line in text.splitlines())
    found, skipped = screened(spark, {"all": text, "cut": cut, "one": one, "no key": "Latitude,Longitude\n1,1\n", "bad": text + "1,2,3,4,5,6\n", "empty": HEADER})
    assert {f for f, _ in found} == {"all", "cut", "one"}
    assert found["all", "1"][:2] == (True, True) and found["all", "1"][3] == "missing_location"
    assert found["all", "2"][:2] == (False, True) and found["all", "2"][3] == "long_open_case"
    assert found["all", "3"][:2] == (False, False) and found["all", "5"][:2] == (False, False)
    assert found["all", "4"] == (False, False, True, "location_outlier")
    assert found["all", "6"][1] and not found["all", "100"][1]
    own = [v for (f, _), v in found.items() if f == "all"]
    assert len(own) == 66 and sum(v[2] for v in own) <= 0.3 * 69
    assert found["cut", "1"] == (None, True, None, "long_open_case") and found["cut", "3"] == (None, False, None, None)
    assert found["one", "1"][:2] == (None, None) and found["one", "4"] == (None, None, True, "location_outlier")
    assert skipped == {"cut": ["missing_location", "location_outlier"], "one": ["missing_location", "long_open_case"]}


@pytest.mark.parametrize("folder", ["odd"])
def test_same_seed_same_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    first = sorted(map(str, q.screen_csv_exports(spark, d).collect()))
    assert first == sorted(map(str, q.screen_csv_exports(spark, d).collect())) and len(first) == len({r.split("anomaly")[0] for r in first})
