"""CSV deliveries read like Python's csv module reads them, and load whole or not at all."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F
from civicflow.schemas import RAW_COLUMNS
from civicflow.sources import csv_files

NAMES = ["Unique Key", " created date ", "CLOSED DATE", "agency", "Complaint Type", "Descriptor", "Incident Zip", "Borough", "Latitude", "Longitude"]
FILES = "file_path string, file_name string, received_at timestamp, content string"


def delivery(name, content, day=1):
    return f"/in/{day}/{name}", name, dt.datetime(2025, 1, day), content


def written(records, header=NAMES, order=None, **how):
    """The records as CSV text, with columns in the given order."""
    order = order or range(len(header))
    out = io.StringIO(newline="")
    w = csv.writer(out, **({"lineterminator": "\n"} | how))
    for r in [header, *records]:
        w.writerow([r[i] for i in order])
    return out.getvalue()


def request(key, created="01/02/2021 03:04:05 PM", agency="PD", zip_code="11201", borough=""):
    """A made-up request inside the city box."""
    return [str(key), created, "", agency, 'Noise, "loud"\nat night', "x" * 20, zip_code, borough, "40.7", "-73.9"]


def test_records_equal_the_csv_module(spark):
    rng = random.Random(1)
    header = ["unique_key", "agency", "status", "other"]
    files = []
    for i in range(60):
        records = [[str(k), *("".join(rng.choices('a," \n\r\té', k=rng.randrange(9))) for _ in header[1:])] for k in range(rng.randrange(9))]
        text = written(records, header, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        files.append(delivery(f"f{i}", rng.choice(["", "﻿"]) + (text if i % 3 else text.rstrip("\r\n"))))
    files.append(delivery("long", 'unique_key,agency\n1,"' + 'a""' * 200_000 + '"\n2,' + "b" * 500_000))
    parsed = csv_files.parse_csv_files(spark.createDataFrame(files, FILES)).cache()
    assert parsed.where("fault IS NOT NULL").count() == 0
    got = {(r["file_path"], r["line_no"]): tuple(r)[2:] for r in csv_files.csv_rows(parsed).collect()}
    csv.field_size_limit(10**7)
    expected = {}
    for path, _, _, text in files:
        first, *rest = [x for x in csv.reader(io.StringIO(text.lstrip("﻿"), newline="")) if x]
        for i, record in enumerate(rest, 2):
            expected[path, i] = tuple(dict(zip(first, record)).get(c) for c in RAW_COLUMNS)
    assert got == expected


def test_faults(spark):
    texts = {"fine": "a,b\n1\n\n2,3", "long": "a,b\n1,2,3\n", "open": 'a,b\n1,"2\n3,4\n', "empty": "", "quote inside": 'a,b\n5" pipe,2\n'}
    parsed = csv_files.parse_csv_files(spark.createDataFrame([delivery(n, t) for n, t in texts.items()], FILES))
    found = {r["file_path"][6:]: (r["fault"], r["n"]) for r in parsed.select("file_path", "fault", F.size("records").alias("n")).collect()}
    assert found == {"fine": (None, 2), "long": ("record_too_long", 1), "open": ("unclosed_quote", found["open"][1]), "empty": (None, 0), "quote inside": (None, 1)}


def test_folder_of_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "b_2020.csv").write_text(written([request(1), request(2)]), newline="")
    files = csv_files.read_csv_folder(spark, str(tmp_path / "in"))
    assert [r["file_name"] for r in files.collect()] == ["b_2020.csv"]
    assert csv_files.csv_rows(csv_files.parse_csv_files(files)).select("complaint_type").distinct().first()[0] == 'Noise, "loud"\nat night'
