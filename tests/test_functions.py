"""Edge cases of the column functions, on small rows built here (dirty values are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions.geo import borough_from_zip, in_city_box, parse_coordinate, to_stored_coordinate
from civicflow.functions.text import is_missing, key_as_long, normalize_header_name, trimmed_key
from civicflow.functions.times import first_year_in_name, parse_export_time


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", [
    ("01/05/2023 12:00:01 AM", dt.datetime(2023, 1, 5, 0, 0, 1)),
    ("3/7/2021 9:05:01 PM", dt.datetime(2021, 3, 7, 21, 5, 1)),
    ("12/31/2019 11:59:59 PM", dt.datetime(2019, 12, 31, 23, 59, 59)),
    ("02/30/2021 01:02:03 PM", None),
    ("2021-03-07 21:05:01", None),
    ("3/7/2021 9:05:01 pm", None),
    ("3/7/2021  9:05:01 PM", None),
    (" 3/7/2021 9:05:01 PM", None),
    ("3/7/2021 13:05:01 PM", None),
    ("3/7/2021 9:5:01 PM", None),
    ("TBD", None),
    (None, None),
])
def test_export_time(spark, text, expected):
    assert one(spark, parse_export_time, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("40.712800", 40.7128), (" -73.9 ", -73.9), ("0", 0.0), ("0.0", 0.0), ("4.07e1", 40.7),
    ("abc", None), ("N/A", None), ("NaN", None), ("Infinity", None), ("1e999", None), ("", None), (None, None),
])
def test_coordinate(spark, text, expected):
    assert one(spark, parse_coordinate, text) == expected


def test_box_edges(spark):
    df = spark.createDataFrame([(40.5, -74.3), (40.9, -73.7), (40.9000001, -73.8), (None, -73.8)], "a double, b double")
    assert [r[0] for r in df.select(in_city_box(F.col("a"), F.col("b"))).collect()] == [True, True, False, False]


@pytest.mark.parametrize("zip_text,expected", [
    ("11201", "BROOKLYN"), ("11001", None), ("10", None), (None, None), ("07030", None), ("10301", "STATEN ISLAND"),
    ("11472-0280", "QUEENS"),
])
def test_zip_borough(spark, zip_text, expected):
    assert one(spark, borough_from_zip, zip_text) == expected


@pytest.mark.parametrize("text,trimmed,as_long", [
    (" 40002058 ", "40002058", 40002058), ("123.0", "123.0", None), ("", None, None), ("   ", None, None),
    ("N/A", None, None), ("99999999999999999999", "99999999999999999999", None),
])
def test_keys(spark, text, trimmed, as_long):
    assert one(spark, trimmed_key, text) == trimmed
    if trimmed is not None:
        assert one(spark, key_as_long, trimmed) == as_long


def test_missing_tokens(spark):
    df = spark.createDataFrame([(x,) for x in ["N/A", "#N/A N/A", "none", "nan", " ", None]], "v string")
    assert [r[0] for r in df.select(is_missing(F.col("v"))).collect()] == [True, True, False, True, False, True]


def test_header_and_year(spark):
    assert one(spark, normalize_header_name, " Unique Key ") == "unique_key"
    assert one(spark, normalize_header_name, "UNIQUE KEY") == "unique_key"
    assert one(spark, first_year_in_name, "sr-export-2022-q3_b00003.csv") == 2022
    assert one(spark, first_year_in_name, "service_requests_delta_aaag.csv") is None
    assert one(spark, first_year_in_name, "x12345.csv") == 1234


def test_stored_rounding_half_away_from_zero(spark):
    assert float(one(spark, to_stored_coordinate, 40.1234565, "double")) == 40.123457
    assert float(one(spark, to_stored_coordinate, -73.1234565, "double")) == -73.123457
