"""Trends compare text without case and accents; the backlog equals counting every request at every month end."""

import datetime as dt
import random

from pyspark.sql import functions as F

from civicflow.operators import trends

COLUMNS = "created_date timestamp_ntz, closed_date timestamp_ntz, agency string, borough string, complaint_type string"


def test_equal_texts_are_one_value(spark):
    day = dt.datetime(2024, 5, 31, 23, 59)
    rows = [(day, None, "", b, c) for b, c in [
        ("Brooklyn", "Café"), ("BROOKLYN", "CAFE"), ("BROOKLYN ", "cafe"), (None, "Straße"), (None, "STRASSE"), ("Brooklyn", "Ca-fé")]]
    rows.append((dt.datetime(2024, 6, 1), day, "", "brooklyn", "cafÉ"))
    table = spark.createDataFrame(rows, COLUMNS)
    got = {tuple(r) for r in trends.complaint_trends(table).collect()}
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert got == {(may, "BROOKLYN", "CAFE", 2, 2), (may, "BROOKLYN ", "CAFE", 1, 1), (may, None, "STRASSE", 2, 2),
                   (may, "BROOKLYN", "Ca-fé", 1, 1), (june, "BROOKLYN", "CAFE", 1, 0)}
    upper = trends.complaint_trends(table.withColumns({c: F.upper(c) for c in ("borough", "complaint_type")}))
    assert sorted(r["requests"] for r in upper.collect()) == sorted(r[3] for r in got)


def test_backlog_equals_counting_every_request(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    exact = [dt.timedelta(0), dt.timedelta(microseconds=1), -dt.timedelta(microseconds=1)]

    def time():
        day = rng.choice([start + dt.timedelta(days=rng.randrange(420)), dt.datetime(2024, rng.randrange(1, 13), 1),
                          dt.datetime(2024, rng.randrange(4, 13), 1) - dt.timedelta(days=91)])
        return day + rng.choice(exact)

    rows = [(time(), rng.choice([None, time(), time()]), rng.choice(["A", "a", None]), None, None) for _ in range(400)]
    rows.append((start, start + dt.timedelta(days=40), "alone", None, None))
    as_of = dt.datetime(2025, 2, 1)
    expected = {}
    for month in [dt.datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(14)]:
        if month <= as_of:
            for created, closed, agency, *_ in rows:
                if created < month and (closed is None or closed >= month):
                    n = expected.setdefault((month, agency), [0, 0])
                    n[0] += 1
                    n[1] += created <= month - dt.timedelta(days=91)
    got = {(r["month_end"], r["agency"]): [r["open_requests"], r["long_open"]]
           for r in trends.open_backlog(spark.createDataFrame(rows, COLUMNS), str(as_of)).collect()}
    assert got == expected and ("alone" in {a for _, a in got})
