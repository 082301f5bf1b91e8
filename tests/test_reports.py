"""What the loading and replica jobs report beside their tables, and which delivery wins a key."""

import logging

from civicflow import queries as q


def test_differing_window_is_warned_about(spark, sf0001, caplog):
    rows = {y: q.reconcile_window(spark, sf0001, y).first() for y in (2021, 2022, 2023)}
    for year, row in rows.items():
        assert (f"window {year} differs" in caplog.text) == (not row["matches"])
