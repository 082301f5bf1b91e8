"""Cleaning reads a line's coordinates once."""

from civicflow.operators.cleaning import clean_requests
from civicflow.schemas import RAW_ROW_SCHEMA


def test_box_compares_numbers_not_text(spark):
    """What follows the aggregate works on parsed coordinates; a filter on their text would parse it for every bound."""
    made_up = {"file_path": "a.csv", "line_no": 1, "unique_key": "1", "created_date": "1/2/2024 3:04:05 PM", "latitude": " 40.7", "longitude": "-74\t"}
    cleaned = clean_requests(spark.createDataFrame([{n: made_up.get(n) for n in RAW_ROW_SCHEMA.names}], RAW_ROW_SCHEMA))
    after, found, _ = cleaned._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate [")
    assert found and "[eE]" not in after
    assert [(float(r["latitude"]), float(r["longitude"])) for r in cleaned.collect()] == [(40.7, -74.0)]
