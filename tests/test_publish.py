"""Loads and syncs worked out in one pass equal a plain loop over the files."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType
from civicflow.operators import history
from civicflow.operators.cleaning import clean_requests
from civicflow.plans.publish import publish_csv_exports
from civicflow.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA
from tests.compare import norm


def year_of(values):
    return values[0].year if values[0] else None


def loop(stored, documents, loads, syncs):
    """File by file: {key: values} after each load, and {_id: (values, tags)} after the last sync."""
    states, stored, documents = [dict(stored)], dict(stored), dict(documents)
    for rank in range(1, max([*loads, *syncs], default=0) + 1):
        if rank in loads:
            year, rows = loads[rank]
            stored = {k: v for k, v in stored.items() if year is None or year_of(v) != year} | rows
        if rank in syncs:
            documents = {k: d for k, d in documents.items() if year_of(d[0]) != syncs[rank]}
            documents |= {k: (v, documents.get(k, (None, None))[1]) for k, v in stored.items() if year_of(v) == syncs[rank]}
            assert sum(year_of(d[0]) == syncs[rank] for d in documents.values()) == sum(year_of(v) == syncs[rank] for v in stored.values())
        states.append(stored)
    return states, documents


@pytest.mark.parametrize("seed", range(4))
def test_random_loads(spark, seed):
    """Made-up requests that move between three years, arrive again unchanged, and are cleared by other files."""
    rng = random.Random(seed)

    def value():
        return (dt.datetime(rng.choice((2020, 2021, 2022)), 1, 1), None, rng.choice("ab"), None, None, None, None, None)

    n = 12
    stored = {k: value() for k in range(25)}
    documents = {k: ((rng.choice([value()[0], None]), *value()[1:]), rng.choice([None, ["t"]])) for k in range(10, 40)}
    loads = {r: (rng.choice((2020, 2021, 2022, None)), {rng.randrange(45): value() for _ in range(12)}) for r in range(1, n) if rng.random() < 0.7}
    syncs = {r: rng.choice((2020, 2021, 2022, 2023)) for r in range(1, n) if rng.random() < 0.8}
    states, final = loop(stored, documents, loads, syncs)

    table = spark.createDataFrame([(k, *v) for k, v in stored.items()], REQUEST_SCHEMA)
    versions = spark.createDataFrame([(*r, rank) for rank, (_, rows) in loads.items() for r in ((k, *v) for k, v in rows.items())],
                                     StructType([*REQUEST_SCHEMA.fields, StructField("load_rank", IntegerType())]))
    spans = history.version_spans(table, versions, spark.createDataFrame([(r, y) for r, (y, _) in loads.items()], "load_rank int, year int")).cache()
    for merged in (spans, history.merge_unchanged(spans)):
        rows = merged.collect()
        for rank, state in enumerate(states):
            now = {r["unique_key"]: tuple(r)[1:9] for r in rows if r["from_rank"] <= rank and (r["to_rank"] is None or rank < r["to_rank"])}
            assert now == state
    spells = sum((s.get(k) != before.get(k)) and k in s for before, s in zip([{}, *states], states) for k in range(45))
    assert len(rows) == spells      # after merging, a version begins only where something changed

    copy = spark.createDataFrame([(k, k, *v, tags) for k, (v, tags) in documents.items()], DOCUMENT_SCHEMA)
    published = history.document_spans(copy, spans, spark.createDataFrame(list(syncs.items()), "load_rank int, year int"))
    got = {r["_id"]: (tuple(r)[2:10], r["tags"]) for r in published.where("to_rank IS NULL").collect()}
    assert got == final
