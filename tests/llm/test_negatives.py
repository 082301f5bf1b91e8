"""Mined negatives equal a search through all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from civicflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, is_anchor):
    kept = {}
    for i, v, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in v):
            kept.setdefault(i, ([math.floor(256 * x) for x in v], label))
    out = set()
    for a, (v, label) in kept.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (w, _) in kept.items() if len(w) == len(v)}
        ranked = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if kept[i][1] == label][:5]:
            near = [i for i in ranked if kept[i][1] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("width", [1, 13, 24])
def test_equals_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    rng = random.Random(width)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(400):
        k = rng.randrange(4)
        v = [round(x + rng.gauss(0, 0.05), 1 if i % 3 else 3) for x in centres[k]]     # rounded ones tie often
        rows.append((i, v, k if rng.random() < 0.8 else rng.randrange(4)))
    rows += [(1000, rows[0][1], None), (1001, None, 1), (1002, [None] * width, 1), (1003, [float("nan")] * width, 1),
             (1004, [float("inf")] * width, 1), (1005, [0.5] * (width + 1), 1), (1006, [], 1), (None, rows[0][1], 1), rows[7], rows[10]]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("vector", F.lit(1)).withColumn("rank", F.lit(2))
    exact = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]     # components as the table holds them
    got = [tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    expected = by_hand(exact, lambda i: i % 5 == 0)
    assert len(got) == len(set(got)) and set(got) == expected
    assert len(expected) > 100


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], SCHEMA)
    assert negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.mine_hard_negatives(table, F.lit(True)).count() == 0      # no positives
    assert negatives.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
