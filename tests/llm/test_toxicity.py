"""Disguised words are restored, and labels are predicted on held-out documents.  All insults are made up for the test."""

import pytest
from pyspark.sql import functions as F

from civicflow.llm import queries, toxicity


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.character_model(corpus(["the idiot and the moron were stupid losers in the little city"] * 20 + [None, ""]))


@pytest.mark.parametrize("seen, meant", [
    ("1d10t", "idiot"), ("m0r0n", "moron"), ("i.d.i.o.t", "idiot"), ("stuuuupid", "stupid"), ("$tup1d", "stupid"), ("little", "little"),
])
def test_restores_disguises(model, seen, meant):
    assert toxicity.restore(seen, model) == meant


def test_doubled_letters_are_read_like_any_disguise(model):
    words = ["little", "stuupid", "iddiot", "llooss", "moronn", "aa", "éé", "losser", "stuppidd"]
    assert [toxicity.restore_doubled(w, model.tolist()) for w in words] == [toxicity.restore(w, model) for w in words]


def test_finds_disguises_in_texts(model):
    words = toxicity.Restorer(model).words("You are an i d i o t, a m0ron. A plain day, 12.5 km!")
    assert {"idiot", "moron", "plain", "day"} <= words


@pytest.mark.parametrize("text, meant", [
    ("such an 1d10t!", "idiot"), ("a m0r0n5", "morons"), ("l0$3r5", "losers"), ("lo$$", "los"), ("stuupid", "stupid"),
    ("t h e i d i o t a n d t h e m o r o n w e r e s t u p i d l o s e r s i n t h e l i t t l e c i t y", "moron"),
])
def test_finds_marks_at_the_end_doublings_and_spaced_sentences(model, text, meant):
    assert meant in toxicity.Restorer(model).words(text)


def test_spaced_letters_of_two_words(corpus):
    model = toxicity.character_model(corpus(["you are an idiot and you know it"] * 20))
    assert {"you", "idiot"} <= toxicity.Restorer(model).words("y o u i d i o t")


def test_learns_from_labels_and_sees_through_disguise(spark, corpus):
    docs = corpus(["you idiot there"] * 40 + ["the nice city there"] * 60 + ["an 1d10t here", "a nice day", None, "", "12 !"])
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(100)] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 105 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    assert [got[i]["predicted"] for i in (0, 50, 100, 101, 102, 103, 104)] == [1, 0, 1, 0, 0, 0, 0]
    assert toxicity.score_toxicity(docs, labels.where("false")).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0


def test_held_out_labels(spark, sf001):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [(labels[r["doc_id"]], r["predicted"]) for r in queries.toxicity_scores(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(a == b for a, b in held) >= 0.85 * len(held)


def test_threshold_counts_every_labelled_document(spark):
    """Most scores are far apart, and only a few documents of 60,000 decide where the threshold lies between them."""
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    toxic = (ids.doc_id % 2 == 0)
    odd = ids.doc_id.isin(20_000, 30_002, 40_004)
    own = F.when(odd, 0.4).when(toxic, 0.8).otherwise(0.2)
    scores = ids.select("doc_id", own.alias("if_toxic"), own.alias("if_clean"))
    labels = ids.select("doc_id", toxic.cast("int").alias("toxic"))
    assert toxicity.fit_threshold(scores, labels, "doc_id") == pytest.approx(0.3)
