"""Sketches agree with exact shingle sets, and merging parts equals sketching the whole."""

import hashlib
import random

import numpy as np
import pytest

from civicflow.llm import fingerprints as fp


def exact(a, b):
    def shingles(t):
        w = t.split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x | y else 1.0


def test_estimates_are_near_the_exact_values():
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    whole, part = " ".join(base), " ".join(base[:1500])
    a, b = fp.sketches([whole, part])
    assert fp.resemblance(a, b) == pytest.approx(exact(whole, part), abs=0.15)
    assert fp.containment(b, a) == pytest.approx(1, abs=0.25)
    assert fp.distinct_shingles(a) == pytest.approx(2996, rel=0.3)
    assert fp.resemblance(a, a) == 1


def test_short_texts_are_exact():
    texts = ["a b c d e f g", "a b c d e f x", "a b", "", None, "  \n "]
    s = fp.sketches(texts)
    assert [len(x) for x in s] == [3, 3, 1, 0, 0, 0]
    assert fp.resemblance(s[0], s[1]) == pytest.approx(exact(texts[0], texts[1]))
    assert (fp.resemblance(s[3], s[4]), fp.resemblance(s[0], s[3])) == (1, 0)
    assert all((fp.unpack(fp.pack(x)) == x).all() for x in s)


def test_merged_parts_equal_the_union(spark):
    texts = [" ".join(f"{k}-{i}" for i in range(300)) for k in range(4)]
    rows = [(i, t, k) for i, t in enumerate(texts) for k in ("all", f"own{i}")] + [(9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    sketched = fp.fingerprint_documents(docs.select("doc_id", "text").distinct()).join(docs.select("doc_id", "site"), "doc_id")
    got = {r["site"]: r["fingerprint"] for r in fp.merge_fingerprints(sketched, "site").collect()}
    assert got["all"] == fp.pack(np.unique(np.concatenate(fp.sketches(texts)))[:fp.K])
    assert got["own2"] == fp.pack(fp.sketches(texts)[2]) and got[None] == ""


def test_documents_are_compared_with_their_successors(corpus):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("alpha beta gamma déjà vu 𝒳 omega".split()) for _ in range(rng.randrange(60))) for _ in range(90)]
    rows = [(i * 7, t) for i, t in enumerate(texts)] + [(5, None), (6, ""), (10**12, "x" * 300_000)]
    got = {r["doc_id"]: r for r in fp.compare_with_edits(corpus(rows)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["near_edited"] == pytest.approx(exact(text, edited)) and r["near_next"] == pytest.approx(exact(text, after))


def test_empty_and_single_tables(corpus):
    assert fp.compare_with_edits(corpus(["x"]).where("false")).count() == 0
    assert fp.compare_with_edits(corpus(["one two"])).first()["near_next"] == 1
