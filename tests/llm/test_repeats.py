"""Removed bytes equal those that comparing every window of every document gives."""

import hashlib
import random
import time

from civicflow.llm import repeats


def plain_removal(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(corpus, texts, length):
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeats.remove_repeats(corpus(texts), length=length).collect()}
    want = plain_removal(texts, length)
    assert {i for i in want if got.get(i) != want[i]} == set() and len(got) == len(want)


def test_removal_equals_brute_force(spark, corpus):
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(60, 900))) for _ in range(12)]
    texts = [None, "", "a" * 700, "ab" * 400, "x", "a" * 99, "a" * 100, "é" * 200]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += ["".join(rng.choice("xyz ") for _ in range(rng.randrange(90))), p[a:] if rng.random() < 0.5 else p]
        texts.append("".join(parts))
    check(corpus, texts, 100)
    for size in ("1", "5"):     # few rows in a batch, so that groups run over many
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            check(corpus, texts[:60], 100)
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(corpus):
    assert repeats.remove_repeats(corpus(["a"]).where("false")).count() == 0


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        text = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(14))]
        assert repeats.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_order_of_a_long_text():
    """A million symbols, among them a passage many times over, are ordered in seconds."""
    rng = random.Random(2)
    passage = [rng.randrange(256) for _ in range(5_000)]
    text = passage * 100 + [rng.randrange(256) for _ in range(500_000)]
    began = time.process_time()
    order = repeats.suffix_order(text, 100)
    assert time.process_time() - began < 4
    assert sorted(order) == list(range(len(text)))
    assert all(text[i:i + 100] <= text[j:j + 100] for i, j in zip(order[::50], order[1::50]))
