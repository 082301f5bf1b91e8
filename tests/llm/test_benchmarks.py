"""Benchmark items are found whole and reworded, in documents of any length, and clean documents are left alone."""

import random

import numpy as np

from civicflow.llm import benchmarks


def made_up(rng, n):
    """Invented text: a few very frequent words among many rare ones."""
    return [rng.choice("the of and to in".split()) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.2)) % 20000}" for _ in range(n)]


def test_items_are_found(spark, corpus):
    rng = random.Random(8)
    items = [made_up(rng, rng.randrange(16, 60)) for _ in range(40)]
    texts, planted = [None, "", "one two", "the " * 5000], set()
    for k in range(200):
        words = made_up(rng, rng.choice((20, 300, 6000)))
        if k % 4 == 0:
            item, at = k // 4 % 40, rng.randrange(len(words))
            told = [w for i, w in enumerate(items[item]) if k % 8 or i % 9 != 4]    # every other one lacks some words
            words[at:at] = [*told, "indeed"]
            planted.add((len(texts), item))
        texts.append(" ".join(words))
    bench = spark.createDataFrame([(i, " ".join(w).capitalize() + ".") for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "the of and")],
                                  "item_id long, text string")
    rows = benchmarks.benchmark_matches(corpus(texts), bench).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert len(rows) == len(found) and found <= planted and len(found) >= 0.95 * len(planted)
    kept = benchmarks.without_benchmark(corpus(texts), bench)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert "n_chars" in kept.columns
    assert benchmarks.benchmark_matches(corpus(texts), bench.where("false")).count() == 0
    assert benchmarks.benchmark_matches(corpus(texts).where("false"), bench).count() == 0


def test_no_choice_of_documents_decides(spark, corpus):
    """The same documents under other ids give the same matches with the same cosines."""
    rng = random.Random(4)
    items = [" ".join(made_up(rng, 30)) for _ in range(50)]
    texts = [" ".join(made_up(rng, 30)) + " " + items[k % 50] * (k % 9 == 0) for k in range(5000)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = []
    for shift in (0, 1_000_000):
        rows = benchmarks.benchmark_matches(corpus([(k + shift, t) for k, t in enumerate(texts)]), bench).collect()
        found.append({(r["doc_id"] - shift, r["item_id"]): r["cosine"] for r in rows})
    assert found[0].keys() == found[1].keys() and len(found[0]) > 500
    assert all(abs(c - found[1][pair]) < 1e-4 for pair, c in found[0].items())


def plain(text):
    """The words of a text with blanks around each, so that a word sequence is a substring."""
    return b" " + b" ".join((text or "").encode().translate(benchmarks._PLAIN).split()) + b" "


def test_verbatim_items_are_found_in_a_large_benchmark(spark, data_root):
    """Compared with an exact search for the word sequences; most items are cut from the documents themselves."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    given = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/sf0.1/benchmark.parquet").collect()]
    texts = {r["doc_id"]: plain(r["text"]) for r in docs.collect()}
    leaks = {(d, i) for i, t in given for d, text in texts.items() if plain(t) in text}
    some = {d for d, _ in leaks} | {d for d in texts if d % 10 == 0}
    sources = [d for d in sorted(some) if texts[d].count(b" ") > 200][:800]
    more = [(1_000_000 + d, " ".join(texts[d].decode("utf-8", "replace").split()[100:140])) for d in sources]
    docs = docs.where(docs.doc_id.isin(some))
    for items, wanted in ((given, leaks), (given + more, leaks | {(d, 1_000_000 + d) for d in sources})):
        bench = spark.createDataFrame(items, "item_id long, text string")
        found = {(r["doc_id"], r["item_id"]) for r in benchmarks.benchmark_matches(docs, bench).collect()}
        assert len(wanted) > 200 and len(wanted - found) <= 0.01 * len(wanted)


def test_common_share_equals_plain_recursion():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        weight = np.array([1.0 + x for x in a])
        table = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + weight[i] * (x == y))
        assert np.isclose(benchmarks.common_share(np.array(a), np.array(b), weight), table[-1][-1] / weight.sum())
