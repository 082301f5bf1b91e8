"""The tree search finds exactly the links that comparing all pairs finds."""

import random
import re

import numpy as np
import pytest
import xxhash

from civicflow.llm import simhash
from civicflow.llm.components import connected_components


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def roots(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_fingerprints_follow_the_definition():
    for text in ["", None, "One", "One Two", "ÄÖ Two\tthree\x0bfour\u00a0five SIX", "a b c " * 50, "x y z w"]:
        assert simhash.simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("depth", [0, 3])
def test_links_equal_brute_force(depth):
    rng = random.Random(depth)
    values = {rng.getrandbits(64) for _ in range(1200)}
    for v in list(values)[:500]:
        for _ in range(rng.randrange(5)):
            v ^= 1 << rng.randrange(64)
            values.add(v)
    values = np.array(sorted(values), np.uint64)
    links = [(i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2) if i < j]
    nodes = simhash.upper_splits(values[::3], depth)
    place, shard, own = simhash.shards_of(values, nodes, 2)
    assert sorted(place[own]) == list(range(len(values)))
    found = []
    for s in np.unique(shard):
        at = np.concatenate((place[(shard == s) & own], place[(shard == s) & ~own]))
        root = simhash.link_within(values[at], int(own[shard == s].sum()))
        found += [(at[i], at[r]) for i, r in enumerate(root) if i != r]
    assert roots(len(values), found) == roots(len(values), links)


def test_groups_of_documents(corpus, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 40)
    rng = random.Random(5)
    texts = [None, "", " \n", "solo"]
    for _ in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        texts += [" ".join(words), " ".join(words), " ".join([*words[:-1], "changed"])]
    prints = [plain_simhash(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(corpus(texts)).collect()}
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots(len(texts), links)))}
    kept = simhash.keep_one_per_group(corpus(texts))
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in got.values()} and "n_chars" in kept.columns


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (0, 1)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
