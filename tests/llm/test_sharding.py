"""Every shard gets its share, slots have no gaps, and few keys move when a shard is added."""

from collections import Counter, defaultdict

import zlib

from civicflow.llm.sharding import assign_shards


def test_balance_slots_and_sizes(corpus):
    texts = [None, "", "é" * 10, "x" * 200_000] + ["same"] * 500 + [f"text {i}" for i in range(503)] + [(None, "a"), (None, "a")]
    rows = assign_shards(corpus(texts), 40).collect()
    assert len(rows) == len(texts)
    counts = Counter(r["shard"] for r in rows)
    assert len(counts) == 40 and max(counts.values()) - min(counts.values()) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[0]["size"], by_id[2]["size"]) == (16, 36) and by_id[2]["text_crc32"] == zlib.crc32(("é" * 10).encode())


def test_few_rows_move_with_one_more_shard(corpus):
    docs = corpus([f"{i}" for i in range(4000)])
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(docs, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_fewer_rows_than_shards(corpus):
    assert {r["slot"] for r in assign_shards(corpus(["a", "b"]), 40).collect()} == {0}
    assert assign_shards(corpus(["a"]).where("false"), 40).count() == 0
