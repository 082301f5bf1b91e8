"""Encoding equals repeated search for the lowest pair, and the installed library; decoding gives the text back."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from civicflow.llm import byte_pairs as bp


@pytest.fixture(scope="module")
def rank_file(tokenizer):
    return os.path.join(os.path.dirname(tokenizer), "byte_bpe_multi_50k.tiktoken")


def merged_by_hand(piece, ranks):
    if piece in ranks:
        return [ranks[piece]]
    tokens = [bytes([b]) for b in piece]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[t] for t in tokens]
        _, i = min(pairs)
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]


def test_merges_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(40):
        tokens = [bytes([b]) for b in b"abc"]
        for _ in range(12):
            tokens.append(rng.choice(tokens) + rng.choice(tokens))
        ranks = {t: i for i, t in enumerate(rng.sample(sorted(set(tokens)), len(set(tokens))))}
        for _ in range(60):
            piece = bytes(rng.choices(b"abc", k=rng.randrange(1, 40)))
            assert bp.merge_bytes(piece, ranks) == merged_by_hand(piece, ranks), piece


def test_documents_equal_the_library_and_come_back(corpus, rank_file, spark):
    import tiktoken

    with open(rank_file, "rb") as f:
        library = tiktoken.Encoding("test", pat_str=bp.SPLIT, mergeable_ranks=bp.read_ranks(f.read()), special_tokens={})
    rng = random.Random(6)
    texts = [None, "", " ", "a", "\x00\x1c\x85 \n\n x\r\n", "<|endoftext|> it's we'LL", "ß" * 30_000, " " * 5_000 + "x", "中文👍🏽" * 300, "same", "same"]
    texts += ["".join(rng.choices("abcdé 1.'\n字", k=rng.randrange(400))) for _ in range(80)]
    docs = corpus(texts).withColumn("ids", bp.encoded(F.col("text"), rank_file, spark))
    rows = docs.withColumn("back", bp.decoded(F.col("ids"), rank_file, spark)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["back"]) == text.encode()
    hashes = {r["doc_id"]: tuple(r)[1:] for r in bp.round_trips(corpus(texts), rank_file).collect()}
    assert hashes == {r["doc_id"]: (len(r["ids"]), *(hashlib.sha256(x).hexdigest() for x in (
        ",".join(map(str, r["ids"])).encode(), (texts[r["doc_id"]] or "").encode()))) for r in rows}


def test_empty_table_and_null_ids(corpus, rank_file, spark):
    docs = corpus(["a"])
    assert docs.where("false").select(bp.encoded(F.col("text"), rank_file, spark)).count() == 0
    assert bp.round_trips(docs.where("false"), rank_file).count() == 0
    assert bytes(docs.select(bp.decoded(F.lit(None).cast("array<int>"), rank_file, spark)).first()[0]) == b""
