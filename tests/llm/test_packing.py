"""Packed pieces hold exactly the tokeniser's ids, and bins are as few as a lower bound allows."""

import random
import zlib
from collections import defaultdict

import numpy as np

from civicflow.llm import packing


def test_pieces_round_trip(corpus, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    odd = [None, "", "  \n\t ", "It's 12\u00a0o'clock\x0b\x1cΣΑΣ İstanbul e\u0301 中文字 👍🏽 don't", "<|endoftext|> x", "a" * 30_000]
    texts = odd + [" ".join(rng.choice("The quick,brown FOX's\tden über 42! naïve".split(" ")) for _ in range(rng.choice((5, 90, 4000)))) for _ in range(60)]
    whole = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(corpus(texts), tokenizer, length=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())) for k in range(0, len(ids), 512)]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512


def test_evolution_beats_or_equals_best_fit():
    rng = random.Random(4)
    triples = []
    for _ in range(60):     # each three fill a bin exactly, which greedy packing misses
        a, b = rng.randrange(260, 400), rng.randrange(260, 400)
        triples += [a, b, 1000 - a - b]
    greedy = packing.Packing(triples, 1000).place(list(range(180)))
    best = packing.evolve(triples, 1000, [], 1, children=200)
    assert 60 <= len(best.bins) <= len(greedy.bins)
    assert sorted(i for b in best.bins for i in b) == list(range(180)) and min(best.room) >= 0


def test_empty_table(corpus, tokenizer):
    assert packing.pack_documents(corpus(["a"]).where("false"), tokenizer).count() == 0
