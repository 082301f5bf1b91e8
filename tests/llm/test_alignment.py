"""Groups, links and corpus counts equal those worked out from the set of token ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np

from civicflow.llm import alignment


def spans(lengths):
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends[:-1]], ends))


def test_align_equals_a_comparison_of_all_tokens():
    rng = random.Random(8)
    for _ in range(200):
        total = rng.randrange(1, 60)
        sides = []
        for _ in "ab":
            cuts = sorted(rng.sample(range(1, total), rng.randrange(total)))
            sides.append(np.diff([0, *cuts, total]))
        a, b = map(spans, sides)
        found = alignment.align(*sides)
        links = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
        assert list(zip(found.link_a.tolist(), found.link_b.tolist())) == links
        assert found.end_together.tolist() == [a[i][1] == b[j][1] for i, j in links]
        both = sorted({x[1] for x in a} & {y[1] for y in b})
        for is_b, place, group in zip(found.is_b, found.token, found.group):
            end = (b if is_b else a)[place][1]
            assert group == sum(x < end for x in both)


def test_documents(corpus, tokenizer):
    from tokenizers import Tokenizer

    folder = os.path.dirname(tokenizer)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(9)
    words = "the naïve tokenisation of Überraschung  isn't <s> </s> <|endoftext|> <0x41> 中文 👍🏽 1234 \n\t x".split(" ")
    texts = [None, "", " ", "a", "▁", "same text", "same text", "é ﬁ", "tab\t\r\n", "y" * 20_000, "\x00"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]
    rows = {r["doc_id"]: r for r in alignment.align_tokenisers(corpus(texts), *files).collect()}
    assert len(rows) == len(texts)

    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        both = alignment.Tokenisers(a.read(), b.read())
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    expected, links, used = {}, {}, 0
    for i, text in enumerate(texts):
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, both.b.encode(text or "")
        a_bytes, b_bytes = [both.a_bytes[x] for x in a], [both.b_bytes[x] for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            expected[i], links[i] = (0, 0, 0, ""), []
            continue
        used += 1
        a_end, b_end = ({e: k for k, (_, e) in enumerate(spans([len(t) for t in x]))} for x in (a_bytes, b_bytes))
        groups, at = [], (0, 0)
        for end in sorted(a_end.keys() & b_end.keys()):
            to = a_end[end] + 1, b_end[end] + 1
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), at, to)))
            at = to
        expected[i] = len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()
        links[i] = [(a[a_end[e]], b[b_end[e]]) for e in a_end.keys() & b_end.keys()]
    assert used > 60
    counts = Counter(x for each in links.values() for x in each)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    for i, r in rows.items():
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) == expected[i], texts[i]
        assert r["n_links"] == len(links[i]) and r["count_sum"] == sum(counts[x] for x in links[i])
        assert r["n_best"] == sum(counts[x] == highest[x[1]] for x in links[i])


def test_empty_table(corpus, tokenizer):
    folder = os.path.dirname(tokenizer)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokenisers(corpus(["a"]).where("false"), *files).count() == 0
