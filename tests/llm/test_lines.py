"""Line components equal those of comparing all lines, where similarities are clear of the threshold."""

import random

from civicflow.llm import lines
from civicflow.llm.lines import dedup_lines


def shingles(line):
    return {line[i:i + 10] for i in range(max(1, len(line) - 9))}


def expected(texts):
    kept, out = [], []
    for text in texts:
        lines = []
        for line in text.split("\n"):
            s = shingles(line)
            if not line.strip() or all(len(s & k) < 0.8 * len(s | k) for k in kept):
                lines.append(line)
            if line.strip():
                kept.append(s)
        out.append("\n".join(lines))
    return out


def test_repeated_and_nearly_repeated_lines_go(corpus):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ame", "ilo", "ura", "é")]
    pool = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(60)]
    pool += [line.replace(line.split()[20], "other", 1) for line in pool[:30]]
    pool += ["short", "-", "", "   "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 7))) for _ in range(80)]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(corpus(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_one_change_in_a_short_line(corpus):
    """A changed character or word leaves a near copy; another line of the same words isn't one."""
    line = "The harbour office opens at nine and closes before the last ferry leaves for the islands"
    pairs = [("Please send all questions to the editor by Friday.", "Please send all questions to the edidor by Friday."),
             ("Our shop ships parcels to every town within two working days", "Our shop ships parcels to every town within six working days"),
             (line, line.replace("nine", "five"))]
    other = "The last ferry for the islands leaves before nine and the harbour office closes as it opens"
    rows = dedup_lines(corpus([text for pair in pairs for text in pair] + [other])).collect()
    assert sorted(r["doc_id"] for r in rows if r["text"]) == [0, 2, 4, 6]


def test_large_group_with_distinct_members(corpus):
    base = [f"word{i}" for i in range(60)]
    texts = [" ".join([*base[:k % 60], f"edit{k}", *base[k % 60 + 1:]]) for k in range(300)]
    rows = dedup_lines(corpus(texts)).collect()
    assert [r["doc_id"] for r in rows if r["text"]] == [0]


def test_odd_rows(corpus):
    docs = corpus([(1, None), (2, ""), (3, "same line"), (3, "same line"), (None, "same line\nown line"), (4, "x" * 100_000), (5, "\n\n")])
    rows = [(r["doc_id"], r["text"], r["n_removed"], r["rank"]) for r in dedup_lines(docs).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, None, 0, "x"), (2, "", 0, "x"), (3, "same line", 0, "x"), (3, "same line", 0, "x"), (None, "own line", 1, "x"),
        (4, "x" * 100_000, 0, "x"), (5, "\n\n", 0, "x")], key=str)
    assert dedup_lines(docs.where("false")).count() == 0


def test_unlike_lines_of_one_bucket_are_not_compared_in_full(corpus, monkeypatch):
    """Short lines of few words share buckets without being alike; hardly any pair of them needs its texts."""
    rng = random.Random(4)
    words = [a + b for a in "bdklmnrt" for b in ("am", "ilo", "ura", "en")]
    texts = [" ".join(rng.choice(words) for _ in range(25)) for _ in range(400)]
    compared, verify = [], lines.verified
    monkeypatch.setattr(lines, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    dedup_lines(corpus(texts)).count()
    assert len(compared) == 2 and sum(compared) < len(texts)


def test_edited_copies_are_not_compared_pair_by_pair(corpus, monkeypatch):
    """Copies of one line with many edits each share buckets and much of their text; most pairs of them are ruled out without it."""
    rng = random.Random(9)
    base = [f"{a}{b}{a}" for a in ("harb", "light", "stone", "water", "field", "paper", "north") for b in ("our", "ing", "ed", "ly", "ow", "en", "ish")]
    texts = [" ".join(base)]
    for _ in range(300):
        words = list(base)
        for i in rng.sample(range(len(words)), rng.randrange(1, 12)):
            words[i] = "".join(rng.choice("abcdefghijklmnop") for _ in range(8))
        texts.append(" ".join(words))
    compared, verify = [], lines.verified
    monkeypatch.setattr(lines, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    got = {r["doc_id"]: r["text"] for r in dedup_lines(corpus(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)
    assert sum(compared) < 4 * len(texts), compared
