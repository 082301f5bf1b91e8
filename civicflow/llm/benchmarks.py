"""Documents that contain items of an evaluation benchmark, also reworded, found by latent semantic retrieval.

Texts are cut into overlapping passages of 32 words, weighted by TF-IDF over the words that the benchmark uses, which are counted
in all documents.  A randomised SVD of the benchmark's passages, computed as sums over Spark tasks, gives a space of 128 dimensions;
each benchmark passage is compared in it with every passage of every document.  Where the cosine is high for what the space keeps of the benchmark passage, the longest
common subsequence of words decides, and for looser wordings also whether the answer is there.  Documents are only mapped, never
shuffled.

The benchmark is searched for in blocks of about a megabyte of text, whatever its size; one block's items, words and vectors are
what every task holds.  Within a block, every 200 items have a space of their own, as 128 dimensions can't tell many more apart.
A space is fitted on all of its items and on nothing else, so no choice of documents has a say in what is found.

Defined cases: null and empty texts contain nothing; items of fewer than eight words can't be told from chance and are not searched
for; an item that stands in a document twice is reported once; repeated rows are reported alike; with an empty table the result is empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.shared import byte_batches, hashed_words

STEP = 16                  # words from one passage to the next; a passage has two steps
DIMENSIONS = 128
COSINE = 0.35              # between an item's latent vector and a whole passage, as a share of a verbatim copy's, for a closer look
WHOLE, REWORDED = 0.8, 0.5  # share of an item's weight in common order: enough alone, and enough with the answer
ANSWER = 0.8               # share of the answer's weight in common order
LEAST_WORDS = 8
BLOCK_BYTES = 1 << 20
SPACE_ITEMS = 200          # items that share a latent space, at most

# Lower case for ASCII letters; other ASCII characters than letters and digits separate words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the plain words of all texts, and where each text's words begin (one more at the end)."""
    return hashed_words([t.translate(_PLAIN) for t in texts])


@dataclass
class Vocabulary:
    """The words of a block of items, in the order of their hashes, and what each weighs; ``other`` is for all other words."""

    words: np.ndarray
    idf: np.ndarray
    other: float

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of the words in the vocabulary; one past its end for words it lacks."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))

    def weights(self) -> np.ndarray:
        return np.append(self.idf, self.other).astype(np.float32)


def steps_of(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, text) of every step of 16 words, none of which crosses into the next text."""
    n = -(-np.diff(limits) // STEP)
    text = np.repeat(np.arange(len(n)), n)
    return limits[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def step_vectors(terms: np.ndarray, start: np.ndarray, weights: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the words' rows of ``space``, and squared TF-IDF length, of every step."""
    sums = np.empty((len(start), space.shape[1]), np.float32)
    for i in range(0, len(start), 2048):        # bounds the memory that a very long text takes
        a = start[i]
        b = start[i + 2048] if i + 2048 < len(start) else len(terms)
        sums[i:i + 2048] = np.add.reduceat(space[terms[a:b]], start[i:i + 2048] - a, axis=0)
    return sums, np.add.reduceat(weights[terms] ** 2, start)


def passage_vectors(terms: np.ndarray, limits: np.ndarray, weights: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, ...]:
    """(vector, start, text) of every passage, with vectors divided by the passage's whole length in TF-IDF space.

    ``space`` has a row for each word and one of zeros for words outside the vocabulary.
    """
    start, text = steps_of(limits)
    if not len(start):
        return np.zeros((0, space.shape[1]), np.float32), start, text
    sums, squares = step_vectors(terms, start, weights, space)
    paired = text[1:] == text[:-1]
    sums[:-1] += sums[1:] * paired[:, None]
    squares[:-1] += squares[1:] * paired
    return sums / np.sqrt(squares)[:, None], start, text


def count_documents(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each of ``words`` occurs, and the number of documents."""
    known = Vocabulary(words, np.zeros(0), 0.0)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(words) + 1, np.int64)
        for part in parts:
            for _, texts in byte_batches(part["text"]):
                found, limits = word_hashes(texts)
                at = known.find(found)
                text = np.repeat(np.arange(len(texts)), np.diff(limits))[at < len(words)]
                total[:-1] += np.bincount(np.unique(text * len(words) + at[at < len(words)]) % len(words), minlength=len(words))
                total[-1] += len(texts)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"word": seen, "n": total[seen]})

    out = np.zeros(len(words) + 1, np.int64)
    for r in docs.mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r["word"]] = r["n"]
    return out[:-1], int(out[-1])


def gram_product(texts: DataFrame, vocabulary: Vocabulary, right: np.ndarray) -> np.ndarray:
    """AᵀA times ``right``, where the rows of A are TF-IDF vectors of 16 words, of length one.  ``texts`` has a ``text``.
    Tasks return sums for 1,024 words at a time, which are added up by Spark."""
    width, weights = right.shape[1], vocabulary.weights()
    space = np.vstack((right * vocabulary.idf[:, None], np.zeros((1, width)))).astype(np.float32)

    def multiply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(right.shape, np.float32), False
        for part in parts:
            for _, batch in byte_batches(part["text"], 1 << 18):
                found, limits = word_hashes(batch)
                terms = vocabulary.find(found)
                start, _ = steps_of(limits)
                if not len(start):
                    continue
                seen = True
                vectors, squares = step_vectors(terms, start, weights, space)
                vectors /= squares[:, None]
                step = np.searchsorted(start, np.arange(len(terms)), "right") - 1
                order = np.argsort(terms, kind="stable")[:np.count_nonzero(terms < len(vocabulary.words))]
                for i in range(0, len(order), 1 << 15):
                    part_of = order[i:i + (1 << 15)]
                    word, first = np.unique(terms[part_of], return_index=True)
                    scaled = vectors[step[part_of]] * weights[terms[part_of]][:, None]
                    total[word] += np.add.reduceat(scaled, first, axis=0)
        for i in range(0, len(right) if seen else 0, 1024):
            yield pd.DataFrame({"first": [i], "sums": [total[i:i + 1024].tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(x, np.float32).astype(float) for x in rows["sums"])
        return pd.DataFrame({"first": rows["first"].iloc[:1], "sums": [sums.tobytes()]})

    out = np.zeros(right.shape)
    for r in texts.mapInPandas(multiply, "first int, sums binary").groupBy("first").applyInPandas(add, "first int, sums binary").collect():
        sums = np.frombuffer(r["sums"]).reshape(-1, width)
        out[r["first"]:r["first"] + len(sums)] += sums
    return out


def latent_space(texts: DataFrame, vocabulary: Vocabulary, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors of the passages, by randomised SVD with one power iteration."""
    width = min(dimensions + 8, len(vocabulary.words))
    start = np.random.default_rng(3).standard_normal((len(vocabulary.words), width))
    basis = np.linalg.qr(gram_product(texts, vocabulary, start))[0]
    small = basis.T @ gram_product(texts, vocabulary, basis)
    _, turn = np.linalg.eigh((small + small.T) / 2)
    return basis @ turn[:, ::-1][:, :dimensions]


def common_share(item: np.ndarray, text: np.ndarray, weight: np.ndarray) -> float:
    """Weight of the heaviest common subsequence of two word lists, as a share of the item's weight."""
    if not np.isin(item, text).any():
        return 0.0
    best = np.zeros(len(text) + 1)
    for word, w in zip(item, weight):
        best[1:] = np.maximum(best[1:], best[:-1] + np.where(text == word, w, -1.0))
        best = np.maximum.accumulate(best)
    return float(best[-1] / max(weight.sum(), 1e-9))


def answer_of(text: str) -> str:
    """An item's last sentence, where it has no answer of its own."""
    return re.split(r"(?<=[.!?:])\s+", text.strip())[-1]


@dataclass
class Space:
    """The latent space of some items, and their passages in it as vectors of length one."""

    vocabulary: Vocabulary
    folded: np.ndarray      # a row for each word, times its weight, and one of zeros
    queries: np.ndarray
    kept: np.ndarray        # length that each passage had in the space, of one in all: the cosine of a verbatim copy
    start: np.ndarray       # where in its item each passage begins
    item: np.ndarray
    first: int              # number of the first item
    counts: np.ndarray      # how often each word (row) stands in each item

    def possible(self, terms: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each text and item, whether the text has enough of the item's words in any order."""
        text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
        enough = [np.zeros((0, self.counts.shape[1]), bool)]
        for a in range(0, len(limits) - 1, 256):
            b = min(a + 256, len(limits) - 1)
            there = np.zeros((b - a, len(self.counts) + 1), np.float32)
            there[text[limits[a]:limits[b]] - a, terms[limits[a]:limits[b]]] = 1
            enough.append(there[:, :-1] @ self.counts >= REWORDED * self.counts.sum(axis=0))
        return np.concatenate(enough)

    def candidates(self, found: np.ndarray, limits: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """(cosine, text, item, where the item would begin) for passages near one of an item's, highest cosines first."""
        terms = self.vocabulary.find(found)
        vectors, start, text = passage_vectors(terms, limits, self.vocabulary.weights(), self.folded)
        possible = self.possible(terms, limits)
        hits = [np.zeros((0, 3))]
        for a in range(0, len(vectors), 4096):
            for b in range(0, len(self.queries), 4096):
                cosine = vectors[a:a + 4096] @ self.queries[b:b + 4096].T
                p, q = np.nonzero(cosine >= COSINE * self.kept[b:b + 4096])
                likely = possible[text[p + a], self.item[q + b] - self.first]
                p, q = p[likely], q[likely]
                hits.append(np.stack((p + a, q + b, cosine[p, q]), axis=1))
        hits = np.concatenate(hits)
        hits = hits[np.argsort(-hits[:, 2], kind="stable")]
        p, q = hits[:, 0].astype(int), hits[:, 1].astype(int)
        return zip(hits[:, 2].tolist(), text[p].tolist(), self.item[q].tolist(), (start[p] - self.start[q]).tolist())


def fit_space(spark: SparkSession, items: list[str], first: int, vocabulary: Vocabulary) -> Space:
    """The space of the items, which are numbered from ``first``."""
    found, limits = word_hashes([t.encode("utf-8", "replace") for t in items])
    own = np.unique(found)
    vocabulary = Vocabulary(own, vocabulary.idf[vocabulary.find(own)], vocabulary.other)
    space = latent_space(spark.createDataFrame([(t,) for t in items], "text string"), vocabulary)
    folded = np.vstack((space * vocabulary.idf[:, None], np.zeros((1, space.shape[1])))).astype(np.float32)
    queries, start, item = passage_vectors(vocabulary.find(found), limits, vocabulary.weights(), folded)
    kept = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    counts = np.zeros((len(own), len(items)), np.float32)
    np.add.at(counts, (vocabulary.find(found), np.repeat(np.arange(len(items)), np.diff(limits))), 1)
    return Space(vocabulary, folded, queries / kept[:, None], kept, start - limits[item], item + first, first, counts)


def find_items(docs: DataFrame, items: list[tuple[int, str, str]]) -> DataFrame:
    """(id, item, cosine, common, answer) for the items (id, text, answer) of one block; ``docs`` has ``id`` and ``text``."""
    item_words, item_limits = word_hashes([text.encode("utf-8", "replace") for _, text, _ in items])
    words = np.unique(item_words)
    seen, n_docs = count_documents(docs.select("text"), words)
    vocabulary = Vocabulary(words, np.log((n_docs + 1) / (seen + 0.5)).clip(0.01), math.log(2 * n_docs + 2))
    n_spaces = math.ceil(len(items) / SPACE_ITEMS)
    cuts = [len(items) * i // n_spaces for i in range(n_spaces + 1)]
    spaces = [fit_space(docs.sparkSession, [text for _, text, _ in items[a:b]], a, vocabulary) for a, b in zip(cuts, cuts[1:])]

    weights = vocabulary.weights()
    whole = [item_words[a:b] for a, b in zip(item_limits, item_limits[1:])]
    listed = [words.tolist() for words in whole]
    answers = [word_hashes([answer.encode("utf-8", "replace")])[0] for _, _, answer in items]
    ids = [i for i, _, _ in items]

    def in_order(words: np.ndarray, near: np.ndarray) -> float:
        """The lower of two shares, by weight and by number of words: neither one rare word nor many common ones suffice."""
        weight = weights[vocabulary.find(words)]
        return min(common_share(words, near, weight), common_share(words, near, np.ones(len(words))))

    def judge(item: int, near: np.ndarray) -> tuple[float, float] | None:
        """Shares of the item and of its answer in a stretch of text, if they make it a copy."""
        there = set(near.tolist())
        if sum(map(there.__contains__, listed[item])) < REWORDED * len(listed[item]):     # too few in any order
            return None
        common = in_order(whole[item], near)
        if common < REWORDED:
            return None
        answer = in_order(answers[item], near)
        return (common, answer) if common >= WHOLE or answer >= ANSWER else None

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for i, texts in byte_batches(part["text"], 1 << 19):
                found, limits = word_hashes(texts)
                done, seen_at = set(), set()
                for space in spaces:
                    for cosine, t, item, begin in space.candidates(found, limits):
                        if (t, item) in done or (t, item, begin // STEP) in seen_at:
                            continue
                        seen_at.add((t, item, begin // STEP))
                        slack = STEP + len(whole[item]) // 8
                        near = found[max(limits[t], begin - slack):min(limits[t + 1], begin + len(whole[item]) + slack)]
                        if verdict := judge(item, near):
                            done.add((t, item))
                            out.append((part["id"].iloc[i + t], ids[item], cosine, *verdict))
            yield pd.DataFrame(out, columns=["id", "item", "cosine", "common", "answer"])

    return docs.mapInPandas(search, "id long, item long, cosine double, common double, answer double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """(id, item, cosine, common, answer): every benchmark item that a document contains, with the shares of its weighted words
    and of its answer's that stand there in order.  Without ``answer_col`` an item's last sentence is its answer."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"),
                             (F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("answer")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        wanted = [(r["item"], r["text"], r["answer"] or answer_of(r["text"])) for r in sorted(rows, key=lambda r: (r["item"] is None, r["item"] or 0, r["text"]))
                  if len(word_hashes([r["text"].encode("utf-8", "replace")])[0]) >= LEAST_WORDS]
        if wanted:
            part = find_items(texts, wanted)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "id long, item long, cosine double, common double, answer double")
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item.  Rows without an id are kept."""
    found = benchmark_matches(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
