"""Toxicity scores that see through disguised spelling.

Writers hide words by swapping letters for look-alikes, by spacing letters out and by repeating them.  That is treated as a
noisy channel: every disguised token becomes a lattice of the letters it may stand for, and a Viterbi search finds the
likeliest spelling under a character trigram model counted over the whole corpus.  The restored words are then scored
with term weights learned from labelled documents.

Defined cases: null, empty and letterless texts have no terms and get the lowest score; labels without a document, with a null
``toxic`` or a null id are ignored; without usable labels of both kinds every score is 0; repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import byte_batches, durable

# Letters that a character commonly stands for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "ø": "o",
}
FILLERS = set(".-_*'~^`,:;/\\#%&=")       # characters put between letters, which stand for nothing
LOOKALIKE_COST, FILLER_COST, REPEAT_COST = 1.0, 0.4, 0.6   # in nats
LONGEST_DISGUISE = 40                     # characters; longer tokens are codes, paths or keys, not words

PREFIXES = (4, 5, 6, 7)
PRIOR_DOCS = 8.0        # documents' worth of doubt against a term's own counts
LEAST_DOCS = 3
MAX_TERMS = 20_000      # strongest terms kept
WORDS_KEPT = 300_000    # remembered by a task; its memory starts afresh beyond that

_SYMBOLS = 28           # word edge, a to z, any other letter
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = range(1, 27)
_CLASS[65:91] = range(1, 27)
_CLASS[128:] = 27
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|+])){3,}(?![^\W_])")
_MARKED = re.compile(r"[^\W\d_]*(?:[0-9@$!|+(€£¡ø.\-_*'~^`,:;/\\#%&=]+[^\W\d_]+)+[0-9@$!|+(€£¡]*"
                     r"|[^\W\d_]+[0-9@$!|+(€£¡]+|\w*([^\W\d_])\1\w*")
_WORD = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_TRIPLED = re.compile(r"([^\W\d_])\1\1")


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Negative log probability of each letter after the two before it, counted over all texts.

    Tasks return one count for each trigram they saw; there are at most 28**3."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for part in parts:
            for _, texts in byte_batches(part["text"]):
                c = _CLASS[np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)]
                total += np.bincount((c[:-2] * _SYMBOLS + c[1:-1]) * _SYMBOLS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    counts = np.zeros(_SYMBOLS**3)
    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    for r in rows.collect():
        counts[r["trigram"]] = r["n"]
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + _SYMBOLS)
    double = (counts.sum(0) + 5 * single) / (counts.sum((0, 2))[:, None] + 5)
    return -np.log((counts + 5 * double[None]) / (counts.sum(2, keepdims=True) + 5))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(token: str, model: np.ndarray | list) -> str:
    """The likeliest word behind a token.  A state is the last two letters; each step reads one character as a letter,
    as a repeat of the last one, or as a filler.  A blank is nothing or the end of a word, so spaced letters can give several."""
    beams = {("", ""): (0.0, None)}        # what was read is a chain of (what was before, letter)
    for ch in token.lower():
        nexts: dict = {}

        def offer(state, cost, word):
            if state not in nexts or cost < nexts[state][0]:
                nexts[state] = cost, word

        options = [(ch, 0.0)] if ch.isalpha() and ch not in LOOKALIKES else []
        options += [(x, LOOKALIKE_COST) for x in LOOKALIKES.get(ch, "")]
        for (a, b), (cost, word) in beams.items():
            steps = model[_code(a) if a else 0][_code(b) if b else 0]
            if ch == " ":
                offer((a, b), cost, word)
                if b:
                    offer((b, ""), cost + steps[0], (word, " "))
                continue
            for letter, extra in options:
                offer((b, letter), cost + extra + steps[_code(letter)], (word, letter))
                if letter == b:
                    offer((a, b), cost + extra + REPEAT_COST, word)
            if ch in FILLERS or not options:
                offer((a, b), cost + FILLER_COST, word)
        beams = nexts
    end = {s: c + (model[_code(s[0]) if s[0] else 0][_code(s[1])][0] if s[1] else 0.0) for s, (c, _) in beams.items()}
    word, letters = beams[min(end, key=end.get)][1], []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def restore_doubled(word: str, model: list) -> str:
    """``restore`` for a word of plain letters, none of them more than twice in a row: the letters around a pair decide about it."""
    codes, out, before = [*map(_code, word), 0], word[0], 0
    for i in range(1, len(word)):
        if word[i] != word[i - 1]:
            before = codes[i - 1]
            out += word[i]
            continue
        letter, after = codes[i], codes[i + 1]
        if model[before][letter][letter] + model[letter][letter][after] <= REPEAT_COST + model[before][letter][after]:
            out += word[i]
    return out


class Restorer:
    """Distinct words of a text, plain ones as they are and disguised ones restored; what a token hides is remembered."""

    def __init__(self, model: np.ndarray):
        self.model, self.known, self.plain = model.tolist(), {}, set()      # plain tokens hide nothing

    def _hidden(self, token: str) -> tuple[str, ...]:
        """The words that a token may disguise.  Marks at its end are read as letters and as punctuation."""
        word = token.rstrip(".,;:")
        if word.isalpha() and LOOKALIKES.keys().isdisjoint(word):
            if not _DOUBLED.search(word) or len(word) > LONGEST_DISGUISE:
                return ()
            if not _TRIPLED.search(word):
                return (restore_doubled(word, self.model),)
        m = _MARKED.search(token)
        if not m or len(m[0]) > LONGEST_DISGUISE:
            return ()
        return tuple({restore(x, self.model) for x in {m[0], m[0].rstrip("!|+(")}})

    def words(self, text: str) -> set[str]:
        text = text.lower()
        found = set(_WORD.findall(text))
        if len(self.known) + len(self.plain) > WORDS_KEPT:
            self.known.clear()
            self.plain.clear()
        for token in set(text.split()) - self.plain:
            hidden = self.known.get(token)
            if hidden is None:
                hidden = self._hidden(token)
                if not hidden:
                    self.plain.add(token)
                    continue
                self.known[token] = hidden
            found.update(hidden)
        for m in _SPACED.finditer(text):
            found.update(restore(m[0], self.model).split())
            if len(m[0]) <= 2 * LONGEST_DISGUISE:       # may also be one word
                found.add(restore(m[0].replace(" ", ""), self.model))
        return found - {""}


def terms(words: set[str]) -> set[str]:
    """What is weighed: each word, and its beginnings, which catch inflected and compound forms."""
    found = set(words)
    for k in PREFIXES:
        found.update("^" + w[:k] for w in words if len(w) > k)
    return found


def learn_terms(docs: DataFrame, labels: DataFrame, model: np.ndarray, id_col: str, text_col: str) -> tuple[dict, float]:
    """({term: (toxic documents, clean documents)}, share of toxic documents); without both kinds of documents there are no terms."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, sums = Restorer(model), {}

        def flush() -> pd.DataFrame:
            out = pd.DataFrame({"term": list(sums), "bad": [v[0] for v in sums.values()], "good": [v[1] for v in sums.values()]})
            sums.clear()
            return out

        for part in parts:
            for text, toxic in zip(part["text"], part["toxic"]):
                for term in terms(restorer.words(text)) if isinstance(text, str) else ():
                    sums.setdefault(term, [0, 0])[0 if toxic else 1] += 1
                sums.setdefault("", [0, 0])[0 if toxic else 1] += 1
                if len(sums) > 400_000:
                    yield flush()
        yield flush()

    # The labels grow with the documents, so texts are dealt out by id whatever the size.
    labelled = docs.select(id_col, F.col(text_col).alias("text")).join(labels.hint("shuffle_hash"), id_col).select("text", "toxic")
    sums = labelled.mapInPandas(count, "term string, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = F.col("bad") / (F.col("bad") + F.col("good") + PRIOR_DOCS)
    top = sums.where((F.col("bad") >= LEAST_DOCS) | (F.col("term") == "")).orderBy(F.desc(F.col("term") == ""), F.desc(share), "term").limit(MAX_TERMS)
    found = {r["term"]: (r["bad"], r["good"]) for r in top.collect()}
    bad, good = found.pop("", (0, 0))
    prior = (bad + 1) / (bad + good + 2)
    return (found if bad and good else {}), prior


def fit_threshold(scores: DataFrame, labels: DataFrame, id_col: str) -> float:
    """The score that parts toxic from clean documents with the fewest errors, over all labelled ones; each is judged without its own label.

    Scores are shares of a bounded number of terms, so documents are counted by score."""
    judged = scores.join(labels, id_col).select("toxic", F.when(F.col("toxic") != 0, F.col("if_toxic")).otherwise(F.col("if_clean")).alias("own"))
    counts = (judged.groupBy("own").agg(F.count_if(F.col("toxic") != 0).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
              .toPandas().sort_values("own"))
    if not len(counts):
        return 0.5
    own = counts["own"].to_numpy()
    k = int(np.argmin(counts["bad"].cumsum().to_numpy() + counts["good"].sum() - counts["good"].cumsum().to_numpy()))
    after = own[k + 1] if k + 1 < len(own) else 1.0
    return float(np.clip((own[k] + after) / 2, 0.05, 0.95))


class WordShares(dict):
    """The highest share of toxic documents among each word's terms, held back by the prior and worked out once for each word.
    ``without`` takes a document's own label out of the counts."""

    def __init__(self, weights: dict, prior: float, without: tuple[int, int] = (0, 0)):
        self.weights, self.prior, self.without = weights, prior, without

    def __missing__(self, word: str) -> float:
        best = 0.0
        for term in (word, *["^" + word[:k] for k in PREFIXES if len(word) > k]):
            if term in self.weights:
                bad, good = (n - own for n, own in zip(self.weights[term], self.without))
                best = max(best, (bad + PRIOR_DOCS * self.prior) / (bad + good + PRIOR_DOCS))
        self[word] = best
        return best

    def strongest(self, words: set[str]) -> float:
        if len(self) > WORDS_KEPT:
            self.clear()
        return max(map(self.__getitem__, words), default=0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   corpus: DataFrame | None = None) -> DataFrame:
    """(id, score, predicted) for every document; ``labels`` has the id and ``toxic`` 0 or 1.

    Documents without a label teach nothing but letter frequencies.  ``corpus`` is what to learn from if not ``docs``.
    """
    corpus = docs if corpus is None else corpus
    model = character_model(corpus, text_col)
    labels = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    weights, prior = learn_terms(corpus, labels, model, id_col, text_col)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        raw, if_toxic, if_clean = (WordShares(weights, prior, own) for own in ((0, 0), (1, 0), (0, 1)))

        def judge(text: str | None) -> tuple[float, float, float]:
            words = restorer.words(text) if isinstance(text, str) else set()
            strongest = raw.strongest(words)
            known = {w for w in words if raw[w]}        # others count for nothing in any of the three
            return strongest, if_toxic.strongest(known), if_clean.strongest(known)

        for part in parts:
            found = np.array([judge(t) for t in part["text"]], float).reshape(-1, 3)
            yield pd.DataFrame({"id": part["id"], "raw": found[:, 0], "if_toxic": found[:, 1], "if_clean": found[:, 2]})

    def shares_of(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        return durable(rows.mapInPandas(run, "id long, raw double, if_toxic double, if_clean double").withColumnRenamed("id", id_col))

    scored = shares_of(docs)
    threshold = fit_threshold(scored if corpus is docs else shares_of(corpus), labels, id_col) if weights else 1.0
    raw = F.col("raw")
    score = F.when(raw < threshold, 0.5 * raw / threshold).otherwise(0.5 + 0.5 * (raw - threshold) / (1 - threshold + 1e-9))
    return scored.select(id_col, F.least(score, F.lit(1.0)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
