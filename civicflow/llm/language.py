"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its letter trigrams, hashed into a fixed number of rows.  Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample of documents per language; whole texts are used in training and
prediction.  A held-out part of the sample sets the softmax temperature, so that a score is the share of right answers to
expect, and the score below which an answer should be rejected.

Defined cases: null texts and texts without a letter are ``und`` with score 0; documents without a language teach
nothing; if no language can be learned everything is ``und``; repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import byte_batches

UNKNOWN = "und"
BUCKETS = 4096
DIMENSIONS = 16
DOCS_PER_LANGUAGE = 1_000     # aimed at in the training sample
MAX_SAMPLE = 6_000            # all languages together
ACCEPTED_RIGHT = 0.99         # share of accepted answers that should be right

_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[65:91] = range(97, 123)
_FOLDED[97:123] = range(97, 123)
_FOLDED[128:] = range(128, 256)


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, and where each text's begin.  What isn't a letter counts as a space, and each
    text is read between two spaces."""
    c = _FOLDED[np.frombuffer(b" " + b"  ".join(texts) + b"   ", np.uint8)]
    codes = ((c[:-2] << 16 | c[1:-1] << 8 | c[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 2 for t in texts])[:-1])).astype(np.int64)


def averaged(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Mean of the table's rows over each text's subwords."""
    codes, starts = subwords(texts)
    total = np.add.reduceat(table[codes], starts, axis=0, dtype=np.float64)
    return total / np.diff(np.append(starts, len(codes)))[:, None]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray      # what each subword adds for each language: embedding times softmax weights
    bias: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, best
        for first, docs in byte_batches(texts):
            p = softmax((averaged(docs, self.scores) + self.bias) / self.temperature)
            for i, (k, score) in enumerate(zip(p.argmax(1), p.max(1)), first):
                if isinstance(texts[i], str) and any(map(str.isalpha, texts[i])):
                    names[i], best[i] = self.languages[k], score
        return names, best


def train(texts: list[str], langs: list[str], epochs: int = 40, rate: float = 2.0, seed: int = 3) -> LanguageModel:
    """Minibatch gradient descent on the sample; every fifth text is held out for calibration."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for first, docs in byte_batches(texts):
        codes, starts = subwords(docs)
        for i, own in enumerate(np.split(codes, starts[1:]), first):
            x[i] = np.bincount(own, minlength=BUCKETS) / len(own)
    y = np.array([languages.index(v) for v in langs])
    rng = np.random.default_rng(seed)
    held = np.arange(len(y)) % 5 == 4 if len(y) >= 20 else np.zeros(len(y), bool)
    learn = np.flatnonzero(~held)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    scale = np.float32(np.sqrt(BUCKETS))   # subword shares are small numbers
    for epoch in range(epochs):
        step = rate / (1 + epoch / 10)
        for at in np.array_split(rng.permutation(learn), max(1, len(learn) // 32)):
            rows = x[at] * scale
            hidden = rows @ embed
            error = softmax(hidden @ out + bias).astype(np.float32)
            error[np.arange(len(at)), y[at]] -= 1
            error /= len(at)
            back = error @ out.T
            out -= step * 0.1 * hidden.T @ error
            embed -= step * 0.1 * rows.T @ back
            bias -= step * 0.1 * error.sum(0)
    table = (embed @ out) * scale
    judged = np.flatnonzero(held) if held.any() else learn
    logits = x[judged] @ table + bias
    heats = np.geomspace(1, 50, 40)
    fit = [-np.log(softmax(logits / t)[np.arange(len(judged)), y[judged]] + 1e-12).mean() for t in heats]
    heat = float(heats[int(np.argmin(fit))])
    p = softmax(logits / heat)
    order = np.argsort(-p.max(1))
    right = np.cumsum((p.argmax(1) == y[judged])[order]) / np.arange(1, len(judged) + 1)
    good = np.flatnonzero(right >= ACCEPTED_RIGHT)
    cut = 1.0 if not len(good) else 0.0 if good[-1] == len(judged) - 1 else float(p.max(1)[order][good[-1]])
    return LanguageModel(languages, table.astype(np.float32), bias, heat, cut)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on a sample drawn by a hash of the id, about equally from every language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return train([], [])
    each = min(DOCS_PER_LANGUAGE, MAX_SAMPLE / len(counts))
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / (1 << 30)
    chosen = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(each / n)) for lang, n in counts.items()])
    sample = known.where(draw < chosen).select(text_col, lang_col, id_col).toPandas().sort_values([id_col, text_col])
    return train(sample[text_col].tolist(), sample[lang_col].tolist())


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, rejected) for every document; ``rejected`` marks answers below the calibrated score."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            names, scores = model.predict(part["text"].tolist())
            yield pd.DataFrame({"id": part["id"], "lang_pred": names, "score": scores, "rejected": scores < model.reject_below})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)
