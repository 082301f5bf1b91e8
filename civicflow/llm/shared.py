"""Helpers the corpus operators share: durable intermediate tables, and word hashing over batches of texts."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from civicflow.session import shared_folder

MAX_LONG = (1 << 63) - 1

# ASCII white space separates words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage through ``spark.checkpoint.dir``, which every executor shares.

    A local session without that setting gets a temporary folder; a cluster without it gets an error.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster") and not sc.getCheckpointDir():
        if not sc.getConf().get("spark.checkpoint.dir", None):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicflow-"))
    shared_folder(spark)
    return df.checkpoint()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(buf: np.ndarray) -> np.ndarray:
    """Running polynomial sums: the bytes from i to j hash to ``(p[j] - p[i]) * inverse_power[i]``."""
    out = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[buf] * powers(len(buf))[0], out=out[1:])
    return out


def byte_batches(texts: Iterable[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about ``limit`` bytes, each with the position of its first text; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        run.append(data)
        size += len(data)
        if size >= limit:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def hashed_words(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts in order, and where each text's words begin (one more at the end)."""
    buf = np.frombuffer(b" ".join(docs) + b" ", np.uint8)
    space = _IS_SPACE[buf]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    sums = prefix_hashes(buf)
    words = mix((sums[ends] - sums[starts]) * powers(len(buf))[1][starts])
    limits = np.concatenate(([0], np.cumsum([len(d) + 1 for d in docs])))
    return words, np.searchsorted(starts, limits)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive word hashes; a shorter text is one run, an empty one has none."""
    width = min(width, len(words))
    if width == 0:
        return np.zeros(0, np.uint64)
    factors = powers(width)[0]
    total = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        total += words[j:len(words) - width + 1 + j] * factors[j]
    return mix(total + np.uint64(width))
