"""Byte-pair encoding of texts to token ids, and back.

A text is split by a pattern, and each piece is merged for itself, always at the leftmost of the pairs with the lowest rank.  A
segment tree over the piece's bytes holds the rank of each pair of neighbouring tokens where the first one starts; its
root is the next merge, and a merge changes only the leaves of the tokens around it.  So a piece of n bytes takes n log n
steps, however long it is.  Each task merges a distinct piece once.

Defined cases: a null text encodes like an empty one, to no ids; special tokens are ordinary text; a null list of ids decodes to no
bytes; equal texts have equal ids.  Which characters are letters or digits follows the Unicode version of the ``regex`` library;
characters added after Unicode 16 may be split otherwise by other tokenisers.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, words, numbers and signs with the space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 30        # above every rank
PIECES_KEPT = 700_000
_loaded: dict = {}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = n - 1
    rank, place = ranks.get, n.bit_length()
    none = NO_PAIR << place
    mask = (1 << place) - 1
    after, before = list(range(1, n + 2)), list(range(-1, n))     # starts of the neighbouring tokens
    tree = [0] * leaves + [rank(piece[i:i + 2], NO_PAIR) << place | i for i in range(leaves)]
    for i in range(leaves - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while tree[1] < none:
        first = tree[1] & mask
        second = after[first]
        end = after[first] = after[second]
        before[end] = first
        changed = [(first, rank(piece[first:after[end]], NO_PAIR) if end < n else NO_PAIR)]
        if second < leaves:
            changed.append((second, NO_PAIR))
        if first:
            changed.append((before[first], rank(piece[before[first]:end], NO_PAIR)))
        for start, now in changed:
            i = start + leaves
            least = tree[i] = now << place | start
            while i > 1:
                beside = tree[i ^ 1]
                i >>= 1
                if beside < least:
                    least = beside
                if tree[i] == least:
                    break
                tree[i] = least
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Codec(dict):
    """Both directions for one vocabulary.  As a dictionary it keeps the ids of pieces, each merged when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(SPLIT).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", merge_bytes(piece.encode("utf-8", "replace"), self.ranks)).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if len(self) > PIECES_KEPT:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))) if text else b"", np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared_codec(spark: SparkSession, rank_file: str) -> Callable[[], Codec]:
    """A function for tasks that gives their worker process's codec.  The rank file, a few MB, is read here and broadcast."""
    with open(rank_file, "rb") as f:
        data = f.read()
    key, shared = zlib.crc32(data), spark.sparkContext.broadcast(data)

    def codec() -> Codec:
        if key not in _loaded:
            _loaded[key] = Codec(read_ranks(shared.value))
        return _loaded[key]

    return codec


def encoded(text: Column, rank_file: str, spark: SparkSession) -> Column:
    """Token ids of a text column, as ``array<int>``."""
    codec = _shared_codec(spark, rank_file)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(codec().encode, texts)), dtype=object)

    return encode(text)


def decoded(ids: Column, rank_file: str, spark: SparkSession) -> Column:
    """The bytes that a column of token ids stands for; ids outside the vocabulary are an error."""
    codec = _shared_codec(spark, rank_file)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([codec().decode([] if ids is None else ids.tolist()) for ids in rows], dtype=object)

    return decode(ids)


def round_trips(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): each text's ids, joined by commas, and what they decode to, as hashes.

    Shows that a corpus survives encoding, and lets two encodings of it be compared, without storing the ids.
    """
    codec = _shared_codec(docs.sparkSession, rank_file)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, decimal = codec(), {rank: b"%d" % rank for rank in codec().tokens}
        for part in parts:
            for first in range(0, len(part), 256):
                rows = []
                for doc, text in part.iloc[first:first + 256].itertuples(index=False):
                    ids = own.encode(text).tolist()
                    rows.append((doc, len(ids), hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest(),
                                 hashlib.sha256(own.decode(ids)).hexdigest()))
                yield pd.DataFrame(rows, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
