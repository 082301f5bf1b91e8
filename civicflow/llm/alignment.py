"""Aligning the tokens of two tokenisers over the same text, for carrying embeddings, scores or losses from one to the other.

Both token sequences are intervals of the text's bytes.  Sorted by start, with the running maximum of their ends, the intervals
fall into groups wherever one starts at that maximum: there both tokenisers have a token boundary.  Within a group, tokens
that overlap are linked.  Links of tokens that also end together are counted over the corpus, to find the usual partner of each
token.

Of two tokens that end together the shorter one's bytes end the longer one's.  So the vocabularies alone bound how many different pairs
there can be (about 320,000 for vocabularies of 50,000 and 32,000 tokens), however large the corpus is; their counts are broadcast.

Defined cases: texts that are null or empty, or that one of the tokenisers doesn't give back byte for byte, have no tokens and no
groups; repeated rows count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.byte_pairs import SPLIT
from civicflow.llm.shared import durable

BATCH_BYTES = 1 << 19
_loaded: dict = {}


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level token, whose characters stand for one byte each: the printable ones of Latin-1 for
    themselves, and those from U+0100 on for the other bytes in order."""
    return bytes(map(_BYTE_OF.__getitem__, token))


_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: <0xHH> is one byte, and U+2581 a space."""
    single = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(single[1], 16)]) if single else piece.replace("▁", " ").encode()


class Tokenisers:
    """A byte-level tokeniser (A) and a sentence-piece one (B), with the bytes of every token of both.

    A is given as the JSON file of a byte-level model that numbers its tokens in the order of their merges and splits text as
    ``byte_pairs`` does.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_level)
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {byte_level_bytes(token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.pairs = self._pairs()

    def _pairs(self) -> np.ndarray:
        """All pairs that can end together, as sorted codes: one token's bytes are the end of the other's."""
        of_a, of_b = defaultdict(list), defaultdict(list)
        for found, tokens in ((of_a, self.a_bytes), (of_b, self.b_bytes)):
            for i, token in enumerate(tokens):
                found[token].append(i)
        ends = {(a, b) for a, token in enumerate(self.a_bytes) for k in range(len(token)) for b in of_b.get(token[k:], ())}
        ends |= {(a, b) for b, token in enumerate(self.b_bytes) for k in range(len(token)) for a in of_a.get(token[k:], ())}
        return np.sort(np.array([self.code(a, b) for a, b in ends], np.int64))

    def code(self, a, b):
        return a * len(self.b_bytes) + b

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of both, without those of texts that either tokeniser changes.  B puts a space before the text, and A is given one."""
        a = [self.a.encode_ordinary(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode("utf-8", "replace")
            if not text or any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b


@dataclass
class Alignment:
    """The tokens of both sides in order of start (A first), the group of each, and the links between them."""

    is_b: np.ndarray
    token: np.ndarray           # place among the tokens of its side
    group: np.ndarray
    link_a: np.ndarray          # overlapping tokens, as places on either side
    link_b: np.ndarray
    end_together: np.ndarray


def align(a_length: np.ndarray, b_length: np.ndarray) -> Alignment:
    """Align two sequences of tokens that cover the same bytes, given the tokens' lengths, none of which is 0."""
    a_end, b_end = np.cumsum(a_length), np.cumsum(b_length)
    start = np.concatenate((a_end - a_length, b_end - b_length))
    is_b = np.arange(len(start)) >= len(a_end)
    order = np.lexsort((is_b, start))
    reached = np.maximum.accumulate(np.concatenate((a_end, b_end))[order])
    breaks = np.concatenate((np.ones(min(1, len(order)), bool), start[order][1:] >= reached[:-1]))
    first = np.searchsorted(b_end, a_end - a_length, side="right")
    n = np.searchsorted(b_end - b_length, a_end, side="left") - first
    link_a = np.repeat(np.arange(len(a_end)), n)
    link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(n) + n, n)
    side = is_b[order]
    return Alignment(side, order - side * len(a_end), np.cumsum(breaks) - 1, link_a, link_b, a_end[link_a] == b_end[link_b])


def group_texts(found: Alignment, a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """For each token in order of group, then side, its id and the sign after it: ``a1,a2|b1;`` is one group."""
    order = np.lexsort((found.token, found.is_b, found.group))
    side, group = found.is_b[order], found.group[order]
    ids = np.where(side, b[np.minimum(found.token[order], len(b) - 1)], a[np.minimum(found.token[order], len(a) - 1)])
    last = np.append((side[1:] != side[:-1]) | (group[1:] != group[:-1]), True)
    return list(map(_SIGNED.__getitem__, (ids * 3 + last * (1 + side)).tolist()))


class _Signed(dict):
    """An id and a comma, bar or semicolon, by three times the id plus the sign's number."""

    def __missing__(self, code: int) -> bytes:
        text = self[code] = b"%d%c" % (code // 3, b",|;"[code % 3])
        return text


_SIGNED = _Signed()


def _tokenisers(byte_level: bytes, pieces: bytes) -> Tokenisers:
    """The tokenisers of this worker process, loaded once."""
    key = zlib.crc32(byte_level), zlib.crc32(pieces)
    if key not in _loaded:
        _loaded[key] = Tokenisers(byte_level, pieces)
    return _loaded[key]


def _runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of about half a megabyte, each with the place of its first one."""
    first, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= BATCH_BYTES or i == len(texts):
            yield first, texts[first:i]
            first, size = i, 0


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_overlaps, groups_sha256, links) for every document.

    ``links`` holds, as 32-bit integers, which of the possible pairs each two tokens are that end together; the hash is that of
    the groups' ids as text.
    """
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _tokenisers(*shared.value)
        for part in parts:
            texts = [t if isinstance(t, str) else "" for t in part["text"]]
            for first, some in _runs(texts):
                a_ids, b_ids = both.encode(some)
                n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
                a, b = (np.array(list(chain.from_iterable(ids)), np.int64) for ids in (a_ids, b_ids))
                # Texts stand one after another, and every text's end is a boundary on both sides.
                found = align(both.a_length[a], both.b_length[b])
                signed = group_texts(found, a, b) if len(a) else []
                text_of = np.repeat(np.arange(len(some)), n_a)
                groups = np.bincount(text_of[found.token[np.flatnonzero(np.diff(found.group, prepend=-1))]], minlength=len(some))
                overlaps = np.bincount(text_of[found.link_a], minlength=len(some))
                link_a, link_b = found.link_a[found.end_together], found.link_b[found.end_together]
                links = np.searchsorted(both.pairs, both.code(a[link_a], b[link_b])).astype(np.int32)
                cuts = np.concatenate(([0], np.cumsum(np.bincount(text_of[link_a], minlength=len(some)))))
                ends = np.concatenate(([0], np.cumsum(n_a + n_b)))
                yield pd.DataFrame({
                    "id": part["id"].iloc[first:first + len(some)].to_numpy(), "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_overlaps": overlaps,
                    "groups_sha256": [hashlib.sha256(b"".join(signed[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:])],
                    "links": [links[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, links binary"
                            ).withColumnRenamed("id", id_col)


def count_pairs(links: DataFrame) -> np.ndarray:
    """How often each possible pair is linked in the corpus, by its place; as many rows as there are possible pairs reach the driver at most."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for part in parts:
            now = np.bincount(np.frombuffer(b"".join(part["links"]), np.int32), minlength=len(total))
            now[:len(total)] += total
            total = now
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    found = links.select("links").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(found["pair"].max()) + 1 if len(found) else 0, np.int64)
    out[found["pair"]] = found["n"]
    return out


def align_tokenisers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``aligned_documents`` without the links themselves, but with what they say together with the rest of the corpus.

    Of a document's ``n_links`` links, ``n_best`` join a B token to an A token that no other one is linked to it more often than;
    ``count_sum`` is how often each link's pair occurs in the corpus, summed over the links.
    """
    aligned = durable(aligned_documents(docs, byte_level_file, piece_file, id_col, text_col))
    counts = count_pairs(aligned)
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        both = _tokenisers(a.read(), b.read())
    b_id = both.pairs[:len(counts)] % len(both.b_bytes)
    highest = np.zeros(len(both.b_bytes), np.int64)
    np.maximum.at(highest, b_id, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[b_id]))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def summed(links: pd.Series) -> pd.DataFrame:
        counts, best = shared.value
        each = [np.frombuffer(x, np.int32) for x in links]
        return pd.DataFrame({"n_links": [len(x) for x in each], "n_best": [np.count_nonzero(best[x]) for x in each],
                             "count_sum": [counts[x].sum() for x in each]})

    return aligned.withColumn("sums", summed("links")).select(
        id_col, "n_a", "n_b", "n_groups", "sums.*", "groups_sha256", "n_overlaps")
