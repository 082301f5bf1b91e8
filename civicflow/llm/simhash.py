"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A vantage point halves a set of fingerprints by Hamming distance.  By the triangle inequality, everything within
``radius`` bits of a query lies on the query's own side of the split unless the query is within ``radius`` bits of the
boundary; only such queries go to both sides.  The upper levels of one tree deal the fingerprints out to shards, each
shard continues the tree in memory, and links found anywhere are joined into components.  The search is exact.

Defined cases: null, empty and blank texts have fingerprint zero, which links like any other; equal texts and
equal fingerprints share a component; rows keep their own id however often a text is repeated; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.shared import durable

SHINGLE_WORDS = 3
RADIUS = 2
SHARD_FINGERPRINTS = 60_000   # aimed at in one shard, and so in one task's memory
TREE_SAMPLE = 8_192           # fingerprints that the upper splits are fitted on; every fingerprint is indexed
LEAF = 192                    # below this many, comparing all is faster than splitting
_PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in more than half of the shingles' XXH64 values (seed 42)."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, 42)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    ends = (starts + sizes)[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def document_fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) with the fingerprint as a signed 64-bit integer."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            fps = np.array([simhash(t if isinstance(t, str) else None, width) for t in part["text"]], np.uint64)
            yield pd.DataFrame({"id": part["id"], "fp": fps.view(np.int64)})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, "id long, fp long")


def distances(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def split(values: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves the values best; None if none of a few points parts them."""
    best = None
    for point in values[rng.integers(0, len(values), 6)]:
        d = distances(values, point)
        for cut in {int(np.median(d)), int(np.median(d)) - 1}:
            near = np.count_nonzero(d <= cut)
            doubled = np.count_nonzero((d > cut - RADIUS) & (d <= cut + RADIUS))
            cost = max(near, len(values) - near) + 0.5 * doubled
            if 0 < near < len(values) and (best is None or cost < best[0]):
                best = (cost, point, cut)
    return best and best[1:]


class UnionFind:
    """Components of positions 0..n-1, linked in whole arrays at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.root, a, b)
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def link_within(values: np.ndarray, n_own: int, radius: int = RADIUS) -> np.ndarray:
    """Roots that join all positions of distinct ``values`` where one of the first ``n_own`` is within ``radius``
    bits of the other: a vantage-point tree over the first ones, asked for all of them at once."""
    sets, rng = UnionFind(len(values)), np.random.default_rng(1)
    todo = [(np.arange(n_own), np.arange(len(values)))]
    while todo:
        own, asked = todo.pop()
        if not len(own) or not len(asked):
            continue
        chosen = split(values[own], rng) if len(own) > LEAF else None
        if chosen is None:
            step = max(1, _PAIRS_AT_ONCE // len(own))
            for i in range(0, len(asked), step):
                block = asked[i:i + step]
                q, o = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[own][None, :]) <= radius)
                sets.link(block[q], own[o])
            continue
        point, cut = chosen
        d_own, d_asked = distances(values[own], point).astype(np.int16), distances(values[asked], point).astype(np.int16)
        todo += [(own[d_own <= cut], asked[d_asked <= cut + radius]), (own[d_own > cut], asked[d_asked > cut - radius])]
    return sets.root


def upper_splits(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int] | None]:
    """The first ``depth`` levels as a complete binary tree in an array; None where a set wasn't worth splitting."""
    rng, nodes, sets = np.random.default_rng(2), [], [sample]
    for _ in range(2 ** depth - 1):
        values = sets.pop(0)
        chosen = split(values, rng) if len(values) > 8 else None
        nodes.append(chosen)
        near = distances(values, chosen[0]) <= chosen[1] if chosen else np.ones(len(values), bool)
        sets += [values[near], values[~near]]
    return nodes


def shards_of(values: np.ndarray, nodes: list, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, shard, own): each value's own shard, and the further ones that its ball of ``radius`` reaches."""
    place, node, own = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
    done = []
    while len(place):
        inner = node < len(nodes)
        done.append((place[~inner], node[~inner], own[~inner]))
        place, node, own = place[inner], node[inner], own[inner]
        left, right, mine = np.zeros(len(node), bool), np.zeros(len(node), bool), np.zeros(len(node), bool)
        for k in np.unique(node):
            at = np.flatnonzero(node == k)
            if nodes[k] is None:
                left[at] = mine[at] = True
                continue
            d = distances(values[place[at]], nodes[k][0]).astype(np.int16)
            mine[at], left[at], right[at] = d <= nodes[k][1], d <= nodes[k][1] + radius, d > nodes[k][1] - radius
        place, node, own = (np.concatenate((place[left], place[right])), np.concatenate((2 * node[left] + 1, 2 * node[right] + 2)),
                            np.concatenate((own[left] & mine[left], own[right] & ~mine[right])))
    return tuple(np.concatenate(x) for x in zip(*done))


def fingerprint_links(fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct fingerprints of column ``fp`` within ``radius`` bits."""
    depth = max(0, math.ceil(math.log2(max(1, fps.count()) / SHARD_FINGERPRINTS)))
    sample = [r[0] for r in fps.orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).collect()] if depth else []
    nodes = upper_splits(np.array(sample, np.int64).view(np.uint64), depth)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = part["fp"].to_numpy(np.int64)
            place, shard, own = shards_of(values.view(np.uint64), nodes, radius)
            yield pd.DataFrame({"shard": shard, "fp": values[place], "own": own})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("own", ascending=False, kind="stable")
        values = rows["fp"].to_numpy(np.int64)
        root = link_within(values.view(np.uint64), int(rows["own"].sum()), radius)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    return fps.mapInPandas(deal, "shard long, fp long, own boolean").groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(id, fingerprint, component_id) for every document: the smallest id reachable over links of at most ``radius``
    differing bits between fingerprints of ``width``-word shingles."""
    prints = durable(document_fingerprints(docs, id_col, text_col, width))
    distinct = durable(prints.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), radius))
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.  Rows without an id are kept."""
    later = near_duplicate_groups(docs, id_col, text_col, width, radius).where(F.col(id_col) != F.col("component_id"))
    return docs.join(later.select(id_col), id_col, "left_anti").select(docs.columns)
