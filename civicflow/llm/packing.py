"""Packing token sequences: documents are tokenised, cut at the sequence length, and packed by a genetic algorithm.

The grouping genetic algorithm works on whole bins.  A child takes well-filled bins of one parent into the other's
solution; bins that hold a document twice are dissolved, and what they held beside it goes back by best fit.  Pieces are
dealt into blocks of a few thousand, which are packed apart from each other.  Several islands evolve solutions for
each block as tasks of their own, and between epochs each island's best solution moves on to the next one.

Defined cases: a null or empty text is one piece that holds only the end token; repeated rows are packed as often as they
occur, in an order set by id and text; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import durable, partitions

SEQUENCE = 2048
END = 0
BLOCK_PIECES = 6_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
CHILDREN = 12
_WORDS_KEPT = 700_000
_vocabularies: dict = {}


class WordTokens(dict):
    """Token ids by space-separated word, as little-endian 32-bit bytes.

    The vocabulary ignores case and white space, and splits text into runs of letters, runs of signs and single digits before it
    merges.  So a text's ids are those of its words one after another, and each distinct word is tokenised once.  New words go to the tokeniser many at a
    time, with a digit between them that shows where each one's ids end.  The cache starts afresh when it is full."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.mark, = tokenizer.encode("0", add_special_tokens=False).ids

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 1_000):
            part = words[i:i + 1_000]
            ids = self.encode(b" 0 ".join(part))
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) == len(part) - 1:
                data = ids.tobytes()
                self.update((w, data[a:b]) for w, a, b in zip(part, [0, *(cuts * 4 + 4).tolist()], [*(cuts * 4).tolist(), len(data)]))
            else:
                self.update((w, self.encode(w).tobytes()) for w in part)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        rows = [t.encode("utf-8", "replace").lower().replace(b"\n", b" ").split(b" ") for t in texts]
        if len(self) > _WORDS_KEPT:
            self.clear()
        new = {w for w in set().union(*rows) if w not in self}      # the words at hand are far fewer than those kept
        # A letter with one closing sign is two pieces, so such words share the ids of the bare one.
        closed = {w: w[:-1] for w in new if len(w) > 1 and w[-1] in b".,;:!?" and 97 <= w[-2] <= 122}
        bare = {w for w in (new - closed.keys()).union(closed.values(), (w[-1:] for w in closed)) if w not in self}
        self.learn([w for w in bare if b"0" not in w])
        self.update((w, self.encode(w).tobytes()) for w in bare if b"0" in w)
        self.update((w, self[stem] + self[w[-1:]]) for w, stem in closed.items())
        for row in rows:
            yield b"".join(map(self.__getitem__, row))


def word_tokens(vocabulary: bytes) -> WordTokens:
    """The tokeniser of this worker process, loaded once."""
    key = zlib.crc32(vocabulary)
    if key not in _vocabularies:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _vocabularies[key] = WordTokens(Tokenizer.from_buffer(vocabulary))
    return _vocabularies[key]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) for every document's ids and a closing end token, cut at ``length``.

    ``tokenizer_file`` is read on the driver, where it is a few MB, and sent to the tasks.
    """
    with open(tokenizer_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([END], "<u4").tobytes(), 4 * length

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(vocabulary.value)
        for part in parts:
            texts = [t if isinstance(t, str) else "" for t in part["text"]]
            for first in range(0, len(texts), 256):
                rows = []
                for i, data in enumerate(tokens.ids(texts[first:first + 256]), first):
                    data += end
                    rows += [(i, k // step, k // 4, min(step, len(data) - k) // 4, zlib.crc32(data[k:k + step]))
                             for k in range(0, len(data), step)]
                at, piece, start, size, crc = (np.array(x, np.int64) for x in zip(*rows))
                ids = part["id"].iloc[at].reset_index(drop=True)
                yield pd.DataFrame({"id": ids, "piece": piece, "start": start, "length": size, "ids_crc32": crc})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], room: list[int], length: int) -> None:
    """Put each item, in the order given, into the bin with the least sufficient room, or into a new one."""
    by_room: dict[int, list[int]] = {}
    for k, r in enumerate(room):
        by_room.setdefault(r, []).append(k)
    present = sum(1 << r for r in by_room)
    for i in items:
        size = sizes[i]
        fits = present >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            k = by_room[r].pop()
            bins[k].append(i)
            if not by_room[r]:
                del by_room[r]
                present ^= 1 << r
        else:
            r, k = length, len(bins)
            bins.append([i])
            room.append(r)
        room[k] = r = r - size
        by_room.setdefault(r, []).append(k)
        present |= 1 << r


class Packing:
    """One solution: its bins and the room left in each.  Fewer bins are better, then fuller ones."""

    def __init__(self, sizes: list[int], length: int, bins: list[list[int]] = ()):
        self.sizes, self.length, self.bins = sizes, length, [list(b) for b in bins]
        self.room = [length - sum(sizes[i] for i in b) for b in self.bins]

    def place(self, items: list[int]) -> Packing:
        best_fit(self.sizes, sorted(items, key=self.sizes.__getitem__, reverse=True), self.bins, self.room, self.length)
        return self

    def cost(self) -> tuple[int, int]:
        return len(self.bins), -sum(r * r for r in self.room)

    def crossed(self, other: Packing, rng: np.random.Generator) -> Packing:
        """A child with some of the fullest bins of ``other``, this solution's untouched bins, and the rest refitted."""
        order = np.argsort(other.room, kind="stable")[:max(1, int(len(other.bins) * rng.uniform(0.2, 0.7)))]
        injected = [other.bins[k] for k in order if rng.random() < 0.8] or [other.bins[order[0]]]
        held = {i for b in injected for i in b}
        emptiest = sorted(range(len(self.bins)), key=self.room.__getitem__)[-max(1, len(self.bins) // 50):]
        dissolved = set(emptiest) | {k for k, b in enumerate(self.bins) if not held.isdisjoint(b)}
        child = Packing(self.sizes, self.length, injected + [b for k, b in enumerate(self.bins) if k not in dissolved])
        return child.place([i for k in dissolved for i in self.bins[k] if i not in held])


def evolve(sizes: list[int], length: int, seeds: list[Packing], seed: int, children: int = CHILDREN) -> Packing:
    """The best solution after some generations; stops as soon as no packing can have fewer bins."""
    rng, fewest = np.random.default_rng(seed), math.ceil(sum(sizes) / length)
    people = seeds or [Packing(sizes, length).place(list(range(len(sizes))))]
    best = min(people, key=Packing.cost)
    while len(people) < POPULATION and len(best.bins) > fewest:
        loose = Packing(sizes, length)
        best_fit(sizes, rng.permutation(len(sizes)).tolist(), loose.bins, loose.room, length)
        people.append(loose)
    for _ in range(children):
        if len(best.bins) <= fewest:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        first, second = sorted((people[a], people[b]), key=Packing.cost)
        people.append(first.crossed(second, rng))
        people.remove(max(people, key=Packing.cost))
        best = min(people, key=Packing.cost)
    return best


def _as_bytes(packing: Packing) -> bytes:
    bin_of = np.zeros(len(packing.sizes), "<i4")
    for k, items in enumerate(packing.bins):
        bin_of[items] = k
    return bin_of.tobytes()


def _from_bytes(sizes: list[int], length: int, data: bytes) -> Packing:
    bin_of = np.frombuffer(data, "<i4")
    order = np.argsort(bin_of, kind="stable")
    return Packing(sizes, length, [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1)])


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with an ``id``, a ``piece`` and a ``length`` of at most ``length``."""
    row = "block long, island int, sizes binary, packing binary"
    numbered = durable(pieces.withColumn("row", F.monotonically_increasing_id()))
    short = numbered.where(F.col("length") < length)
    blocks = max(1, math.ceil(short.count() / block_pieces))
    items = short.select("row", "length", F.pmod(F.xxhash64("id", "piece", "row"), F.lit(blocks)).alias("block"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.sort_values("row")["length"].to_numpy("<i4").tobytes()
        return pd.DataFrame({"block": rows["block"].iloc[0], "island": range(ISLANDS), "sizes": sizes, "packing": None})

    def live(rows: pd.DataFrame) -> pd.DataFrame:
        """One epoch of an island; its best solution stays and also moves on to the next island."""
        block, island = int(rows["block"].iloc[0]), int(rows["island"].iloc[0])
        sizes = np.frombuffer(rows["sizes"].iloc[0], "<i4").tolist()
        seeds = [_from_bytes(sizes, length, p) for p in rows["packing"] if p is not None]
        best = evolve(sizes, length, seeds, hash((block, island, len(seeds))) % 2**32)
        return pd.DataFrame({"block": block, "island": [island, (island + 1) % ISLANDS],
                             "sizes": rows["sizes"].iloc[0], "packing": _as_bytes(best)})

    def choose(rows: pd.DataFrame, solutions: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        sizes = rows["length"].tolist()
        best = min((_from_bytes(sizes, length, p) for p in solutions["packing"]), key=Packing.cost)
        bin_of = np.frombuffer(_as_bytes(best), "<i4").astype(np.int64)
        placed = pd.DataFrame({"row": rows["row"].to_numpy(), "sequence_id": (int(rows["block"].iloc[0]) << 32) + bin_of, "length": sizes})
        placed["offset"] = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
        return placed[["row", "sequence_id", "offset"]]

    # Islands are small rows with long work, so they are dealt to a stated number of tasks, which Spark doesn't merge by size.
    islands = items.groupBy("block").applyInPandas(settle, row)
    for _ in range(EPOCHS):
        dealt = islands.repartition(partitions(pieces.sparkSession), "block", "island")
        islands = dealt.groupBy("block", "island").applyInPandas(live, row)
    placed = items.groupBy("block").cogroup(islands.groupBy("block")).applyInPandas(choose, "row long, sequence_id long, offset long")
    full = numbered.where(F.col("length") == length).select("*", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(placed, "row").unionByName(full).drop("row")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): where every piece of every document goes."""
    return pack_pieces(tokenised_pieces(docs, tokenizer_file, length, id_col, text_col), length).withColumnRenamed("id", id_col)
