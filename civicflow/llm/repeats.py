"""Exact repeated passages: bytes covered by a string of a given length that also starts earlier in the corpus.

Every window of ``length`` bytes belongs to the smallest hash among the short grams inside it, so equal windows belong to the
same gram wherever they stand.  Consecutive windows of one gram form a segment, about one for every 43 bytes at 100.  Segments
are first aggregated by gram and a hash of all their bytes: all but the first of equal ones are repeats as a whole, and a passage that
stands in a third of all documents costs one short row for each segment.  Only the first of each kind, where kinds of a gram differ,
goes into suffix arrays, in which equal windows are neighbours.

Defined cases: a null text is empty; texts shorter than ``length`` lose nothing; rows that share an id count as one
document, so a repeated row doesn't remove itself; a null id comes last; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import MAX_LONG, byte_batches, durable, mix, powers, prefix_hashes

LENGTH = 100
GRAM = 16
SUFFIX_BYTES = 1 << 17     # in one suffix array


def window_hashes(sums: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Hashes of the ``size`` bytes from each start, given the running sums of their buffer."""
    return mix((sums[starts + size] - sums[starts]) * powers(len(sums))[1][starts])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def segments(docs: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, gram, whole, start, n, loops): runs of ``n`` windows with the same smallest gram, and a hash of all their bytes.

    Only where a window follows one that the gram began in, and still has the gram, can a run repeat itself: it ``loops``."""
    buf = np.frombuffer(b"".join(docs), np.uint8)
    sizes = np.array([len(d) for d in docs])
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    none = np.zeros(0, np.int64)
    if len(buf) < length:
        return none, none, none, none, none, none.astype(bool)
    sums = prefix_hashes(buf)
    grams = window_hashes(sums, np.arange(len(buf) - GRAM + 1), GRAM)
    least = sliding_minimum(grams, length - GRAM + 1)
    text = np.repeat(np.arange(len(docs)), sizes)[:len(least)]
    inside = np.arange(len(least)) + length <= (first + sizes)[text]      # windows that don't run into the next text
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])))
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(least)))
    at, n = at[inside[at]], n[inside[at]]
    whole = window_hashes(sums, at, n + length - 1) ^ mix(n.astype(np.uint64))
    begun = np.concatenate(([0], np.cumsum(grams[:len(least)] == least)))
    return text[at], least[at].view(np.int64), whole.view(np.int64), at - first[text[at]], n, begun[at + n - 1] > begun[at]


def _segment_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids = part["id"].to_numpy(np.int64)
            for i, texts in byte_batches(part["text"]):
                text, gram, whole, start, n, loops = segments(texts, length)
                yield pd.DataFrame({"gram": gram, "whole": whole, "id": ids[i + text], "start": start, "n": n, "loops": loops})

    return docs.mapInPandas(run, "gram long, whole long, id long, start int, n int, loops boolean")


def told_apart(rows: DataFrame) -> DataFrame:
    """(gram, id, start, n, repeat): segments that equal an earlier one, and the first of each kind (``repeat`` false) where
    a gram has several kinds or one that loops."""
    place = F.col("id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("start")
    rows = rows.withColumn("place", place.cast("decimal(38,0)"))
    kinds = rows.groupBy("gram", "whole").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.max("loops").alias("loops"))
    grams = kinds.groupBy("gram").agg((F.max("loops") | (F.count("*") > 1)).alias("several"), F.max("copies").alias("most")).where("several OR most > 1")
    wanted = kinds.join(grams.select("gram", "several"), "gram").where("several OR copies > 1").select("gram", "whole", "first", "several")
    return (rows.select("gram", "whole", "id", "start", "n", "place").join(wanted, ["gram", "whole"])
            .where("several OR place <> first").select("gram", "id", "start", "n", (F.col("place") != F.col("first")).alias("repeat")))


def suffix_order(text: list[int] | np.ndarray, depth: int | None = None) -> list[int]:
    """Starts of the suffixes of ``text`` in their order, by doubling; with ``depth``, at least so many symbols decide it.

    As many symbols as a number holds are compared first.  The ranks that this gives, of a suffix and of the one that
    begins where its known part ends, then tell twice as much, until no two suffixes are alike."""
    symbols = np.asarray(text, np.int64) + 1        # zero stands for the end
    n = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    known = 63 // bits
    padded = np.append(symbols, np.zeros(known, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = (key << bits) | padded[i:i + n]
    while True:
        order = np.argsort(key)
        ranked = key[order]
        steps = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))[:n]
        if n == 0 or steps[-1] == n or (depth is not None and known >= depth):
            return order.tolist()
        rank = np.zeros(n + known, np.int64)
        rank[order] = steps
        key = (rank[:n] << 32) | rank[known:]
        known *= 2


def repeated_windows(data: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, offset, hash, repeated) for every window of the rows, which are in corpus order."""
    buf = np.frombuffer(b"".join(data), np.uint8)
    sizes = np.array([len(d) for d in data])
    row = np.repeat(np.arange(len(data)), sizes)
    first = np.cumsum(sizes) - sizes
    inside = np.arange(len(buf)) + length <= (first + sizes)[row]
    hashes = np.zeros(len(buf), np.uint64)
    at = np.flatnonzero(inside)
    hashes[at] = window_hashes(prefix_hashes(buf), at, length)
    symbols = np.insert(buf.astype(np.int64) + 1, first, 0)      # a lower symbol before each row keeps rows apart
    order = np.array(suffix_order(symbols, length))
    places = np.delete(np.arange(len(symbols)), first + np.arange(len(first)))
    back = np.full(len(symbols), -1)
    back[places] = np.arange(len(buf))
    order = back[order]
    order = order[order >= 0]
    order = order[inside[order]]
    new = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
    repeated = np.ones(len(buf), bool)
    repeated[np.minimum.reduceat(order, new)] = False
    return row[at], at - first[row[at]], hashes[at], repeated[at]


def repeated_runs(kinds: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """(id, start, n) of windows that occur earlier among the differing segments (gram, id, start, n) of a gram."""

    def texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for i, text, places in zip(part["id"], part["text"], part["places"]):
                data = text.encode("utf-8", "replace")
                rows += [(p["gram"], i, p["start"], data[p["start"]:p["start"] + p["n"] + length - 1]) for p in places]
            yield pd.DataFrame(rows, columns=["gram", "id", "start", "bytes"])

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_gram, seen = None, np.zeros(0, np.uint64)
        for part in parts:
            at = 0
            for _, data in byte_batches_of(part["bytes"], SUFFIX_BYTES):
                rows = part.iloc[at:at + len(data)]
                at += len(data)
                row, offset, hashes, repeat = repeated_windows(data, length)
                grams = rows["gram"].to_numpy()
                # A gram's windows from earlier suffix arrays are remembered until the gram ends.
                if grams[0] == last_gram:
                    repeat |= np.isin(hashes, seen)
                own = hashes[(grams[row] == grams[-1]) & ~repeat]
                seen = np.concatenate((seen, own)) if grams[-1] == last_gram else own
                last_gram = grams[-1]
                edge = np.concatenate(([True], (repeat[1:] != repeat[:-1]) | (row[1:] != row[:-1])))
                begin = np.flatnonzero(edge)
                size, begin = np.diff(np.append(begin, len(row)))[repeat[begin]], begin[repeat[begin]]
                yield pd.DataFrame({"id": rows["id"].to_numpy()[row[begin]], "start": rows["start"].to_numpy()[row[begin]] + offset[begin], "n": size})

    places = kinds.groupBy("id").agg(F.collect_set(F.struct("gram", "start", "n")).alias("places"))
    found = docs.join(places, "id").select("id", "text", "places").mapInPandas(texts, "gram long, id long, start int, bytes binary")
    return (found.repartition("gram").dropDuplicates(["gram", "id", "start"]).sortWithinPartitions("gram", "id", "start")
            .mapInPandas(compare, "id long, start int, n int"))


def byte_batches_of(column: pd.Series, limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Like ``byte_batches`` for a column of bytes."""
    first, run, size = 0, [], 0
    for i, data in enumerate(column):
        run.append(data)
        size += len(data)
        if size >= limit:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def without_runs(data: bytes, runs: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """The bytes outside all runs of windows, and how many gaps that leaves."""
    kept, end, spans, gap_end = [], 0, 0, -1
    for start, n in sorted(runs):
        if start > gap_end:
            kept.append(data[end:start])
            spans += 1
        gap_end = max(gap_end, start + n + length - 1)
        end = gap_end
    return b"".join([*kept, data[end:]]), spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for every document; ``kept`` holds the remaining bytes."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_LONG)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Most grams occur once.  Segments are made twice, which takes less than keeping them all.
    rows = _segment_rows(texts, length)
    shared = rows.groupBy("gram").agg(F.count("*").alias("times"), F.max("loops").alias("loop")).where("times > 1 OR loop")
    found = durable(told_apart(durable(rows.join(shared.select("gram"), "gram", "left_semi"))))
    dealt = texts.repartition("id")     # read by both joins
    runs = found.where("repeat").select("id", "start", "n").unionByName(repeated_runs(found.where("NOT repeat"), dealt, length))
    per_doc = runs.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for text, found_runs in zip(part["text"], part["runs"]):
                data = text.encode("utf-8", "replace")
                kept, spans = without_runs(data, [(r["start"], r["n"]) for r in found_runs] if found_runs is not None else [], length)
                out.append((kept, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pd.concat([part[["id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])], axis=1)

    return (dealt.join(per_doc, "id", "left").select("id", "text", "runs")
            .mapInPandas(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
            .withColumn("id", F.when(F.col("id") != MAX_LONG, F.col("id"))).withColumnRenamed("id", id_col))
