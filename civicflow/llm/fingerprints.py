"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the ``k`` smallest distinct 64-bit hashes of a text's five-word shingles.  Sketches of parts merge into
the sketch of the whole, and two sketches estimate resemblance, containment and the number of distinct shingles.

Defined cases: a null or blank text has the empty sketch; two empty sketches have resemblance and containment 1, an
empty and a non-empty one 0; a text under five words is one shingle.  Repeated rows get equal sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import byte_batches, hashed_words, partitions, shingle_hashes

K = 128
WIDTH = 5


def sketches(texts, k: int = K, width: int = WIDTH) -> list[np.ndarray]:
    """One sorted array of at most ``k`` hashes for each text."""
    out = []
    for _, docs in byte_batches(texts):
        words, bounds = hashed_words(docs)
        out += [np.unique(shingle_hashes(words[a:b], width))[:k] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def pack(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def unpack(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8").astype(np.uint64)


def merge(parts: list[np.ndarray], k: int = K) -> np.ndarray:
    return np.unique(np.concatenate(parts))[:k] if parts else np.zeros(0, np.uint64)


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """Exact below ``k`` hashes, else estimated from how densely the smallest ones lie."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / ((float(sketch[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated shared share of all distinct shingles of both texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.concatenate((a, b))
    both.sort()
    same = both[1:] == both[:-1]
    union = both[np.concatenate(([True], ~same))][:k]
    return float(np.count_nonzero(both[1:][same] <= union[-1]) / len(union))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first text's distinct shingles that the second has too."""
    if not len(a) or not len(b):
        return float(not len(a))
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k) / distinct_shingles(a, k))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, distinct_shingles) for every document."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = sketches(part["text"])
            yield pd.DataFrame({"id": part["id"], "fingerprint": [pack(s) for s in found],
                                "distinct_shingles": [distinct_shingles(s) for s in found]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint string, distinct_shingles double").withColumnRenamed("id", id_col)


def merge_fingerprints(fingerprints: DataFrame, key: str, col: str = "fingerprint") -> DataFrame:
    """One fingerprint for each key, over all its rows.  Each task first merges its own rows, so a key of any size
    reaches the last step as at most one row a task."""

    def within_task(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict = {}
        for part in parts:
            for name, rows in part.groupby("key", dropna=False)["sketch"]:
                name = None if pd.isna(name) else name
                kept[name] = merge([*([kept[name]] if name in kept else []), *map(unpack, rows)])
        yield pd.DataFrame({"key": list(kept), "sketch": [pack(s) for s in kept.values()]}, dtype=object)

    def across_tasks(rows: pd.DataFrame) -> pd.DataFrame:
        whole = merge([unpack(s) for s in rows["sketch"]])
        return pd.DataFrame({"key": rows["key"].iloc[:1], "sketch": [pack(whole)],
                             "distinct_shingles": [distinct_shingles(whole)]})

    rows = fingerprints.select(F.col(key).cast("string").alias("key"), F.coalesce(F.col(col), F.lit("")).alias("sketch"))
    merged = rows.mapInPandas(within_task, "key string, sketch string").groupBy("key").applyInPandas(
        across_tasks, "key string, sketch string, distinct_shingles double")
    return merged.select(F.col("key").alias(key), F.col("sketch").alias(col), "distinct_shingles")


def in_descending_ranges(docs: DataFrame, id_col: str) -> DataFrame:
    """Deal documents into ranges of descending id and repeat each range's first document, marked ``borrowed``, at the
    end of the range before it (the first range's at the end of the last), so that every document lies next to its
    successor.  Only one id for each range passes through the driver."""
    n = partitions(docs.sparkSession) * 2
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    cuts = sorted({int(x) for x in ids.select(F.col("id").cast("double").alias("id")).approxQuantile(
        "id", [i / n for i in range(1, n)], 0.2 / n)}) if n > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c >= F.col("id"))) if cuts else F.lit(0)
    heads = [(r["part"], r["head"]) for r in ids.groupBy(part.alias("part")).agg(F.max("id").alias("head"))
             .orderBy("part").collect()]
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    lender = F.create_map(*[F.lit(x).cast("long" if i % 2 == 0 else "int") for i, x in enumerate(
        x for pair in before.items() for x in pair)]) if before else F.lit(None).cast("map<long,int>")
    places = F.array(F.struct(part.cast("int").alias("part"), F.lit(False).alias("borrowed")),
                     F.struct(F.try_element_at(lender, F.col("id")).alias("part"), F.lit(True).alias("borrowed")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    placed = rows.select("id", "text", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
    return placed.repartition(n * 2, "part").sortWithinPartitions("part", "borrowed", F.desc("id"))


def edited_text(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many first characters of another, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, its next document in descending id, and a text spliced from the two.

    Shows how the fingerprints react: ``near_edited`` is the resemblance to the spliced text, ``near_next`` to the next
    document.  The last document's successor is the first.  Ids must be distinct and not null.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for part in parts:
            texts = part["text"].where(part["text"].notna(), "").tolist()
            ids, groups, borrowed = part["id"].tolist(), part["part"].tolist(), part["borrowed"].tolist()
            own = sketches(texts)
            rows = [*([held] if held else []), *zip(ids, groups, borrowed, texts, own)]
            pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:]) if a[1] == b[1] and not a[2]]
            held = rows[-1] if rows else None
            edits = [edited_text(a[3], b[3]) for a, b in pairs]
            edited = sketches(edits)
            yield pd.DataFrame({
                "id": [a[0] for a, _ in pairs], "n_chars": [len(a[3]) for a, _ in pairs],
                "edited_sha256": [hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edits],
                "fingerprint": [pack(a[4]) for a, _ in pairs], "edited_fingerprint": [pack(e) for e in edited],
                "near_edited": [resemblance(a[4], e) for (a, _), e in zip(pairs, edited)],
                "near_next": [resemblance(a[4], b[4]) for a, b in pairs],
                "distinct_shingles": [distinct_shingles(a[4]) for a, _ in pairs]})

    placed = in_descending_ranges(docs.select(id_col, F.col(text_col).alias("text")), id_col)
    return placed.mapInPandas(run, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double, distinct_shingles double"
                              ).withColumnRenamed("id", id_col)
