"""Hard negatives for contrastive training: rows that score nearly as high against an anchor as its positives, but
carry another label.

Scores are integer inner products of quantised vectors, so they are exact and ties are real ties.  Anchors are searched
for in all rows by vertical scans: a block of vectors is stored by dimension, and each anchor reads the dimensions in
descending order of its own components' size.  What the dimensions still to come can add at least and at most bounds
every candidate's score, and the bitmap of candidates shrinks to those that may still count.

Rows and anchors are dealt into blocks of bounded size, and every block of anchors meets every block of rows in a task of
its own.  A first pass finds each anchor's positives, a second one the negatives in the score window of each positive.

Defined cases: rows take no part if the id, label or vector is null, or if a component is null, not finite or 2**18 or more in
size; of rows that share an id, the one with the smallest label, then the smallest vector, stands for all; vectors of
different length are never compared; equal scores are ordered by id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256                     # a component is multiplied by this and rounded down
LARGEST = 1 << 18               # inner products of up to 2048 such components fit 64 bits
POSITIVES = NEGATIVES = 5
LEAST_SHARE = 80                # percent of a positive's score that its negatives reach
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 8_192
STEP = 8                        # dimensions read between two looks at the bounds


class VectorBlock:
    """Vectors of one length stored by dimension, with the least and greatest value of each; rows in order of label and id."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["label", "id"])
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(np.stack(rows["vector"].to_numpy()).astype(np.int64).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, may_count: Callable) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of the candidates in the bitmap ``alive`` that stay in it until all dimensions are read.

        ``may_count`` gets bounds of the candidates' scores and says which of them can still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weight = anchor[order]
        ends = np.sort([weight * self.low[order], weight * self.high[order]], axis=0)
        least, most = np.pad(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
        rows = np.flatnonzero(alive)
        score = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), STEP):
            score += weight[k:k + STEP] @ self.columns[np.ix_(order[k:k + STEP], rows)]
            done = min(k + STEP, len(order))
            keep = may_count(score + least[done], score + most[done])
            alive[rows[~keep]] = False
            rows, score = rows[keep], score[keep]
        return rows, score

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(id, score) of the ``n`` rows with the anchor's label that score highest."""
        def may_count(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            return upper >= np.partition(lower, -n)[-n] if len(lower) > n else np.ones(len(lower), bool)

        rows, score = self.scan(anchor, (self.labels == label) & (self.ids != anchor_id), may_count)
        best = np.lexsort((self.ids[rows], -score))[:n]
        return self.ids[rows[best]], score[best]

    def negatives(self, label: int, anchor: np.ndarray, positive_scores: np.ndarray, share: int, n: int) -> Iterator:
        """For each positive's score, (id, score) of the ``n`` highest rows of other labels in its window."""
        windows = positive_scores[positive_scores >= 0]     # a negative score leaves no room between its share and itself
        if not len(windows):
            return
        floor, ceiling = share * windows.min(), windows.max()
        rows, score = self.scan(anchor, self.labels != label, lambda lower, upper: (100 * upper >= floor) & (lower <= ceiling))
        order = np.lexsort((self.ids[rows], -score))
        rows, score = rows[order], score[order]
        for at, positive in enumerate(positive_scores):
            inside = np.flatnonzero((share * positive <= 100 * score) & (score <= positive))[:n]
            yield at, self.ids[rows[inside]], score[inside]


def _one_each(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each id."""
    if rows["id"].is_unique:
        return rows
    return (rows.assign(order=rows["vector"].map(tuple)).sort_values(["id", "label", "order"])
            .drop_duplicates("id").drop(columns="order"))


def _blocks(rows: pd.DataFrame) -> dict[int, VectorBlock]:
    """The rows of a task by vector length."""
    rows = _one_each(rows)
    return {n: VectorBlock(part) for n, part in rows.groupby(rows["vector"].map(len)) if n}


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with whole numbers for components."""
    small = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(small, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def _highest(rows: DataFrame, key: list[str], score: str, id_col: str, n: int) -> DataFrame:
    """The ``n`` highest rows of each key, with their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), id_col)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = SCALE, n_positives: int = POSITIVES,
                        n_negatives: int = NEGATIVES, least_share: int = LEAST_SHARE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` picks the anchors by columns of ``vectors``; of rows that share an id it must hold for all or none.  An anchor's positives are the
    ``n_positives`` rows of its label that score highest.  For each of them the ``n_negatives`` highest rows of other
    labels follow that score at least ``least_share`` percent of the positive's score and no more than it.
    """
    rows, anchors = (_usable(part, id_col, vector_col, label_col, scale) for part in (vectors, vectors.where(is_anchor)))
    n_rows, n_anchors = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for each block that this one meets."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))

    def meet(searching: DataFrame, task: Callable, schema: str) -> DataFrame:
        pairs = ["row_block", "anchor_block"]
        return (dealt(rows, *pairs[:1], n_rows, *pairs[1:], n_anchors).groupBy(*pairs)
                .cogroup(dealt(searching, *pairs[1:], n_anchors, *pairs[:1], n_rows).groupBy(*pairs)).applyInPandas(task, schema))

    def find_positives(part: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        blocks, found = _blocks(part), []
        for a in _one_each(own).itertuples():
            if len(a.vector) in blocks:
                ids, score = blocks[len(a.vector)].positives(a.id, a.label, np.asarray(a.vector, np.int64), n_positives)
                found.append(pd.DataFrame({"anchor_id": a.id, "positive_id": ids, "positive_score": score}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})

    def find_negatives(part: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        blocks, found = _blocks(part), []
        for a in _one_each(own).itertuples():
            if len(a.vector) in blocks:
                scores = np.asarray(a.positive_scores, np.int64)
                for at, ids, score in blocks[len(a.vector)].negatives(a.label, np.asarray(a.vector, np.int64), scores, least_share, n_negatives):
                    if len(ids):
                        found.append(pd.DataFrame(dict(zip(names, (a.id, a.positive_ids[at], scores[at], ids, score)))))
        return pd.concat(found) if found else pd.DataFrame({name: [] for name in names})

    positives = _highest(meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long"),
                         ["anchor_id"], "positive_score", "positive_id", n_positives)
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    searching = anchors.join(windows, "id").select(
        "id", "label", "vector", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    found = meet(searching, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _highest(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
