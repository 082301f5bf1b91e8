"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fitting: a pool of at most ``n_trees * sample_size`` rows is chosen by the smallest seeded hashes of the key
(a distributed top-k; the pool is the whole table when it is smaller).  Each tree takes the ``sample_size``
pool rows with the smallest tree-seeded hashes and is grown in ``groupBy(tree).applyInPandas``.  The model has
at most ``n_trees * (2 * sample_size - 1)`` nodes, so collecting and broadcasting it is bounded.

Scoring runs over Arrow batches in ``mapInPandas``; every row descends all trees with vectorised numpy.

The outlier cutoff is the exact quantile of all scores (linear interpolation between order statistics),
found by distributed histogram refinement instead of a sort or an exact-percentile buffer.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Tree growing and scoring run in Python workers; ship this module's code with the tasks so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "depth int, size long")


def average_path(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, feature, threshold, left, right, depth, size) rows."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None)]
    while stack:
        idx, depth, parent = stack.pop()
        node_id = len(nodes)
        if parent is not None:
            p, side = parent
            nodes[p][3 if side == 0 else 4] = node_id
        pts = x[idx]
        lo, hi = (pts.min(axis=0), pts.max(axis=0)) if len(idx) else (None, None)
        varying = np.flatnonzero(hi > lo) if len(idx) > 1 else np.array([], dtype=int)
        if depth >= max_depth or len(idx) <= 1 or len(varying) == 0:
            nodes.append([node_id, -1, 0.0, -1, -1, depth, len(idx)])
            continue
        f = int(varying[rng.integers(len(varying))])
        thr = float(rng.uniform(lo[f], hi[f]))
        nodes.append([node_id, f, thr, -1, -1, depth, len(idx)])
        go_left = pts[:, f] < thr
        stack.append((idx[~go_left], depth + 1, (node_id, 1)))
        stack.append((idx[go_left], depth + 1, (node_id, 0)))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    feature: np.ndarray    # (trees, nodes) split feature, -1 at leaves
    threshold: np.ndarray  # (trees, nodes)
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray  # depth + c(size) at leaves
    sample_size: int
    max_depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score 2^(-mean path / c(sample size)) for each row of ``x``."""
        n = len(x)
        if n == 0:
            return np.zeros(0)
        if self.sample_size < 2:
            return np.full(n, 0.5)
        rows = np.arange(n)
        total = np.zeros(n)
        for t in range(self.feature.shape[0]):
            node = np.zeros(n, dtype=np.int64)
            feat, thr, lft, rgt = self.feature[t], self.threshold[t], self.left[t], self.right[t]
            for _ in range(self.max_depth + 1):
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                v = x[rows, np.where(inner, f, 0)]
                nxt = np.where(v < thr[node], lft[node], rgt[node])
                node = np.where(inner, nxt, node)
            total += self.leaf_path[t][node]
        mean = total / self.feature.shape[0]
        return np.power(2.0, -mean / float(average_path([self.sample_size])[0]))


def _model(nodes: pd.DataFrame, n_trees: int, m: int, max_depth: int) -> IsolationForestModel:
    """All trees as arrays, from one row for each node."""
    width = int(nodes["node"].max()) + 1
    shape = (n_trees, width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    leaf_path = np.zeros(shape)
    t, k = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature[t, k] = nodes["feature"].to_numpy()
    threshold[t, k] = nodes["threshold"].to_numpy()
    left[t, k] = nodes["left"].to_numpy()
    right[t, k] = nodes["right"].to_numpy()
    leaf_path[t, k] = nodes["depth"].to_numpy() + average_path(nodes["size"].to_numpy())
    return IsolationForestModel(feature, threshold, left, right, leaf_path, m, max_depth)


def flag_outliers(x: np.ndarray, contamination: float = 0.3, n_trees: int = 100, sample_size: int = 256, seed: int = 42) -> np.ndarray:
    """Fit a forest on the rows of an array and say which of them are outliers: at most ``contamination`` of all.

    For groups that are small enough for one task; ``location_outlier`` does the same for a table of any size.
    """
    n = len(x)
    if n < 2:
        return np.zeros(n, bool)
    m = min(sample_size, n)
    max_depth = math.ceil(math.log2(m))
    nodes = []
    for tree in range(n_trees):
        rng = np.random.default_rng([seed, tree])
        nodes += [(tree, *node) for node in _grow(x[np.sort(rng.choice(n, m, replace=False))], rng, max_depth)]
    columns = ["tree", "node", "feature", "threshold", "left", "right", "depth", "size"]
    scores = _model(pd.DataFrame(nodes, columns=columns), n_trees, m, max_depth).score(x)
    return scores > np.sort(scores)[math.ceil((1 - contamination) * n) - 1]


def fit(features: DataFrame, key: str, cols: list[str], n_trees: int = 100, sample_size: int = 256,
        seed: int = 42) -> IsolationForestModel:
    n_rows = features.count()
    m = int(min(sample_size, n_rows))
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    pool = (
        features.select(key, *cols, F.xxhash64(F.col(key), F.lit(seed)).alias("_h"))
        .orderBy("_h", key).limit(n_trees * sample_size)
    )
    per_tree = pool.select(
        key, *cols, F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    ).withColumn("_h", F.xxhash64(F.col(key), F.lit(seed), F.col("tree")))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        sample = pdf.sort_values(["_h", key]).head(m).sort_values(key)
        rng = np.random.default_rng([seed, tree])
        rows = _grow(sample[cols].to_numpy(dtype="float64"), rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "depth", "size"])
        out.insert(0, "tree", tree)
        return out

    if m == 0:
        empty = np.zeros((n_trees, 1))
        return IsolationForestModel(empty.astype(int) - 1, empty, empty.astype(int), empty.astype(int),
                                    empty, 0, 0)
    nodes = per_tree.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    return _model(nodes, n_trees, m, max_depth)


def score(features: DataFrame, model: IsolationForestModel, key: str, cols: list[str]) -> DataFrame:
    """(key, score) for every row, scored over Arrow batches."""
    # Broadcast plain arrays (pickled without the class); the model is rebuilt inside the task.
    bc = features.sparkSession.sparkContext.broadcast(dict(model.__dict__))

    def apply(batches):
        mdl = IsolationForestModel(**bc.value)
        for pdf in batches:
            s = mdl.score(pdf[cols].to_numpy(dtype="float64"))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": s})

    return features.select(key, *cols).mapInPandas(apply, f"{key} long, score double")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before repeated scans: a reliable checkpoint when a checkpoint folder is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def kth_smallest(df: DataFrame, col: str, k: int, bins: int = 4096, collect_limit: int = 100_000) -> float:
    """Exact k-th smallest value (0-based) of a numeric column by repeated histogram refinement.

    Each pass counts rows per value bin of the current interval (a partial aggregate with ``bins`` groups),
    keeps the bin holding rank k and narrows the interval to that bin's exact min and max.  When the interval
    holds at most ``collect_limit`` rows they are fetched and ranked on the driver.
    """
    c = F.col(col)
    lo, hi = df.agg(F.min(c), F.max(c)).first()
    below = 0
    while True:
        if lo == hi:
            return float(lo)
        inside = df.filter((c >= lo) & (c <= hi))
        n_in = inside.count()
        if n_in <= collect_limit:
            vals = sorted(r[0] for r in inside.select(c).collect())
            return float(vals[k - below])
        width = (hi - lo) / bins
        b = F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).alias("b")
        hist = inside.groupBy(b).agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")) \
            .orderBy("b").collect()
        acc = below
        for row in hist:
            if acc + row["n"] > k:
                lo, hi, below = row["lo"], row["hi"], acc
                break
            acc += row["n"]


def nearest_rank_quantile(scores: DataFrame, col: str, q: float, n: int) -> float:
    """The smallest value with at least ``q * n`` values at or below it (nearest-rank percentile).

    Flagging values strictly above it flags at most ``(1 - q) * n`` rows.
    """
    return kth_smallest(scores, col, max(int(math.ceil(q * n)) - 1, 0))


def exact_quantile(scores: DataFrame, col: str, q: float, n: int) -> float:
    """Quantile with linear interpolation between the order statistics around q * (n - 1)."""
    pos = q * (n - 1)
    k = int(math.floor(pos))
    frac = pos - k
    v = kth_smallest(scores, col, k)
    if frac > 0 and k + 1 < n:
        v = v + frac * (kth_smallest(scores, col, k + 1) - v)
    return v


@dataclass
class OutlierResult:
    scores: DataFrame  # key, score, is_outlier
    cutoff: float | None
    n: int


def location_outlier(features: DataFrame, contamination: float = 0.3, n_trees: int = 100,
                     sample_size: int = 256, seed: int = 42, key: str = "unique_key",
                     cols: tuple = ("feature_lat", "feature_lon")) -> OutlierResult:
    """Score all rows and flag scores strictly above the (1 - contamination) nearest-rank percentile, so at most
    ``contamination`` of the rows are flagged (and, without ties, less than one row fewer)."""
    cols = list(cols)
    model = fit(features, key, cols, n_trees, sample_size, seed)
    scored = materialize(score(features, model, key, cols))
    n = scored.count()
    if n < 2:
        return OutlierResult(scored.withColumn("is_outlier", F.lit(False)), None, n)
    cutoff = nearest_rank_quantile(scored, "score", 1.0 - contamination, n)
    return OutlierResult(scored.withColumn("is_outlier", F.col("score") > F.lit(cutoff)), cutoff, n)


def approximate_cutoff(scores: DataFrame, q: float = 0.7, accuracy: int = 10_000) -> DataFrame:
    """One row: n, an approximate q-quantile of the scores (rank error at most n / accuracy), flagged count."""
    c = scores.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("score", q, accuracy).alias("cutoff"))
    cut = c.first()["cutoff"]
    flagged = scores.filter(F.col("score") > F.lit(cut)).count() if cut is not None else 0
    return c.withColumn("flagged", F.lit(flagged).cast("bigint"))
