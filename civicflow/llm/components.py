"""Distributed union-find: connected components of an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import durable


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root): the smallest node reachable from each node that has an edge to a smaller one, roots left out.

    Edges are undirected; self-loops, repeats and nulls are ignored, and an empty table gives an empty result.  Each
    round hangs every node's larger neighbours, then its smaller ones, under the smallest node known to it, until the
    edges stay as they are.  Edges never multiply, and a hub's neighbours are joined to one minimum, so a component of
    any size stays spread over all tasks.
    """
    now = durable(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where("hi <> lo").distinct())
    seen = _digest(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        wide = (both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                .where("hi <> lo").distinct())
        least = wide.groupBy("hi").agg(F.min("lo").alias("root"))
        narrow = (wide.join(least, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e"))
            .select("e.hi", "e.lo").where("hi <> lo").distinct())
        now = durable(narrow)
        was, seen = seen, _digest(now)
        if was == seen:
            break
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksums of the edges; equal digests mean that a round changed nothing."""
    r = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.hash("hi", "lo"))).first()
    return tuple(r)
