"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes are hashed onto a ring of cells; a key belongs to the next virtual node clockwise.  A shard takes
keys up to its bound, and what is over continues clockwise to the next shard with room.  The bounds add up to the
number of rows and differ by at most one, so balance is exact, while most keys stay with the shard they hash to when
the number of shards changes.

Only row counts for the ring's cells, whose number is fixed, are planned on the driver; rows are placed by a join with
that plan and their rank within a cell.  Everything runs as DataFrame operations.

Defined cases: null ids are one key and spread by their text; null texts weigh as empty ones; repeated rows are separate
rows with ranks of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import hashlib
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 1 << 14
VIRTUAL_NODES = 64


def ring(n_shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> tuple[list[int], list[int]]:
    """Cells at which virtual nodes stand, in ring order, and the shard of each."""
    nodes = sorted((int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big") % cells, s)
                   for s in range(n_shards) for v in range(virtual_nodes))
    return [at for at, _ in nodes], [s for _, s in nodes]


def plan_ring(counts: dict[int, int], n_shards: int, virtual_nodes: int = VIRTUAL_NODES,
              cells: int = CELLS) -> list[tuple[int, int, int, int, int, bool]]:
    """Runs (cell, first rank, rank after the last, shard, first slot, moved on) that place the counted rows."""
    at, owner = ring(n_shards, virtual_nodes, cells)
    total = sum(counts.values())
    bound = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    taken, runs, over = [0] * n_shards, [], []

    def take(cell: int, first: int, last: int, node: int, moved: bool) -> int:
        """Place what fits at the node's shard; returns the first rank left over."""
        shard = owner[node]
        n = min(last - first, bound[shard] - taken[shard])
        if n > 0:
            runs.append((cell, first, first + n, shard, taken[shard], moved))
            taken[shard] += n
        return first + max(n, 0)

    for cell in sorted(counts):
        node = bisect.bisect_left(at, cell) % len(at)
        left = take(cell, 0, counts[cell], node, False)
        if left < counts[cell]:
            over.append((node, cell, left, counts[cell]))
    waiting, over = deque(), deque(sorted(over))
    for step in range(2 * len(at)):
        node = step % len(at)
        while waiting and taken[owner[node]] < bound[owner[node]]:
            cell, first, last = waiting.popleft()
            left = take(cell, first, last, node, True)
            if left < last:
                waiting.appendleft((cell, left, last))
        while step < len(at) and over and over[0][0] == node:
            waiting.append(over.popleft()[1:])
    return runs


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """(id, size, text_crc32, shard, slot, moved_on) for every row.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` counts from 0 without gaps in each shard, and ``moved_on`` tells
    that the shard the row hashes to was full.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(F.col(id_col).cast("string")))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), key.alias("key"))
    rows = rows.withColumn("cell", F.pmod(F.col("key"), F.lit(cells)).cast("int"))
    keys = docs.select(F.pmod(key, F.lit(cells)).cast("int").alias("cell"))
    counts = {r["cell"]: r["count"] for r in keys.groupBy("cell").count().collect()}
    runs = spark.createDataFrame(plan_ring(counts, n_shards, virtual_nodes, cells),
                                 "cell int, first long, last long, shard int, slot long, moved_on boolean")
    in_cell = Window.partitionBy("cell").orderBy("key", id_col, "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell).cast("long") - 1)
    # At most one run for each cell and one more for each shard and virtual node: safe to send to every task.
    return (ranked.join(F.broadcast(runs), "cell").where("rank >= first AND rank < last")
            .select(id_col, "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"), "moved_on"))
