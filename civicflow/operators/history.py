"""The stored table and the document copy as they stood after every load, worked out in one pass over all loads.

A load first clears its year, then upserts its rows, so a version of a request lasts until the next delivery of its key or the next
clearing of the year it was created in, whichever comes first.  Positions in load order serve as time: a version holds
from ``from_rank`` (0 for the table before the run) up to, but not including, ``to_rank`` (NULL while it is current).

Rows are grouped by key once, however many deliveries there are.  What is known per delivery is small and joined as one sorted
array of positions for each calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.replica import to_documents
from civicflow.schemas import DOCUMENT_COLUMNS, REQUEST_COLUMNS


def _by_year(events: DataFrame, name: str) -> DataFrame:
    """For each year, the sorted positions of its events: at most as many rows as there are four-digit years."""
    years = events.where("year IS NOT NULL").groupBy("year").agg(F.sort_array(F.collect_set("load_rank")).alias(name))
    return F.broadcast(years)


def _next(ranks: str, after: str) -> Column:
    """The first position of an array that lies after another column's, or NULL."""
    return F.get(F.filter(ranks, lambda r: r > F.col(after)), F.lit(0))


def version_spans(stored: DataFrame, versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version that a key has had, with ``from_rank`` and ``to_rank``.

    ``versions``: cleaned rows with the ``load_rank`` of their delivery, one for each key and delivery.  ``deliveries``:
    (load_rank, year) of the deliveries that load.
    """
    rows = stored.select(*REQUEST_COLUMNS, F.lit(0).alias("from_rank")).unionByName(
        versions.select(*REQUEST_COLUMNS, F.col("load_rank").alias("from_rank")))
    later = F.lead("from_rank").over(Window.partitionBy("unique_key").orderBy("from_rank"))
    return (rows.withColumn("later", later).withColumn("year", F.year("created_date"))
            .join(_by_year(deliveries, "clears"), "year", "left")
            .withColumn("to_rank", F.least("later", _next("clears", "from_rank")))
            .select(*REQUEST_COLUMNS, "from_rank", "to_rank"))


def merge_unchanged(spans: DataFrame) -> DataFrame:
    """Spans of one key that follow each other without a gap or a change, as one."""
    values = F.struct(*REQUEST_COLUMNS[1:])
    order = Window.partitionBy("unique_key").orderBy("from_rank")
    same = F.lag("to_rank").over(order).eqNullSafe(F.col("from_rank")) & F.lag(values).over(order).eqNullSafe(values)
    runs = spans.withColumn("begins", (~same).cast("int")).withColumn("run", F.sum("begins").over(order))
    return (runs.groupBy("unique_key", "run").agg(
        F.min_by(values, "from_rank").alias("v"), F.min("from_rank").alias("from_rank"), F.max_by("to_rank", "from_rank").alias("to_rank"))
        .select("unique_key", "v.*", "from_rank", "to_rank"))


def document_spans(replica: DataFrame, spans: DataFrame, syncs: DataFrame) -> DataFrame:
    """Every document that the copy has held, with ``from_rank`` and ``to_rank``, when years are synced at given positions.

    ``syncs``: (load_rank, year).  A sync removes the documents created in its year and upserts the requests stored in it at that
    time.  Tags live only in the copy: a document keeps them when it is replaced, not when it is removed first.
    """
    years = _by_year(syncs, "synced")
    copies = (spans.withColumn("year", F.year("created_date")).join(years, "year")
              .withColumn("copied", F.filter("synced", lambda k: (k >= F.col("from_rank")) & (F.col("to_rank").isNull() | (k < F.col("to_rank")))))
              .where(F.size("copied") > 0))
    copied = to_documents(copies).columns
    documents = copies.select(F.col("unique_key").alias("_id"), *[
        F.col(c).cast("double").alias(c) if c in ("latitude", "longitude") else F.col(c) for c in copied[1:]],
        F.lit(None).cast("array<string>").alias("tags"), "synced",
        F.get("copied", F.lit(0)).alias("from_rank"), F.element_at("copied", -1).alias("last_rank"))
    before = (replica.select(*DOCUMENT_COLUMNS, F.year("created_date").alias("year")).join(years, "year", "left").drop("year")
              .withColumns({"from_rank": F.lit(0), "last_rank": F.lit(0)}))
    key = Window.partitionBy("_id")
    rows = (documents.unionByName(before)
            .withColumn("replaced", F.lead("from_rank").over(key.orderBy("from_rank")))
            .withColumn("removed", _next("synced", "from_rank"))        # also when the same sync puts it back
            .withColumn("to_rank", F.least("replaced", _next("synced", "last_rank"))))
    upserted = F.col("removed").isNull() | F.coalesce(F.col("removed") > F.col("replaced"), F.lit(False))
    so_far = key.orderBy("from_rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.coalesce(F.min(upserted).over(so_far), F.lit(True)) & (F.col("removed").isNull() | (F.col("from_rank") == 0))
    tags = F.when(kept, F.first("tags").over(key.orderBy("from_rank")))
    return rows.withColumn("tags", tags).select(*DOCUMENT_COLUMNS, "from_rank", "to_rank")


def count_synced(rows: DataFrame, syncs: DataFrame) -> DataFrame:
    """(load_rank, n): how many of the spans' rows were there, in the year of each sync, right after it."""
    held = F.filter("synced", lambda k: (k >= F.col("from_rank")) & (F.col("to_rank").isNull() | (k < F.col("to_rank"))))
    return (rows.withColumn("year", F.year("created_date")).join(_by_year(syncs, "synced"), "year")
            .select(F.explode(held).alias("load_rank")).groupBy("load_rank").agg(F.count("*").alias("n")))
