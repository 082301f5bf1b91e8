"""Fuzzy line deduplication by MinHash, as DataFrame operations only.

Every line's character shingles are hashed once and reduced to 32 minima.  Lines that agree in one of eight bands of four
minima are candidates (a pair at the threshold is found with 98 %, at 0.9 with more than 99.99 %), the exact Jaccard
similarity of their shingle sets decides, and distributed union-find joins what is linked.  One changed word alters a large share of a
short line's shingles, so lines of up to 200 characters are also compared by shorter ones, in which long lines would all look alike.  The first line of each
component, by document id and line number, stays; the others are cut from their documents.

A bucket never yields all its pairs.  Its lines are first compared with the member that shares most buckets with most others,
usually the one the others were made from.  Only lines that this leaves in another component are compared with the rest of the
bucket, by sketches that rule out nearly all pairs that aren't similar before any text is looked up.

Defined cases: blank lines always stay; a null text stays null; a text whose lines all went is empty; lines shorter than
a shingle are compared whole; rows that share an id are treated as copies of one document, and a null id comes last; an empty table gives
an empty result.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.shared import MAX_LONG, durable, unused_name

SHINGLE_CHARS = 10
SHORT_SHINGLE, SHORT_LINE = 4, 200      # characters of the shorter shingles, and of the longest line that has them
SIMILARITY = 0.8
BANDS, ROWS = 8, 4
WORDS = 16                              # of 64 bits in a line's sketch
RUN = 8                                 # shingles hashed for each exploded row


def _masks(n: int) -> list[int]:
    """Fixed 32-bit masks.  The smallest value of ``hash XOR mask`` picks one shingle, each mask another one."""
    draw = random.Random(11)
    return [draw.getrandbits(32) - (1 << 31) for _ in range(n)]


def _shingle(units: Column, i: Column, width: Column) -> Column:
    """32-bit hash of the shingle at character ``i``; ``units`` is UTF-16, so every character has a known place."""
    return F.hash(F.substring(units, i * 2 + 1, width * 2))


def _last(units: Column, width: Column) -> Column:
    """Where the last shingle begins."""
    return F.greatest((F.octet_length(units) / 2).cast("int") - width, F.lit(0))


def _shingle_set(units: Column, width: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(0), _last(units, width)), lambda i: _shingle(units, i, width)))


def _is_short(units: Column) -> Column:
    return F.octet_length(units) <= 2 * SHORT_LINE


def split_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line_no, line, h1, h2) for every line that isn't blank; two hashes tell lines apart."""
    lines = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_LONG)).alias("id"),
                        F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})


def shingle_runs(texts: DataFrame) -> DataFrame:
    """(h1, width, n, s0, s1 ...): shingle hashes of each line of ``texts``, a run of them in a row, and how many there are."""
    widths = F.when(_is_short(F.col("units")), F.array(F.lit(SHINGLE_CHARS), F.lit(SHORT_SHINGLE))).otherwise(F.array(F.lit(SHINGLE_CHARS)))
    runs = (texts.select("h1", F.encode("line", "UTF-16BE").alias("units"))
            .select("h1", "units", F.explode(widths).alias("width"))
            .select("h1", "units", "width", _last(F.col("units"), F.col("width")).alias("last"))
            .select("h1", "units", "width", "last", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(RUN))).alias("i")))
    return runs.select("h1", "width", (F.col("last") + 1).alias("n"), *[
        _shingle(F.col("units"), F.least(F.col("i") + k, F.col("last")), F.col("width")).alias(f"s{k}") for k in range(RUN)])


def line_bands(texts: DataFrame) -> DataFrame:
    """(h1, width, bands) with the keys of each line's bands.  ``texts`` is dealt out by ``h1`` already, so the minima need no shuffle."""
    minima = shingle_runs(texts).groupBy("h1", "width").agg(*[
        F.min(F.least(*[F.col(f"s{k}").bitwiseXOR(F.lit(m)) for k in range(RUN)])).alias(f"m{i}")
        for i, m in enumerate(_masks(BANDS * ROWS))])
    return minima.select("h1", "width", F.array(*[
        F.xxhash64(F.lit(b), "width", *[f"m{b * ROWS + i}" for i in range(ROWS)]) for b in range(BANDS)]).alias("bands"))


def candidate_lines(lines: DataFrame) -> DataFrame:
    """(h1, line, places, met): the distinct lines that share a bucket with others, their buckets, and how many lines these hold.

    Texts are dealt out once, by line; both the signatures and this result read that one shuffle."""
    texts = lines.select("h1", "line").dropDuplicates(["h1"])
    placed = line_bands(texts).select("h1", "width", F.explode("bands").alias("bucket"))
    shared = placed.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1")
    return texts.join(shared.groupBy("h1").agg(F.collect_list(F.struct("bucket", "width")).alias("places"), F.sum("n").alias("met")), "h1")


def shingle_bits(texts: DataFrame) -> DataFrame:
    """(h1, width, n, bits): how many distinct shingles a line has, and a sketch in which each of them turns one bit over.

    What two lines share cancels out between their sketches, so these differ in no more bits than the lines do in shingles."""
    widths = F.when(_is_short(F.col("units")), F.array(F.lit(SHINGLE_CHARS), F.lit(SHORT_SHINGLE))).otherwise(F.array(F.lit(SHINGLE_CHARS)))
    shingles = (texts.select("h1", F.encode("line", "UTF-16BE").alias("units")).select("h1", "units", F.explode(widths).alias("width"))
                .select("h1", "width", F.explode(_shingle_set(F.col("units"), F.col("width"))).alias("s")))
    # Short lines need only the first quarter of the bits.
    word = F.col("s").bitwiseAND(F.when(F.col("width") == SHORT_SHINGLE, WORDS // 4 - 1).otherwise(WORDS - 1))
    turned = shingles.select("h1", "width", word.alias("word"), F.expr("shiftleft(1L, shiftright(s, 8) & 63)").alias("bit"))
    rows = turned.groupBy("h1", "width").agg(F.count("*").alias("n"), *[
        F.bit_xor(F.when(F.col("word") == w, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(WORDS)])
    return rows.select("h1", "width", "n", F.struct(*[f"w{w}" for w in range(WORDS)]).alias("bits"))


def may_be_similar(similarity: float) -> Column:
    """Whether lines a and b can be similar enough: such sets differ in at most (1 - s) / (1 + s) of their sizes' sum, and so do their sketches."""
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"bits_a.w{w}").bitwiseXOR(F.col(f"bits_b.w{w}"))) for w in range(WORDS)])
    return apart * (1 + similarity) <= (1 - similarity) * (F.col("n_a") + F.col("n_b")) + 1e-6


def with_bits(rows: DataFrame, bits: DataFrame, side: str) -> DataFrame:
    """``rows`` with the sketch of the line in column ``side``."""
    return rows.join(bits.select(F.col("h1").alias(side), "width", F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), [side, "width"])


def verified(close: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b, width) whose lines are similar enough by their exact sets of shingles of that width."""
    for side in "ab":
        close = close.join(texts.select(F.col("h1").alias(side), F.col("line").alias(f"line_{side}")), side)
    # A lambda's argument is worked out once, however often it is used.
    sets = F.transform(F.array(*[F.encode(f"line_{side}", "UTF-16BE") for side in "ab"]), lambda units: _shingle_set(units, F.col("width")))
    alike = F.transform(F.array(sets), lambda s: F.size(F.array_intersect(s[0], s[1])) * (1 + similarity)
                        >= similarity * (F.size(s[0]) + F.size(s[1])) - 1e-6)[0]
    return close.where(alike).select("a", "b")


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, root) that joins near copies among distinct lines; see ``connected_components``."""
    found = durable(candidate_lines(lines))
    texts, bucket = found.select("h1", "line"), Window.partitionBy("bucket")
    bits = durable(shingle_bits(texts))
    members = durable(found.select(F.col("h1").alias("a"), "met", F.explode("places").alias("place")).select("a", "met", "place.*")
                      .withColumn("head", F.max(F.struct("met", "a")).over(bucket)["a"]).where("a <> head").drop("met"))
    to_head = with_bits(with_bits(members.select("a", F.col("head").alias("b"), "width").distinct(), bits, "a"), bits, "b")
    first = durable(verified(to_head.where(may_be_similar(similarity)).select("a", "b", "width"), texts, similarity))
    roots = connected_components(first)

    def rooted(rows: DataFrame, col: str, name: str) -> DataFrame:
        return (rows.join(roots.select(F.col("node").alias(col), F.col("root").alias("found")), col, "left")
                .withColumn(name, F.coalesce("found", col)).drop("found"))

    # Sketches come along into the buckets that still have lines to compare, so that only pairs that can be similar leave them.
    inside = rooted(rooted(members, "a", "root_a"), "head", "head_root").withColumn("stray", F.col("root_a") != F.col("head_root"))
    unsettled = inside.withColumns({"least": F.min("root_a").over(bucket), "most": F.max("root_a").over(bucket)}).where("least <> most")
    unsettled = durable(with_bits(unsettled.select("bucket", "width", "a", "root_a", "stray"), bits, "a"))
    rest = unsettled.select("bucket", *[F.col(f"{c}_a").alias(f"{c}_b") for c in ("n", "bits", "root")], F.col("a").alias("b"), F.col("stray").alias("stray_b"))
    more = (unsettled.where("stray").join(rest, "bucket").where("root_a <> root_b AND (NOT stray_b OR a < b)").where(may_be_similar(similarity))
            .select("a", "b", "width").distinct())
    return connected_components(first.unionByName(verified(more, texts, similarity)))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one line kept for each component, and the columns ``n_lines`` and ``n_removed``."""
    lines = split_lines(docs, id_col, text_col)
    roots = similar_lines(lines, similarity)
    # One number that orders lines by document and line, so that the first one is a plain minimum.
    place = F.col("id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("line_no")
    found = lines.select("id", "line_no", "h1", "h2", place.cast("decimal(38,0)").alias("place"))
    distinct = durable(found.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n")))
    grouped = distinct.join(roots, distinct.h1 == roots.node, "left").withColumn("root", F.coalesce("root", "h1"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.select("h1", "h2", "root").join(kept, "root").select("h1", "h2", "kept")
    lost, owner = unused_name(docs, "lost_lines"), unused_name(docs, "lost_from")
    cut = (found.join(repeated, ["h1", "h2"]).where("place <> kept").groupBy(F.col("id").alias(owner))
           .agg(F.collect_set("line_no").alias(lost)))
    own = F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_LONG))
    all_lines = F.split(text_col, "\n")
    left = F.array_join(F.filter(all_lines, lambda line, i: ~F.array_contains(lost, i)), "\n")
    return docs.join(cut.hint("merge"), own == F.col(owner), "left").withColumns({
        text_col: F.when(F.col(lost).isNull(), F.col(text_col)).otherwise(left),
        "n_lines": F.coalesce(F.size(all_lines), F.lit(0)), "n_removed": F.coalesce(F.size(lost), F.lit(0)),
    }).drop(lost, owner)
