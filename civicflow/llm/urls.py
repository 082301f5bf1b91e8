"""URL filtering: site rules first, then the ratio of two character language models, as DataFrame operations only.

URLs that a rule decides train one variable-order Markov model for accepted and one for rejected addresses.  All their
n-grams count, in tables that grow with the input; each order is smoothed with the next shorter one.  An address without a rule is judged by the
difference of its log-likelihoods per character, against a threshold that keeps nearly all accepted training
addresses and never blocks one that is likelier under the accepted model.

The log-ratio of an n-gram that no training address has is that of its suffix.  It is worked out once for each n-gram of
any address, from shorter to longer ones, so every character has the log-ratio after its longest known context.

Defined cases: a null URL or one without ``://`` has an empty host and path and scores 0; without training addresses of
both kinds everything is allowed; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.shared import durable

ORDER = 5                # longest n-gram: four characters of context and the next one
SMOOTHING = 2.0
ACCEPTED_KEPT = 0.99     # share of accepted training addresses that the threshold lets through


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the columns host and path; null if none does."""
    names, verdicts = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        names, verdicts = F.when(fits, rule.name).otherwise(names), F.when(fits, rule.verdict).otherwise(verdicts)
    return names, verdicts


def _windows(rows: DataFrame, *keep: str) -> DataFrame:
    """The ORDER characters that end at each character of ``address``, read after blanks, as ``gram``."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), F.col("address"))
    ends = rows.where("address <> ''").select(*keep, padded.alias("padded"), F.explode(F.sequence(F.lit(ORDER), F.length(padded))).alias("end"))
    return ends.select(*keep, F.col("padded").substr(F.col("end") - ORDER + 1, F.lit(ORDER)).alias("gram"))


def log_ratios(addresses: DataFrame) -> DataFrame:
    """(gram, ratio) for all n-grams of the longest order, from addresses with a count of accepted and rejected URLs."""
    windows = _windows(addresses, "accepted", "rejected").groupBy("gram").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    suffixes = F.explode(F.array(*[F.col("gram").substr(ORDER - n + 1, n) for n in range(1, ORDER + 1)]))
    grams = durable(windows.select("a", "r", suffixes.alias("gram")).groupBy("gram").agg(
        F.sum("a").cast("double").alias("a"), F.sum("r").cast("double").alias("r")))
    after = F.expr("substring(gram, 1, length(gram) - 1)")
    contexts = grams.groupBy(after.alias("context")).agg(F.sum("a").alias("ca"), F.sum("r").alias("cr"))
    rows = durable(grams.withColumn("context", after).join(contexts, "context").drop("context"))
    letters = F.lit(96.0)   # printable characters, for those never seen
    shorter = rows.where(F.length("gram") == 1).withColumns({"sa": 1 / letters, "sr": 1 / letters, "below": F.lit(0.0)})
    for n in range(1, ORDER + 1):
        models = durable(shorter.select("gram", "a", "r", "below", *[
            ((F.col(x) + SMOOTHING * F.col("s" + x)) / (F.col("c" + x) + SMOOTHING)).alias("p" + x) for x in "ar"]).select(
            "gram", "pa", "pr", F.when(F.col("a") + F.col("r") > 0, F.log(F.col("pa") / F.col("pr"))).otherwise(F.col("below")).alias("ratio")))
        suffix = models.select(F.col("gram").alias("suffix"), F.col("pa").alias("sa"), F.col("pr").alias("sr"), F.col("ratio").alias("below"))
        shorter = rows.where(F.length("gram") == n + 1).withColumn("suffix", F.expr("substring(gram, 2)")).join(suffix, "suffix")
    return models.select("gram", "ratio")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every page; the score is the log-likelihood difference per character."""
    host, path = url_parts(F.coalesce(F.col(url_col), F.lit("")))
    name, verdict = longest_rule(rules)
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumns({"rule": name, "ruled": verdict})
    parts = parts.withColumn("address", F.concat("host", F.lower("path")))
    distinct = durable(parts.groupBy("address").agg(
        F.count_if(F.col("ruled") == "allow").alias("accepted"), F.count_if(F.col("ruled") == "block").alias("rejected"))
        .withColumn("number", F.monotonically_increasing_id()))
    sums = _windows(distinct, "number").join(log_ratios(distinct), "gram").groupBy("number").agg(F.sum("ratio").alias("total"))
    scores = durable(distinct.join(sums, "number").select("address", (F.col("total") / F.length("address")).alias("score")))
    totals = distinct.agg(F.sum("accepted"), F.sum("rejected")).first()
    threshold = None
    if all(totals):
        accepted = scores.join(distinct.where("accepted > 0"), "address")
        threshold = min(0.0, accepted.agg(F.percentile_approx("score", 1 - ACCEPTED_KEPT, 10_000)).first()[0])
    score = F.coalesce("score", F.lit(0.0))
    free = F.when(score >= F.lit(threshold), "allow").otherwise("block") if threshold is not None else F.lit("allow")
    return parts.join(scores, "address", "left").select(id_col, "host", "path", "rule", F.coalesce("ruled", free).alias("verdict"), score.alias("score"))
