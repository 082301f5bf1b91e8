"""The corpus operators applied to the tables of a data folder, each as a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (
    alignment, benchmarks, byte_pairs, fingerprints, language, lines, packing, repeats, sharding, simhash, toxicity, urls,
)
from civicflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SHARDS = 40
URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def _fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary, by default that of the sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, whole or reworded."""
    return benchmarks.benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = toxicity.score_toxicity(docs, labels.where(_fold(5) != 0))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return lines.dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted toxic, by the same labels as ``toxicity_scores``.  Rows without an id are kept."""
    scores = toxicity.score_toxicity(docs, labels.where(_fold(5) != 0))
    return docs.join(scores.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes or more that stand earlier in the corpus are cut."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl each page, by site rules and a model of addresses."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training shard and a place in it for every document; shard sizes differ by one row at most."""
    placed = sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "moved_on")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn_languages(docs.where(_fold(4) != 2))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens that hold every document."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many byte-pair tokens every document has, and hashes of its ids and of the bytes they decode to."""
    return byte_pairs.round_trips(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokeniser fall together in every document."""
    return alignment.align_tokenisers(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
