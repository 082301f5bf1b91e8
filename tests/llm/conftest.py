import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from texts, or from (id, text) pairs, with further columns named like ones used inside."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        extra = ("id", "part", "fp", "root", "key", "rank", "lost_lines", "n_chars")
        return docs.select("*", *[F.lit("x").alias(c) for c in extra])

    return make


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
