"""Clean a text corpus and encode it for language-model training.

``STAGES`` run in order, each on all that the one before kept. Every stage
takes (spark, docs, folder of tables) and returns a table, which ``run`` writes
to the shared checkpoint folder before the next one starts. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import bpe, decontamination, pii, simhash, toxicity
from ratingkit.llm.queries import pseudonym_key
from ratingkit.sources.tables import read_table
from ratingkit.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that a classifier, trained on the labelled ones, finds toxic."""
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Rows that repeat its id are the same document and stay; rows without an id stay too.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, root, "benchmark"))


def replace_private_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With pseudonyms for personal numbers, dates and addresses."""
    return pii.with_pseudonyms(docs, pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_and_decode(docs, group_bytes=8 << 20).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_test_items),
    ("private values", replace_private_values),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
