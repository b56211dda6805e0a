"""The corpus jobs with production parameters: each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import bpe, decontamination, languages, licenses, pii, sharding, simhash, substrings, toxicity, urls, vectors
from ratingkit.sources.tables import read_table

SHARDS = 24
SESSION_KEY = "spark.ratingkit.pseudonymKey"
_random_key = secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms, from the session's settings; a random one for this process if unset."""
    return spark.conf.get(SESSION_KEY, None) or _random_key


def private_values_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and addresses."""
    return pii.pseudonymise(read_table(spark, root, "documents"), pseudonym_key(spark))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes, equal texts together."""
    packed = sharding.pack(read_table(spark, root, "documents"), shards=SHARDS)
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    return substrings.remove_repeated_passages(read_table(spark, root, "documents"), window=13, with_text=False)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out from learning, to measure accuracy on."""
    docs, held_out = read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, root, "labels"), use=~held_out)
    scores = toxicity.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxic"
    )


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with few edits."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return urls.judge(read_table(spark, root, "pages"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    return bpe.encode_and_decode(read_table(spark, root, "documents"), with_ids=False)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors link with each, and the smallest id of its group."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), min_cosine=0.9)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's main language; a quarter of the ids is held out from learning, to measure accuracy on."""
    docs, held_out = read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.detect(docs, languages.fit(docs, use=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")
