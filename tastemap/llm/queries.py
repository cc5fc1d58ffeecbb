"""Jobs over a data folder: each applies one operation to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    fill_in_middle,
    fingerprints,
    language,
    mixing,
    near_vectors,
    packing,
    quality,
    secret_scan,
    sharding,
    similarity_join,
    training_order,
)
from tastemap.settings import shared_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens, one row per piece."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, with the slot map
    written to a new shared folder."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), shared_folder(spark, "slot_maps"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, with weak parts linked to others nearby."""
    return secret_scan.scan_documents(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word
    shingles."""
    return similarity_join.join_similar(table(spark, data_dir, "documents"), width=3, percent=90)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.9 or more."""
    return near_vectors.link_vectors(table(spark, data_dir, "embeddings"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_versions(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.identify_languages(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality.assess_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix with flatter shares of languages."""
    docs = table(spark, data_dir, "documents")
    rates, _ = mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")))
    return rates


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in the order in which training reads,
    written to a new shared folder: one row per record with its file and place."""
    return training_order.write_shards(table(spark, data_dir, "documents"), shared_folder(spark, "shards"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their middle lines moved to the end, as digests of the
    new text and of the text put together again from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored("output", "form")).alias("restored_sha256"),
    )
