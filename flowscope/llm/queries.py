"""Corpus jobs over a folder of tables; each takes ``(spark, folder)`` and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (bpe, exact_dedup, language_id, lexical_search, license_scan, merkle_manifest, mixing, quality,
                           sharding, similarity_join, substring_dedup, suffix_dedup, vector_search)
from flowscope.llm.common import held_out, read_documents
from flowscope.sources.tables import table_path


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal byte size."""
    return sharding.assign_shards(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(read_documents(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.plan_mix(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to."""
    return bpe.round_trip(read_documents(spark, folder), bpe.read_ranks(spark)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_documents(spark, folder)
    model = quality.train_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles of the documents outside the held-out quarter."""
    docs = read_documents(spark, folder)
    profiles = language_id.train_profiles(docs.where(~held_out()))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, one row per notice."""
    return license_scan.find_licenses(read_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return substring_dedup.remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar texts that each document belongs to."""
    return similarity_join.near_duplicates(read_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth embedding, among all others."""
    vectors = vector_search.whole_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return vector_search.top_products(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(read_documents(spark, folder),
                                           spark.read.parquet(table_path(folder, "benchmark")))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of all documents, checked against copies of which about half have lost their line breaks."""
    lossy = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    manifest = merkle_manifest.build_manifest(read_documents(spark, folder), lossy)
    folded = merkle_manifest.folded_root(F.col("received_leaf"), F.col("path"))
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias(
        "proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
