"""Corpus operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, byte_strings, contamination, passages, quality_rules, sharding, subword_classifier, toxicity
from stratus.llm.centroids import group_vectors
from stratus.llm.near_copies import group_near_copies
from stratus.llm.page_text import extract_text
from stratus.llm.training import held_out
from stratus.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of repeated 35-word windows, digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.array_join(quality_rules.words(F.col("text")), " ")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: byte-level BPE token count, digest of the ids, digest of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = bpe.load_vocabulary(docs)
    return bpe.decode(bpe.encode(docs, vocabulary).select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark windows, and the items that have an occurring window."""
    found = contamination.find_benchmark_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: shingles, the component of near copies, and whether it is the one to keep."""
    groups = group_near_copies(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: rule measures, whether a basic rule fails, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = quality_rules.trusted_texts(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, quality_rules.log_ratios(trusted, docs)).drop("text")


def _scores(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is of good quality, by a model of hashed n-gram vectors."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = subword_classifier.train(docs, read_table(spark, folder, "labels"))
    return _scores(subword_classifier.score(docs, model), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is toxic, by a recurrent network over all word windows."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _scores(toxicity.score(docs, network), 0.7)


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: shard and slot under a keyed permutation that gives all shards equal rows."""
    dealt = sharding.deal_into_shards(read_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    return dealt.select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed as part of repeated 400-byte strings, runs, digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_strings.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector of the embeddings: its cluster, squared distance, inertia, and digest of the centroid."""
    return group_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text and how many characters that has."""
    extracted = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
