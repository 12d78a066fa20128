"""Prepare a document corpus for training: judge, deduplicate, decontaminate and tokenize it.

Each stage takes (spark, docs, folder), where `folder` holds the `labels` and `benchmark` tables,
and returns a DataFrame. `run` applies them to the `documents` table and writes every stage's
result, so that a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import new_work_dir
from stratus.llm import bpe, contamination, near_copies, passages, quality_rules
from stratus.sources.tables import read_table

NEAR_COPY_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a basic rule or read unlike the texts labelled as good."""
    trusted = quality_rules.trusted_texts(docs, read_table(spark, folder, "labels"))
    judged = quality_rules.apply_quality_rules(docs, quality_rules.log_ratios(trusted, docs))
    return judged.where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that share at least 80 % of their shingles."""
    return near_copies.keep_one_of_each(docs, percent=NEAR_COPY_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that occur elsewhere too."""
    cut = passages.remove_repeated_passages(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    found = contamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = bpe.load_vocabulary(docs)
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text")
    return bpe.decode(tokens.withColumn("n_tokens", bpe.token_count("ids")), vocabulary)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus of a folder's `documents` table."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{work}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
