"""Bounded samples of labelled texts for models that are fitted on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import pick


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, whose labels are never learned from. False for a missing id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, most_per_class: int) -> DataFrame:
    """(text, label): whole texts of at most `most_per_class` ids of either label, chosen by hash.

    The chosen ids are few enough to broadcast. An id with several labels counts as 1 if any is; of
    an id with several texts, one is taken.
    """
    known = pick(labels, doc_id="doc_id", label=target).where("doc_id IS NOT NULL AND label IN (0, 1)")
    known = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for k in (0, 1)]
    texts = pick(docs, doc_id="doc_id", text="text")
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
