"""Python workers must not keep the memory of a task that is over."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from stratus.llm.passages import remove_repeated_passages
from stratus.llm.thrift import thrifty


def own_megabytes(batches):
    """What this worker holds for itself, without mapped files."""
    list(batches)
    held = re.findall(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())
    yield pa.record_batch([pa.array([int(held[0]) // 1024])], names=["mb"])


def test_idle_workers_hold_little(spark):
    word = lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(99_999)).cast("string"))
    texts = spark.range(0, 7000, 1, 8).select(
        F.expr("nullif(id, -1)").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(180)), word), " ").alias("text")
    )
    assert remove_repeated_passages(texts.union(texts.limit(2000))).where("n_removed > 0").count() == 4000
    held = spark.range(0, 64, 1, 64).mapInArrow(own_megabytes, "mb long").collect()
    assert max(r.mb for r in held) < 125


def test_spark_still_sees_the_arguments():
    def work(key: tuple, table: pa.Table) -> pa.Table:
        return table

    assert inspect.getfullargspec(thrifty(work)).args == ["key", "table"]
