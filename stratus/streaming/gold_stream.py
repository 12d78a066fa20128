"""Serve relations maintained from the stream of loaded observations.

Every micro-batch of stored-observation rows is merged into a keyed Gold state table,
partitioned by UTC date: a later load of the same (location_id, timestamp) supersedes the
earlier one, however late it arrives. The relation is then recomputed for the touched
dates only and those date partitions are replaced. No watermark is used: late rows are
never dropped, and the state is bounded by the table itself, not by stream memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import path_exists
from stratus.functions.numeric import utc_date
from stratus.operators import gold, serve
from stratus.schema import GOLD_COLUMNS
from stratus.sources.store import BUCKET, bucket_of, materialize, present_rows, read_or_empty, read_partitions, replace_partitions
from stratus.streaming.common import file_stream, run_available



def merge_into_state(spark: SparkSession, rows: DataFrame, state_dir: str, granularity: str) -> DataFrame:
    """Merges a batch of stored rows into the Gold state table; returns the touched buckets."""
    kept = [c for c in GOLD_COLUMNS if c in rows.columns]
    dated = rows.select(*kept).withColumn(BUCKET, bucket_of(utc_date(F.col("timestamp")), granularity))
    touched = materialize(dated.select(BUCKET).distinct())
    if not path_exists(spark, state_dir):
        replace_partitions(gold.current_rows(dated), state_dir, BUCKET, "timestamp")
        return touched
    existing = read_partitions(spark, state_dir, dated.schema, BUCKET, touched)
    merged = gold.current_rows(existing.unionByName(dated))
    # The merged rows replace the partitions they were read from: cut the lineage first.
    replace_partitions(materialize(merged), state_dir, BUCKET, "timestamp")
    return touched


def maintain(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    relation: Callable[[DataFrame], DataFrame],
    date_of: Callable[[DataFrame], F.Column],
    name: str,
    granularity: str = "day",
) -> DataFrame:
    """Runs the stream to completion. `relation` maps current rows (NaN as null) of the
    touched buckets to relation rows; `date_of` gives a relation row's UTC date. Returns
    the relation, which is empty before anything has arrived."""
    state_dir, out_dir = f"{root}/state", f"{root}/relation"
    fields = [f for f in stream.schema.fields if f.name in GOLD_COLUMNS]
    state_schema = T.StructType([*fields, T.StructField(BUCKET, T.DateType())])

    def batch(rows: DataFrame, batch_id: int) -> None:
        touched = merge_into_state(spark, rows, state_dir, granularity)
        current = gold.missing_as_null(read_partitions(spark, state_dir, state_schema, BUCKET, touched))
        out = relation(current.drop(BUCKET))
        dated = out.withColumn(BUCKET, bucket_of(date_of(out), granularity))
        replace_partitions(materialize(dated), out_dir, BUCKET, "location_id", touched)

    run_available(stream, batch, f"{root}/checkpoint", name)
    empty = relation(spark.createDataFrame([], T.StructType(fields)))
    return present_rows(read_or_empty(spark, out_dir, empty.schema))


def daily_summary_stream(
    spark: SparkSession, source: str, catalog: DataFrame, root: str, files_per_batch=None, granularity="day"
) -> DataFrame:
    """Daily summary kept current from a stream of stored-observation files; the state keeps
    only the columns the summary reads."""
    stream = file_stream(spark, source, _schema_of(spark, source), files_per_batch).select(*serve.DAILY_INPUT)
    return maintain(
        spark, stream, root, lambda current: serve.daily_summary(current, catalog),
        lambda df: df["date"], f"daily_summary_stream_{abs(hash(root))}", granularity,
    ).select(*serve.DAILY_COLUMNS)


def extreme_events_stream(
    spark: SparkSession, source: str, catalog: DataFrame, root: str, files_per_batch=None, granularity="day"
) -> DataFrame:
    """Extreme events kept current (raised and withdrawn) from a stream of stored-observation
    files; the state keeps only the columns the events read."""
    stream = file_stream(spark, source, _schema_of(spark, source), files_per_batch).select(*serve.EXTREME_INPUT)
    return maintain(
        spark, stream, root, lambda current: serve.extreme_events(current, catalog),
        lambda df: utc_date(df["timestamp"]), f"extreme_events_stream_{abs(hash(root))}", granularity,
    ).select(*serve.EXTREME_COLUMNS)


def _schema_of(spark: SparkSession, source: str) -> T.StructType:
    """Schema of the stored-observation files under a folder or glob."""
    return spark.read.parquet(source).schema
