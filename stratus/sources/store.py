"""Stored tables on plain Parquet: date-partitioned tables whose touched partitions are
rewritten, and batch-scoped append folders that make replays idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import path_exists, work_root

# Partition column of date-bucketed stored tables.
BUCKET = "bucket"


def bucket_of(date: F.Column, granularity: str = "day") -> F.Column:
    """Partition bucket of a UTC date: the date itself ("day") or its month ("month").

    Day buckets suit daily loads on a large table: a late row rewrites one day. Month
    buckets keep the partition count small when years of history arrive at once.
    """
    if granularity == "day":
        return date
    if granularity == "month":
        return F.trunc(date, "month")
    raise ValueError(f"granularity must be 'day' or 'month', not {granularity!r}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, or an empty DataFrame of `schema` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: DataFrame) -> DataFrame:
    """Rows of the partitions of `path` named in `values` (one column, `column`).

    The semi join on the partition column lets dynamic partition pruning skip the other
    partitions' files. Bucket lists are bounded by the covered time span (one value per
    day or month), and broadcast behind the same size check as dimensions.
    """
    from stratus.operators.dimension import fits_broadcast

    table = read_or_empty(spark, path, schema)
    buckets = values.select(column).distinct()
    return table.join(F.broadcast(buckets) if fits_broadcast(buckets) else buckets, column, "left_semi")


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` to the session's checkpoint folder and returns it with lineage cut, so a
    result can replace the partitions it was computed from."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def present_rows(table: DataFrame) -> DataFrame:
    """The rows of a stored table without the markers of emptied partitions."""
    return table.where(F.col("location_id").isNotNull())


def replace_partitions(
    df: DataFrame, path: str, column: str, spread: str | None = None, touched: DataFrame | None = None
) -> None:
    """Overwrite exactly the partitions of `path` present in `df` (dynamic overwrite).

    A dynamic overwrite leaves a partition alone that gets no rows. Partitions named in
    `touched` that `df` has no rows for are therefore replaced by one row of nulls, which
    `present_rows` leaves out.

    With `spread` (a column varying within a bucket, such as the timestamp), rows are
    range-partitioned on (bucket, spread): each bucket is written by the few tasks covering
    its range, and a busy bucket is split across tasks instead of landing in one. Without
    it, every task writes its own rows of each bucket it holds.
    """
    if touched is not None:
        emptied = touched.select(column).distinct().join(df.select(column).distinct(), column, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    if spread:
        df = df.repartitionByRange(column, spread)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_batch(df: DataFrame, root: str, batch_id: int, partition: str | None = None) -> None:
    """Write (or on replay, rewrite) the output of one micro-batch under root/batch=<id>."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(f"{root.rstrip('/')}/batch={batch_id}")


def earlier_batches(
    spark: SparkSession, root: str, schema: T.StructType, batch_id: int, keep_number: bool = False
) -> DataFrame:
    """Rows written by micro-batches before `batch_id` (a replayed batch ignores its own
    earlier attempt), with the number of their batch on request."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    table = read_or_empty(spark, root, full).where(F.col("batch") < batch_id)
    return table if keep_number else table.drop("batch")
