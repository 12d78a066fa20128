"""Input tables of a folder: `<folder>/<name>.parquet`, read with Spark's Parquet reader.

Column pruning and filter pushdown reach the scan because every reader returns a plain
`spark.read.parquet` DataFrame; callers select and filter lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.config import bound_tasks

TABLES = (
    "site_catalog",
    "site_updates",
    "collect_runs",
    "bronze_landings",
    "silver_obs",
    "gold_obs",
    "archive_replies",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _observations(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_tasks(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return read_table(spark, folder, name)


def site_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_catalog")


def site_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_updates")


def collect_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collect_runs")


def bronze_landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_landings")


def silver_obs(spark: SparkSession, folder: str) -> DataFrame:
    return _observations(spark, folder, "silver_obs")


def gold_obs(spark: SparkSession, folder: str) -> DataFrame:
    return _observations(spark, folder, "gold_obs")
