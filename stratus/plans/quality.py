"""Data-quality reports over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.config import ensure_utc
from stratus.operators import gold, quality
from stratus.sources import tables

# Default reference date of the health reports.
AS_OF = dt.date(2025, 1, 1)


# Columns of reports that use only keys, load times and temperature. Rows tied on load time
# and temperature agree on these, so the reduction can run on them alone and the scan
# reads four columns instead of all.
KEY_COLUMNS = ["location_id", "timestamp", "ingested_at", "temperature_c"]


def _state(spark: SparkSession, folder: str, missing: str = "null", columns: list[str] | None = None) -> DataFrame:
    ensure_utc(spark)
    g = tables.gold_obs(spark, folder)
    return gold.gold_state(g.select(*columns) if columns else g, missing)


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, reporting locations and observation rows."""
    return quality.daily_coverage(_state(spark, folder, columns=KEY_COLUMNS))


def timestamp_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Locations reporting at each of every day's three earliest timestamps."""
    return quality.timestamp_coverage(_state(spark, folder, columns=KEY_COLUMNS))


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health report of the stored observations as of the default date."""
    return quality.quality_metrics(_state(spark, folder, columns=KEY_COLUMNS), AS_OF)


def approx_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The health report with an approximate distinct-location count."""
    return quality.quality_metrics(_state(spark, folder, columns=KEY_COLUMNS), AS_OF, approximate=True)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and unknown locations in the stored observation table."""
    ensure_utc(spark)
    return quality.constraint_violations(tables.gold_obs(spark, folder), tables.site_catalog(spark, folder))


def missing_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and measure: present, null and NaN counts of the current rows."""
    return quality.missing_value_audit(_state(spark, folder, "stored"))


def conversion_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Derived columns whose stored values disagree with the unit formulas."""
    return quality.conversion_consistency(tables.gold_obs(spark, folder))


def late_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days holding rows loaded after the following day ended."""
    return quality.late_data_report(_state(spark, folder, columns=KEY_COLUMNS))


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of whole UTC hours without observations, per location."""
    return quality.hourly_gaps(_state(spark, folder, columns=KEY_COLUMNS))


def monthly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's hours holding an observation, per location."""
    return quality.monthly_completeness(_state(spark, folder, columns=KEY_COLUMNS))
