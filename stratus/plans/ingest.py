"""Collection, Bronze and Silver queries over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import ensure_utc, new_work_dir
from stratus.operators import backfill, gold, payload, runs
from stratus.schema import VARIABLES
from stratus.sources import archive, bronze, silver, tables
from stratus.sources.bronze import parse_documents
from stratus.sources.store import materialize

# Default business-date range of the Silver scan: the whole observation period.
SCAN_FIRST = dt.date(2020, 1, 1)
SCAN_LAST = dt.date(2024, 12, 31)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return runs.unit_manifest(tables.collect_runs(spark, folder), tables.site_catalog(spark, folder))


def target_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each collection run's target list resolved into catalog locations."""
    ensure_utc(spark)
    return runs.run_targets(tables.collect_runs(spark, folder), tables.site_catalog(spark, folder))


def unit_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units of every run with their Bronze and Silver object keys."""
    return _manifest(spark, folder)


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed Bronze document read with the fixed schema."""
    ensure_utc(spark)
    return bronze.bronze_scan(tables.bronze_landings(spark, folder))


def bronze_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current document of each object key and how often it landed."""
    ensure_utc(spark)
    return bronze.bronze_current(tables.bronze_landings(spark, folder))


def layer_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Units present in the Bronze and Silver layers per business date."""
    ensure_utc(spark)
    return runs.layer_inventory(
        bronze.bronze_units(tables.bronze_landings(spark, folder)),
        silver.silver_units(tables.silver_obs(spark, folder)),
    )


def missing_units(spark: SparkSession, folder: str) -> DataFrame:
    """Readiness gate: expected units absent from Bronze or Silver."""
    return runs.missing_units(
        _manifest(spark, folder), tables.bronze_landings(spark, folder), tables.silver_obs(spark, folder)
    )


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how many expected units reached Bronze and Silver."""
    ensure_utc(spark)
    return runs.run_status(
        tables.collect_runs(spark, folder),
        _manifest(spark, folder),
        tables.bronze_landings(spark, folder),
        tables.silver_obs(spark, folder),
    )


def _current(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return bronze.current_documents(tables.bronze_landings(spark, folder))


def pending_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current Bronze documents (with bodies) of units without Silver output."""
    ensure_utc(spark)
    landings = tables.bronze_landings(spark, folder)
    units = silver.silver_units(tables.silver_obs(spark, folder))
    pending = bronze.bronze_current(landings).join(units, ["location_id", "business_date"], "left_anti")
    return bronze.with_bodies(pending, landings)


def pending_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units with a current Bronze document and no Silver output."""
    ensure_utc(spark)
    return runs.pending_units(
        bronze.bronze_current(tables.bronze_landings(spark, folder)),
        silver.silver_units(tables.silver_obs(spark, folder)),
    )


def _payload(spark: SparkSession, folder: str) -> DataFrame:
    return payload.flatten(parse_documents(_current(spark, folder)))


def payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hourly array position of the current Bronze documents."""
    return _payload(spark, folder).drop("landing_id", "has_temperature")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return payload.keep_first(payload.with_timestamp(_payload(spark, folder)))


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first position per document and parsed observation time."""
    return _kept(spark, folder).select("object_key", "pos", "timestamp")


def time_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose time text cannot be read as a time."""
    rows = payload.with_timestamp(_payload(spark, folder))
    return rows.where(F.col("timestamp").isNull()).select("object_key", "pos", "time_text")


def null_ratio_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per current document, the share of missing temperatures after deduplication."""
    return payload.temperature_gate(_kept(spark, folder)).drop("landing_id")


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-range readings per current document and checked variable."""
    return payload.range_violations(_kept(spark, folder))


def bronze_extra_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Variables of current documents that Silver does not carry, and expected ones they lack."""
    return payload.extra_variables(parse_documents(_current(spark, folder)))


def prepare_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the pending units' current documents that pass validation."""
    return payload.prepare_rows(pending_documents(spark, folder))


def prepare_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents of pending units that preparation rejects, with the reason."""
    return payload.rejects(pending_documents(spark, folder))


def prepare_silver_force(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every unit's current document, existing Silver output notwithstanding."""
    return payload.prepare_rows(_current(spark, folder))


def stale_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver files compared with their unit's current document, so that corrections can be prepared again."""
    return backfill.stale_silver(tables.silver_obs(spark, folder), prepare_silver_force(spark, folder))


# A variable collected since the stored observations were prepared.
DEW_POINT = {"dew_point_2m": ("dew_point_c",)}


def variable_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The current observations with the dew point, read from the documents already landed."""
    prepared = payload.prepare_rows(_current(spark, folder), VARIABLES | DEW_POINT)
    return backfill.add_measures(gold.gold_current(tables.gold_obs(spark, folder)), prepared, ["dew_point_c"])


def silver_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the files dated in the default business-date range."""
    ensure_utc(spark)
    return silver.silver_scan(tables.silver_obs(spark, folder), SCAN_FIRST, SCAN_LAST)


def landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date, how long after the day ended its current documents landed."""
    ensure_utc(spark)
    return runs.landing_latency(bronze.bronze_current(tables.bronze_landings(spark, folder)))


def collect_into(spark: SparkSession, folder: str, bronze_dir: str, fetched_at: str | None = None) -> DataFrame:
    """Writes the Bronze document of every expected unit, replayed from the archive's recorded replies.

    Returns one row per unit: the document as stored, or the reason why there is none.
    """
    ensure_utc(spark)
    catalog = tables.site_catalog(spark, folder)
    manifest = runs.unit_manifest(tables.collect_runs(spark, folder), catalog)
    replies = tables.read_table(spark, folder, "archive_replies")
    collected = materialize(archive.collect_replies(manifest, catalog, replies, fetched_at))
    stored = archive.write_bronze(collected, bronze_dir).select("bronze_key", "body")
    return collected.drop("body").join(stored, "bronze_key", "left").select(*collected.columns)


def collect_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze document of every expected unit, written into a fresh folder."""
    return collect_into(spark, folder, new_work_dir(spark, "bronze"))
