"""Table maintenance, publishing and run reports over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import ensure_utc, new_work_dir
from stratus.operators import gold, maintenance, payload, publish, serve
from stratus.plans import ingest
from stratus.plans.refresh import refresh_serve_layer
from stratus.sources import tables
from stratus.sources.store import materialize

# Default parameters: the load-time cutoff separating the stored state from later loads,
# and the load time stamped on published rows.
CUTOFF = dt.datetime(2023, 7, 1, tzinfo=dt.UTC)
LOAD_TIME = dt.datetime(2025, 6, 1, tzinfo=dt.UTC)


def _daily_input(spark: SparkSession, folder: str) -> DataFrame:
    """The stored columns the daily summary reads."""
    return tables.gold_obs(spark, folder).select(*serve.DAILY_INPUT)


def location_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The location catalog after merging the accepted incoming records."""
    return maintenance.location_upsert(tables.site_catalog(spark, folder), tables.site_updates(spark, folder))


def catalog_update_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming catalog records that may not be applied, with the reason."""
    return maintenance.catalog_update_violations(tables.site_updates(spark, folder))


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The stored observation table after loading the eligible Silver files."""
    ensure_utc(spark)
    stored = gold.gold_state(tables.gold_obs(spark, folder), "stored")
    return publish.range_replace(
        stored, tables.silver_obs(spark, folder), tables.site_catalog(spark, folder), LOAD_TIME
    )


def heatwave_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Heatwave table kept by insert-or-update, with stale periods surviving."""
    ensure_utc(spark)
    return maintenance.heatwave_upsert(_daily_input(spark, folder), tables.site_catalog(spark, folder), CUTOFF)


def heavy_rain_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-rain table kept by insert-or-update, with stale events surviving."""
    ensure_utc(spark)
    return maintenance.heavy_rain_upsert(_daily_input(spark, folder), tables.site_catalog(spark, folder), CUTOFF)


def daily_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary stored at the cutoff, refreshed for location-days loaded later."""
    ensure_utc(spark)
    return maintenance.daily_summary_incremental(_daily_input(spark, folder), tables.site_catalog(spark, folder), CUTOFF)


def silver_gold_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each Silver file compared with the stored observations inside its window."""
    ensure_utc(spark)
    stored = tables.gold_obs(spark, folder)
    times = stored.select("location_id", "timestamp").distinct()
    return publish.silver_gold_reconcile(tables.silver_obs(spark, folder), gold.gold_state(stored), times)


def serve_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the six serve relations into a fresh folder of the work root; row counts."""
    ensure_utc(spark)
    state = gold.gold_state(_daily_input(spark, folder))
    return refresh_serve_layer(spark, state, tables.site_catalog(spark, folder), new_work_dir(spark, "serve"))


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of one preparation-and-publish run over the folder's tables.

    They are taken while the run writes: the documents are judged once, and the stored observations
    are reduced once, for the serve relations.
    """
    ensure_utc(spark)
    judged, counted = payload.count_outcomes(payload.judged(ingest.pending_documents(spark, folder)))
    materialize(judged)
    files = publish.judged_files(tables.silver_obs(spark, folder), tables.site_catalog(spark, folder))
    published = files.where("reason IS NULL").agg(F.sum("silver_rows")).first()[0] or 0
    counters = spark.createDataFrame([*counted.get.items(), ("rows_published", published)], "metric string, value bigint")
    served = serve_refresh(spark, folder)
    return counters.unionByName(served.select(F.concat(F.lit("rows_"), "relation").alias("metric"), F.col("row_count").alias("value")))
