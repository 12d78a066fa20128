"""Rebuilding the observation table from nothing, out of raw documents and converted files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import ensure_utc, path_exists
from stratus.functions.parsing import key_date, key_location
from stratus.operators import publish
from stratus.operators.runs import object_key
from stratus.plans import ingest, jobs
from stratus.plans.maintenance import LOAD_TIME
from stratus.schema import GOLD_SCHEMA, SILVER_PREFIX, SILVER_SCHEMA
from stratus.sources import tables
from stratus.sources.store import materialize


def unit_files(prepared: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows of one file per unit: the prepared ones, else those of its converted file.

    File keys begin with the location and end with the business date, so their order within a
    location is that of the dates.
    """
    unit = ["location_id", "business_date"]
    measures = SILVER_SCHEMA.fieldNames()[1:]
    old = silver.withColumns({
        "location_id": key_location(F.col("file_key")), "business_date": key_date(F.col("file_key")), "weather_code": F.col("weather_code").cast("int"),
    })
    rest = old.join(prepared.select(*unit).distinct(), unit, "left_anti")
    both = prepared.select(*unit, *measures).unionByName(rest.select(*unit, *measures))
    key = object_key(SILVER_PREFIX, F.col("location_id"), F.col("business_date"), "parquet")
    return both.select(key.alias("file_key"), *unit, *measures)


def history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table as all documents and converted files give it, without any stored table."""
    files = materialize(unit_files(materialize(ingest.prepare_silver_force(spark, folder)), tables.silver_obs(spark, folder)))
    nothing = spark.createDataFrame([], GOLD_SCHEMA)
    return publish.range_replace(nothing, files.drop("business_date"), tables.site_catalog(spark, folder), LOAD_TIME)


def rebuild_into(
    spark: SparkSession,
    folder: str,
    silver_dir: str,
    gold_dir: str,
    catalog_dir: str,
    serve_dir: str,
    load_time: dt.datetime,
    as_of: dt.date,
    granularity: str = "day",
) -> jobs.PublishReport:
    """Rebuilds the Silver, observation, catalog and serve tables in folders that do not exist yet.

    Units whose current document can be prepared get a new Silver file; the others keep theirs. Later
    loads can go on from the result. Files left out are reported with their reason.
    """
    for path in (silver_dir, gold_dir):
        if path_exists(spark, path):
            raise ValueError(f"{path} exists; rebuild into a new folder")
    ensure_utc(spark)
    files = unit_files(materialize(ingest.prepare_silver_force(spark, folder)), tables.silver_obs(spark, folder))
    jobs.time_ordered(files.drop("file_key")).write.partitionBy("business_date").parquet(silver_dir)
    written = jobs.read_silver(spark, silver_dir).drop("business_date")
    return jobs.publish_files(
        spark, written, tables.site_catalog(spark, folder), gold_dir, catalog_dir, serve_dir, load_time, as_of, granularity
    )
