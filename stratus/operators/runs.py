"""Collection runs: targets, expected units, layer presence and readiness gates.

A run collects one business date (the UTC date of its logical time minus one day) for a
list of target locations. Presence of a unit in a layer is decided from object keys alone,
so these reports never read document bodies or Silver values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.dimension import fits_broadcast
from stratus.schema import BRONZE_PREFIX, SILVER_PREFIX


def business_date(logical_time: F.Column) -> F.Column:
    return F.date_sub(F.to_date(logical_time), 1)


def run_targets(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per run and target catalog location.

    Listed ids are split at commas and trimmed; empty items and ids unknown to the catalog
    (exact match) are dropped; repeats count once. A run without a list targets every
    catalog location: those runs are paired with the catalog, broadcast when its size is
    checked to be small (the pairing is the result itself, one row per run and location).
    """
    ids = catalog.select("location_id")
    listed = (
        runs.where(F.col("target_ids").isNotNull())
        .select("run_key", F.explode(F.split("target_ids", ",")).alias("_id"))
        .select("run_key", F.trim(F.col("_id")).alias("location_id"))
        .where(F.col("location_id") != "")
        .join(F.broadcast(ids) if fits_broadcast(ids) else ids, "location_id", "left_semi")
        .distinct()
    )
    everything = runs.where(F.col("target_ids").isNull()).select("run_key")
    paired = everything.crossJoin(F.broadcast(ids) if fits_broadcast(ids) else ids)
    return listed.select("run_key", "location_id").unionByName(paired.select("run_key", "location_id"))


def object_key(prefix: str, location: F.Column, date: F.Column, ext: str) -> F.Column:
    return F.format_string(
        f"{prefix}/location=%s/%s/%s.{ext}",
        location,
        F.date_format(date, "yyyy"),
        F.date_format(date, "yyyyMMdd"),
    )


def unit_manifest(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected units of every run with their Bronze and Silver object keys."""
    targets = run_targets(runs, catalog)
    attrs = runs.select("run_key", "run_id", business_date(F.col("logical_time")).alias("business_date"))
    return targets.join(attrs, "run_key").select(
        "run_key",
        "run_id",
        "location_id",
        "business_date",
        object_key(BRONZE_PREFIX, F.col("location_id"), F.col("business_date"), "json").alias("bronze_key"),
        object_key(SILVER_PREFIX, F.col("location_id"), F.col("business_date"), "parquet").alias("silver_key"),
    )


def _presence(manifest: DataFrame, landings: DataFrame, silver: DataFrame) -> DataFrame:
    """Manifest rows with in_bronze / in_silver flags (exact object-key matches)."""
    bronze_keys = landings.select(F.col("object_key").alias("bronze_key")).distinct().withColumn(
        "in_bronze", F.lit(True)
    )
    silver_keys = silver.select(F.col("file_key").alias("silver_key")).distinct().withColumn(
        "in_silver", F.lit(True)
    )
    return (
        manifest.join(bronze_keys, "bronze_key", "left")
        .join(silver_keys, "silver_key", "left")
        .withColumns({
            "in_bronze": F.coalesce(F.col("in_bronze"), F.lit(False)),
            "in_silver": F.coalesce(F.col("in_silver"), F.lit(False)),
        })
    )


def missing_units(manifest: DataFrame, landings: DataFrame, silver: DataFrame) -> DataFrame:
    """Expected units absent from the Bronze or the Silver layer, with the runs expecting them."""
    present = _presence(manifest, landings, silver)
    per_unit = present.groupBy("location_id", "business_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("in_bronze").alias("in_bronze"),
        F.max("in_silver").alias("in_silver"),
    )
    bronze = per_unit.where(~F.col("in_bronze")).select(F.lit("bronze").alias("layer"), "location_id",
                                                          "business_date", "runs")
    silver_missing = per_unit.where(~F.col("in_silver")).select(F.lit("silver").alias("layer"), "location_id",
                                                                 "business_date", "runs")
    return bronze.unionByName(silver_missing)


def run_status(runs: DataFrame, manifest: DataFrame, landings: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run: expected units and how many reached Bronze and Silver."""
    present = _presence(manifest, landings, silver)
    counts = present.groupBy("run_key").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if("in_bronze").alias("in_bronze"),
        F.count_if("in_silver").alias("in_silver"),
    )
    base = runs.select("run_key", "run_id", business_date(F.col("logical_time")).alias("business_date"))
    zero = F.lit(0).cast("bigint")
    return base.join(counts, "run_key", "left").select(
        "run_key",
        "run_id",
        "business_date",
        F.coalesce("expected", zero).alias("expected"),
        F.coalesce("in_bronze", zero).alias("in_bronze"),
        F.coalesce("in_silver", zero).alias("in_silver"),
        (F.coalesce("in_silver", zero) == F.coalesce("expected", zero)).alias("complete"),
    )


def layer_inventory(bronze_units: DataFrame, silver_units: DataFrame) -> DataFrame:
    """Units present per layer and business date."""
    both = bronze_units.withColumn("layer", F.lit("bronze")).unionByName(
        silver_units.withColumn("layer", F.lit("silver"))
    )
    return both.where(F.col("business_date").isNotNull()).groupBy("layer", "business_date").agg(
        F.count(F.lit(1)).alias("units")
    )


def pending_units(current: DataFrame, silver_units: DataFrame) -> DataFrame:
    """Units with a current Bronze document and no Silver file yet."""
    return current.join(silver_units, ["location_id", "business_date"], "left_anti").select(
        "location_id", "business_date", "object_key"
    )


def landing_latency(current: DataFrame) -> DataFrame:
    """Per business date: units with a current document, the mean and largest delay in
    hours from the end of the business date (00:00 UTC the next day) to the current
    landing, and how many extra landings reruns added."""
    day_end = F.to_timestamp(F.date_add(F.col("business_date"), 1))
    hours = (F.unix_micros(F.col("landed_at")) - F.unix_micros(day_end)) / 3.6e9
    return (
        current.where(F.col("business_date").isNotNull())
        .groupBy("business_date")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.avg(hours).alias("avg_delay_hours"),
            F.max(hours).alias("max_delay_hours"),
            (F.sum("landings") - F.count(F.lit(1))).alias("rerun_landings"),
        )
    )
