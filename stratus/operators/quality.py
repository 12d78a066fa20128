"""Data-quality reports over the stored observations.

Every report is one or two aggregations with partial (map-side) aggregation; per-location
windows only ever run over hourly buckets, whose number per location is bounded by the
covered time span, never by the number of stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import utc_date
from stratus.functions.units import (
    celsius_to_fahrenheit,
    cm_to_inches,
    hpa_to_inhg,
    kmh_to_mph,
    kmh_to_ms,
    mm_to_inches,
)
from stratus.schema import GOLD_COLUMNS, MEASURES


def daily_coverage(state: DataFrame) -> DataFrame:
    """Per UTC day: distinct reporting locations and observation rows."""
    return state.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count_distinct("location_id").alias("locations"),
        F.count(F.lit(1)).alias("observations"),
    )


def timestamp_coverage(state: DataFrame, earliest: int = 3) -> DataFrame:
    """Per UTC day, locations reporting at each of the day's `earliest` first timestamps.

    The state has one row per (location, timestamp), so a row count per timestamp is the
    number of distinct locations. The top-k filter over a row number lets Spark keep only
    k rows per day in each task before the shuffle.
    """
    per_ts = state.groupBy(utc_date(F.col("timestamp")).alias("date"), "timestamp").agg(
        F.count(F.lit(1)).alias("locations")
    )
    w = Window.partitionBy("date").orderBy("timestamp")
    return (
        per_ts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= earliest)
        .select("date", "timestamp", "locations")
    )


def quality_metrics(state: DataFrame, as_of: dt.date, approximate: bool = False) -> DataFrame:
    """One row: total rows, locations loaded, latest timestamp and days behind `as_of`.

    With `approximate`, the distinct location count is a HyperLogLog++ estimate (2% target
    error), which needs no shuffle of location ids.
    """
    locations = (
        F.approx_count_distinct("location_id", rsd=0.02) if approximate else F.count_distinct("location_id")
    )
    return state.agg(
        F.count(F.lit(1)).alias("total_rows"),
        locations.alias("locations_loaded"),
        F.max("timestamp").alias("latest_timestamp"),
    ).select(
        "total_rows",
        "locations_loaded",
        "latest_timestamp",
        F.datediff(F.lit(as_of), utc_date(F.col("latest_timestamp"))).cast("int").alias("days_behind"),
    )


def constraint_violations(gold: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repeated keys and unknown locations in the stored table.

    Equal rows collapse before the first shuffle (NaN equals NaN and null equals null in
    grouping), and the versions of a key are then counted with partial sums. So the copies of a
    key never meet in one task, however many there are.
    """
    stored = gold.select(*GOLD_COLUMNS)
    versions = stored.groupBy(*GOLD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    duplicates = (
        versions.groupBy("location_id", "timestamp")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_key").alias("kind"), "location_id", "timestamp", "rows", "distinct_rows")
    )
    per_location = stored.groupBy("location_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = per_location.join(catalog.select("location_id"), "location_id", "left_anti").select(
        F.lit("unknown_location").alias("kind"),
        "location_id",
        F.lit(None).cast("timestamp").alias("timestamp"),
        "rows",
        F.lit(None).cast("bigint").alias("distinct_rows"),
    )
    return duplicates.unionByName(unknown)


def missing_value_audit(state_as_stored: DataFrame) -> DataFrame:
    """Per location and measure: rows, present values (NaN counts as present) and NaN values."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for m in MEASURES:
        aggs.append(F.count(m).alias(f"non_null__{m}"))
        nan = F.lit(0).cast("bigint") if m == "weather_code" else F.count_if(F.isnan(m))
        aggs.append(nan.alias(f"nan_values__{m}"))
    per_location = state_as_stored.groupBy("location_id").agg(*aggs)
    structs = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col("total_rows"),
            F.col(f"non_null__{m}").alias("non_null"),
            F.col(f"nan_values__{m}").alias("nan_values"),
        )
        for m in MEASURES
    ]
    return per_location.select("location_id", F.inline(F.array(*structs)))


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def agrees(stored: Column, expected: Column, rel: float = 1e-9) -> Column:
    """Both missing (null or NaN), or both numbers within `rel` relative difference."""
    both_missing = _missing(stored) & _missing(expected)
    both_numbers = ~_missing(stored) & ~_missing(expected)
    close = F.abs(stored - expected) <= F.lit(rel) * F.greatest(F.abs(stored), F.abs(expected))
    return both_missing | (both_numbers & F.coalesce(close, F.lit(False)))


def conversion_pairs() -> list[tuple[str, Column]]:
    """(derived column, its value recomputed from the source column)."""
    c = F.col
    return [
        ("temperature_f", celsius_to_fahrenheit(c("temperature_c"))),
        ("precipitation_in", mm_to_inches(c("precipitation_mm"))),
        ("rain_in", mm_to_inches(c("rain_mm"))),
        ("snowfall_in", cm_to_inches(c("snowfall_cm"))),
        ("wind_speed_mph", kmh_to_mph(c("wind_speed_kmh"))),
        ("wind_speed_ms", kmh_to_ms(c("wind_speed_kmh"))),
        ("wind_gusts_mph", kmh_to_mph(c("wind_gusts_kmh"))),
        ("pressure_inhg", hpa_to_inhg(c("pressure_hpa"))),
        ("et0_in", mm_to_inches(c("et0_mm"))),
    ]


def conversion_consistency(gold: DataFrame) -> DataFrame:
    """Per derived column, rows whose stored value disagrees with the unit formula."""
    pairs = conversion_pairs()
    counts = gold.agg(*[F.count_if(~agrees(F.col(name), expected)).alias(name) for name, expected in pairs])
    structs = [F.struct(F.lit(name).alias("column"), F.col(name).alias("rows")) for name, _ in pairs]
    return counts.select(F.inline(F.array(*structs))).where(F.col("rows") > 0)


def late_data_report(state: DataFrame) -> DataFrame:
    """Location-days holding rows loaded after the end of the following UTC day."""
    date = utc_date(F.col("timestamp"))
    deadline = F.to_timestamp(F.date_add(date, 2))
    return (
        state.groupBy("location_id", date.alias("date"))
        .agg(
            F.count_if(F.col("ingested_at") > deadline).alias("late_rows"),
            F.count(F.lit(1)).alias("rows"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("late_rows") > 0)
    )


def observed_hours(state: DataFrame) -> DataFrame:
    """Distinct (location_id, UTC hour) pairs holding at least one row."""
    return state.select("location_id", F.date_trunc("hour", "timestamp").alias("hour")).distinct()


def hourly_gaps(state: DataFrame) -> DataFrame:
    """Maximal runs of whole UTC hours without observations, between a location's first and
    last observed hour."""
    hours = observed_hours(state)
    w = Window.partitionBy("location_id").orderBy("hour")
    prev = hours.withColumn("_prev", F.lag("hour").over(w))
    step = (F.unix_seconds("hour") - F.unix_seconds("_prev")) / 3600
    return (
        prev.where(step > 1)
        .select(
            "location_id",
            (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            (step - 1).cast("bigint").alias("missing_hours"),
        )
    )


def monthly_completeness(state: DataFrame) -> DataFrame:
    """Share of the hours of each month holding at least one observation, per location."""
    hours = observed_hours(state)
    month = F.trunc(F.to_date("hour"), "month")
    per_month = hours.groupBy("location_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours_present")
    )
    in_month = (F.dayofmonth(F.last_day("month")) * 24).cast("bigint")
    return per_month.select(
        "location_id",
        "month",
        "hours_present",
        in_month.alias("hours_in_month"),
        (F.col("hours_present") / in_month).alias("completeness"),
    )
