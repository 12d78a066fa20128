"""Serve relations: daily, monthly and yearly summaries, location statistics, volatility,
extreme events, heavy-rain days and heatwave periods.

Aggregations run before the catalog join (the catalog key is unique, so the result is the
same) so that the join sees one row per group instead of one per observation. Daily rows
feed the monthly, yearly, volatility, heavy-rain and heatwave relations: they are means of
daily means, never re-weighted by observation counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import decimal_round, utc_date
from stratus.operators.dimension import catalog_attributes, join_dimension
from stratus.schema import (
    COLD_C,
    HEAT_C,
    HEATWAVE_MIN_DAYS,
    HEAVY_RAIN_DAILY_MM,
    HEAVY_RAIN_HOURLY_MM,
    RAINY_DAY_MM,
    STRONG_WIND_KMH,
    VIOLENT_GUST_KMH,
)

DAILY_COLUMNS = [
    "location_id", "location_name", "country", "latitude", "longitude", "date",
    "avg_temp_c", "min_temp_c", "max_temp_c", "avg_temp_f", "stddev_temp_c",
    "total_precip_mm", "max_hourly_precip_mm", "total_rain_mm", "total_snowfall_cm",
    "avg_humidity_pct", "max_wind_kmh", "avg_wind_kmh", "max_gusts_kmh",
    "avg_pressure_hpa", "avg_cloud_cover_pct", "hourly_records", "valid_temp_records",
]

MONTHLY_COLUMNS = [
    "location_id", "location_name", "country", "month", "avg_temp_c", "min_temp_c",
    "max_temp_c", "stddev_daily_temp_c", "total_precip_mm", "avg_daily_precip_mm",
    "max_hourly_precip_mm", "total_snowfall_cm", "max_wind_kmh", "avg_wind_kmh",
    "avg_humidity_pct", "hourly_records", "days_with_data", "rainy_days",
]

EXTREME_COLUMNS = [
    "location_id", "location_name", "country", "timestamp", "temperature_c",
    "precipitation_mm", "wind_speed_kmh", "wind_gusts_kmh", "pressure_hpa",
    "is_heat_extreme", "is_cold_extreme", "is_heavy_rain", "is_strong_wind", "is_violent_gust",
]

# Stored columns each family of relations reads. The Gold-state reduction runs on these
# only, so its shuffle and its tie-break among rows loaded at the same instant involve just
# the measures the relation uses (in stored order).
DAILY_INPUT = [
    "location_id", "timestamp", "temperature_c", "temperature_f", "humidity_pct", "precipitation_mm",
    "rain_mm", "snowfall_cm", "wind_speed_kmh", "wind_gusts_kmh", "pressure_hpa", "cloud_cover_pct",
    "ingested_at",
]
EXTREME_INPUT = [
    "location_id", "timestamp", "temperature_c", "precipitation_mm", "wind_speed_kmh", "wind_gusts_kmh",
    "pressure_hpa", "ingested_at",
]
STATS_INPUT = ["location_id", "timestamp", "temperature_c", "precipitation_mm", "wind_gusts_kmh", "ingested_at"]

EXTREME_FLAGS = ["is_heat_extreme", "is_cold_extreme", "is_heavy_rain", "is_strong_wind", "is_violent_gust"]


def daily_aggregates(obs: DataFrame, *more_keys: str) -> DataFrame:
    """Per location, UTC day and any further keys: the 17 daily measures (no catalog attributes).

    Partial aggregation runs before the shuffle, so a station with many rows per day
    ships one partial row per task and day.
    """
    return obs.groupBy("location_id", utc_date(F.col("timestamp")).alias("date"), *more_keys).agg(
        F.avg("temperature_c").alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.avg("temperature_f").alias("avg_temp_f"),
        F.stddev_samp("temperature_c").alias("stddev_temp_c"),
        F.sum("precipitation_mm").alias("total_precip_mm"),
        F.max("precipitation_mm").alias("max_hourly_precip_mm"),
        F.sum("rain_mm").alias("total_rain_mm"),
        F.sum("snowfall_cm").alias("total_snowfall_cm"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.max("wind_speed_kmh").alias("max_wind_kmh"),
        F.avg("wind_speed_kmh").alias("avg_wind_kmh"),
        F.max("wind_gusts_kmh").alias("max_gusts_kmh"),
        F.avg("pressure_hpa").alias("avg_pressure_hpa"),
        F.avg("cloud_cover_pct").alias("avg_cloud_cover_pct"),
        F.count(F.lit(1)).alias("hourly_records"),
        F.count("temperature_c").alias("valid_temp_records"),
    )


def with_daily_attributes(aggregates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily aggregates joined (inner) to catalog attributes, in daily-summary column order."""
    cat = catalog_attributes(catalog, "latitude", "longitude")
    return join_dimension(aggregates, cat).select(*DAILY_COLUMNS)


def daily_summary(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily summary per location and UTC day, with catalog attributes.

    `obs` is the Gold state; its missing-value convention (null or NaN) decides whether
    missing measures are skipped or poison the aggregates.
    """
    return with_daily_attributes(daily_aggregates(obs), catalog)


def summary_history(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every state of each daily summary: one row per location, UTC day and load that touched the day.

    `versions` are observations with the time from which (`ingested_at`) and until which
    (`replaced_at`) they counted. A state holds from its load (`valid_from`) to the day's next one
    (`valid_to`, null for the latest). Each observation is joined to the loads of its own day during which it
    counted, so the work grows with the number of loads per day, not with the history.
    """
    known = versions.join(catalog.select("location_id"), "location_id", "left_semi").withColumn("date", utc_date(F.col("timestamp")))
    loads = known.select("location_id", "date", F.col("ingested_at").alias("valid_from")).distinct()
    counted = (F.col("valid_from") >= F.col("ingested_at")) & (F.col("replaced_at").isNull() | (F.col("valid_from") < F.col("replaced_at")))
    states = daily_aggregates(known.join(loads, ["location_id", "date"]).where(counted).drop("date"), "valid_from")
    next_load = F.lead("valid_from").over(Window.partitionBy("location_id", "date").orderBy("valid_from"))
    return states.withColumn("valid_to", next_load).select(
        "location_id", "date", "valid_from", "valid_to", *DAILY_COLUMNS[DAILY_COLUMNS.index("avg_temp_c"):]
    )


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Monthly summary from daily rows: unweighted means of daily means."""
    month = F.trunc(F.col("date"), "month").alias("month")
    return daily.groupBy("location_id", "location_name", "country", month).agg(
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.stddev_samp("avg_temp_c").alias("stddev_daily_temp_c"),
        F.sum("total_precip_mm").alias("total_precip_mm"),
        F.avg("total_precip_mm").alias("avg_daily_precip_mm"),
        F.max("max_hourly_precip_mm").alias("max_hourly_precip_mm"),
        F.sum("total_snowfall_cm").alias("total_snowfall_cm"),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
        F.avg("avg_wind_kmh").alias("avg_wind_kmh"),
        F.avg("avg_humidity_pct").alias("avg_humidity_pct"),
        F.sum("hourly_records").alias("hourly_records"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(F.col("total_precip_mm") >= RAINY_DAY_MM).alias("rainy_days"),
    ).select(*MONTHLY_COLUMNS)


def location_stats(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """All-time span, record count, temperature statistics and records per location."""
    agg = obs.groupBy("location_id").agg(
        F.min("timestamp").alias("first_record"),
        F.max("timestamp").alias("last_record"),
        F.count(F.lit(1)).alias("total_hours"),
        decimal_round(F.avg("temperature_c"), 2).alias("mean_temp_c"),
        decimal_round(F.stddev_samp("temperature_c"), 2).alias("stddev_temp_c"),
        decimal_round(F.min("temperature_c"), 2).alias("record_low_c"),
        decimal_round(F.max("temperature_c"), 2).alias("record_high_c"),
        decimal_round(F.sum("precipitation_mm"), 1).alias("total_precip_mm"),
        decimal_round(F.max("wind_gusts_kmh"), 1).alias("record_gust_kmh"),
    )
    cat = catalog_attributes(catalog, "latitude", "longitude", "elevation")
    return join_dimension(agg, cat).select(
        "location_id", "location_name", "country", "latitude", "longitude", "elevation",
        "first_record", "last_record", "total_hours", "mean_temp_c", "stddev_temp_c",
        "record_low_c", "record_high_c", "total_precip_mm", "record_gust_kmh",
    )


def climate_volatility(daily: DataFrame) -> DataFrame:
    """Monthly spread of daily means, temperature range and counts of extreme days."""
    month = F.trunc(F.col("date"), "month").alias("month")
    return daily.groupBy("location_id", "location_name", month).agg(
        decimal_round(F.stddev_samp("avg_temp_c"), 3).alias("stddev_temp_c"),
        decimal_round(F.max("max_temp_c") - F.min("min_temp_c"), 2).alias("temp_range_c"),
        F.count_if(F.col("max_temp_c") > HEAT_C).cast("int").alias("extreme_heat_days"),
        F.count_if(F.col("min_temp_c") < COLD_C).cast("int").alias("extreme_cold_days"),
        F.count_if(F.col("total_precip_mm") >= HEAVY_RAIN_DAILY_MM).cast("int").alias("heavy_rain_days"),
        F.count_if(F.col("max_wind_kmh") > STRONG_WIND_KMH).cast("int").alias("strong_wind_days"),
    )


def city_comparison(daily: DataFrame) -> DataFrame:
    """Yearly profile per location from daily rows (no ranking)."""
    year = F.year("date").cast("int").alias("year")
    return daily.groupBy("location_id", "location_name", "country", year).agg(
        decimal_round(F.avg("avg_temp_c"), 2).alias("avg_temp_c"),
        decimal_round(F.sum("total_precip_mm"), 1).alias("total_precip_mm"),
        decimal_round(F.max("max_temp_c"), 2).alias("max_temp_c"),
        decimal_round(F.min("min_temp_c"), 2).alias("min_temp_c"),
        decimal_round(F.stddev_samp("avg_temp_c"), 3).alias("stddev_temp_c"),
        F.count_if(F.col("max_temp_c") > HEAT_C).cast("int").alias("heatwave_days"),
        F.count_if(F.col("total_precip_mm") >= HEAVY_RAIN_DAILY_MM).cast("int").alias("heavy_rain_days"),
    )


def extreme_flags(obs: DataFrame) -> DataFrame:
    """Adds the five threshold flags; a null input gives a null flag."""
    return obs.withColumns({
        "is_heat_extreme": F.col("temperature_c") > HEAT_C,
        "is_cold_extreme": F.col("temperature_c") < COLD_C,
        "is_heavy_rain": F.col("precipitation_mm") > HEAVY_RAIN_HOURLY_MM,
        "is_strong_wind": F.col("wind_speed_kmh") > STRONG_WIND_KMH,
        "is_violent_gust": F.col("wind_gusts_kmh") > VIOLENT_GUST_KMH,
    })


def any_flag() -> F.Column:
    cond = F.lit(False)
    for flag in EXTREME_FLAGS:
        cond = cond | F.coalesce(F.col(flag), F.lit(False))
    return cond


def extreme_events(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations crossing any threshold, one flag per threshold, with catalog names."""
    cols = ["location_id", "timestamp", "temperature_c", "precipitation_mm", "wind_speed_kmh",
            "wind_gusts_kmh", "pressure_hpa"]
    events = extreme_flags(obs.select(*cols)).where(any_flag())
    return join_dimension(events, catalog_attributes(catalog)).select(*EXTREME_COLUMNS)


def heavy_rain_events(daily: DataFrame) -> DataFrame:
    """Location-days with at least 50 mm of precipitation."""
    return daily.where(F.col("total_precip_mm") >= HEAVY_RAIN_DAILY_MM).select(
        "location_id", "date", "total_precip_mm",
        F.col("max_hourly_precip_mm").alias("max_hourly_mm"),
    )


def heatwave_periods(daily: DataFrame, threshold: float = HEAT_C, min_days: int = HEATWAVE_MIN_DAYS) -> DataFrame:
    """Maximal runs of consecutive hot days (daily mean above `threshold`) of at least `min_days`.

    Gaps and islands: along a location's hot days ordered by date, date minus row number is
    constant exactly within a run of consecutive dates. The window holds hot days only
    (at most one row per location and day), never observations.
    """
    hot = daily.where(F.col("avg_temp_c") > threshold).select("location_id", "date", "avg_temp_c")
    w = Window.partitionBy("location_id").orderBy("date")
    runs = hot.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w)))
    return (
        runs.groupBy("location_id", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("consecutive_days"),
            F.max("avg_temp_c").alias("peak_temp_c"),
            decimal_round(F.avg("avg_temp_c"), 2).alias("mean_temp_c"),
        )
        .where(F.col("consecutive_days") >= min_days)
        .select("location_id", "start_date", "end_date", "consecutive_days", "peak_temp_c", "mean_temp_c")
    )
