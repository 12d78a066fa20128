"""Climate analyses built on the serve relations: extreme-day counts, yearly temperature
ranks, monthly anomalies, temperature quantiles, hourly gap filling, clustering of yearly
profiles and next-day temperature forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import utc_date
from stratus.operators.serve import EXTREME_FLAGS

# Relative accuracy of the quantile sketch: 1 / accuracy of the rank.
QUANTILE_ACCURACY = 10_000


def extreme_day_counts(events: DataFrame) -> DataFrame:
    """Per location and UTC day with events: events and the count of each true flag."""
    names = ["heat", "cold", "heavy_rain", "strong_wind", "violent_gust"]
    return events.groupBy("location_id", utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in zip(EXTREME_FLAGS, names)],
    )


def city_temperature_rank(comparison: DataFrame) -> DataFrame:
    """Locations ranked within each year by yearly mean temperature, warmest first.

    Equal means share a rank and the next rank skips. A year holds one row per location,
    so the window is bounded by the catalog size.
    """
    w = Window.partitionBy("year").orderBy(F.col("avg_temp_c").desc())
    return (
        comparison.where(F.col("avg_temp_c").isNotNull())
        .select("year", "location_id", "avg_temp_c", F.rank().over(w).cast("int").alias("temp_rank"))
    )


def temperature_anomalies(monthly: DataFrame) -> DataFrame:
    """Monthly mean temperature against the location's mean for the same calendar month."""
    w = Window.partitionBy("location_id", F.month("month"))
    base = monthly.where(F.col("avg_temp_c").isNotNull())
    return base.select(
        "location_id",
        "month",
        "avg_temp_c",
        F.avg("avg_temp_c").over(w).alias("climatology_c"),
        F.count(F.lit(1)).over(w).alias("months_in_climatology"),
    ).select(
        "location_id",
        "month",
        "avg_temp_c",
        "climatology_c",
        (F.col("avg_temp_c") - F.col("climatology_c")).alias("anomaly_c"),
        "months_in_climatology",
    )


def temperature_quantiles(state: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per location and month.

    The percentile sketch merges partial sketches across tasks, so a busy location-month
    never gathers its values in one place; each percentile is an observed value.
    """
    temps = state.where(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    month = F.trunc(utc_date(F.col("timestamp")), "month")
    return temps.groupBy("location_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "location_id",
        "month",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def temperature_gap_fill(state: DataFrame) -> DataFrame:
    """Hourly temperature per location with missing hours linearly interpolated in time.

    Hours with a value keep their mean; for every pair of consecutive valued hours, the
    hours strictly between them are generated and filled on the straight line.
    """
    hourly = (
        state.where(F.col("temperature_c").isNotNull())
        .groupBy("location_id", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.avg("temperature_c").alias("temperature_c"))
    )
    w = Window.partitionBy("location_id").orderBy("hour")
    pairs = hourly.select(
        "location_id",
        "hour",
        "temperature_c",
        F.lead("hour").over(w).alias("_next_hour"),
        F.lead("temperature_c").over(w).alias("_next_temp"),
    )
    kept = pairs.select("location_id", "hour", "temperature_c", F.lit(False).alias("filled"))
    span = (F.unix_seconds("_next_hour") - F.unix_seconds("hour")) / 3600
    gaps = pairs.where(span > 1).select(
        "location_id",
        "hour",
        "temperature_c",
        "_next_temp",
        span.alias("_span"),
        F.explode(F.sequence(F.lit(1), (span - 1).cast("int"))).alias("_k"),
    )
    filled = gaps.select(
        "location_id",
        (F.col("hour") + F.make_dt_interval(hours=F.col("_k"))).alias("hour"),
        (F.col("temperature_c") + (F.col("_next_temp") - F.col("temperature_c")) * F.col("_k") / F.col("_span")).alias(
            "temperature_c"
        ),
        F.lit(True).alias("filled"),
    )
    return kept.unionByName(filled)


def wind_rose(state: DataFrame) -> DataFrame:
    """Per location and compass sector (16, clockwise, 0 centred on north): how often the wind blows
    from there, its share of the location's observations, mean speed and strongest gust.

    Rows without a speed, or with a direction outside 0 to 360 degrees, are left out.
    """
    sector = F.floor((F.col("wind_direction_deg") + 11.25) / 22.5) % 16
    blowing = state.where(F.col("wind_speed_kmh").isNotNull() & F.col("wind_direction_deg").between(0, 360))
    sectors = blowing.groupBy("location_id", sector.cast("int").alias("sector")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("wind_speed_kmh").alias("mean_speed_kmh"),
        F.max("wind_gusts_kmh").alias("max_gust_kmh"),
    )
    total = F.sum("observations").over(Window.partitionBy("location_id"))
    share = F.col("observations") / total
    return sectors.select("location_id", "sector", "observations", share.alias("share"), "mean_speed_kmh", "max_gust_kmh")


def water_balance(state: DataFrame) -> DataFrame:
    """Per location and UTC month: precipitation against evapotranspiration, and the balance summed up
    since the location's first month. Only observations that hold both measures count."""
    both = state.where(F.col("precipitation_mm").isNotNull() & F.col("et0_mm").isNotNull())
    months = both.groupBy("location_id", F.trunc(utc_date(F.col("timestamp")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
        F.sum("et0_mm").alias("et0_mm"),
    ).withColumn("balance_mm", F.col("precipitation_mm") - F.col("et0_mm"))
    so_far = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("running_balance_mm", F.sum("balance_mm").over(so_far))


RAIN_HOURS = (1, 3, 6, 12, 24)


def rain_intensity(state: DataFrame) -> DataFrame:
    """Per location, UTC year and duration: the greatest rainfall within any such stretch of time.

    A stretch ends with an observation and includes every amount after its start. It may reach back
    into the year before. `window_end` is the first observation that ends a greatest one.

    Rows are summed by location and month, so that a busy station is spread over many tasks; the last
    day of a month is lent to the next.
    """
    longest = F.make_dt_interval(hours=F.lit(max(RAIN_HOURS)))
    month = lambda time: F.trunc(utc_date(time), "month")
    time = F.col("timestamp")
    rows = state.where(F.col("precipitation_mm").isNotNull()).select(
        "location_id", "timestamp", "precipitation_mm", F.unix_micros(time).alias("micros"),
        F.explode(F.array_distinct(F.array(month(time), month(time + longest)))).alias("month"),
    )
    order = Window.partitionBy("location_id", "month").orderBy("micros")
    rain = lambda hours: F.round(F.sum("precipitation_mm").over(order.rangeBetween(1 - hours * 3_600_000_000, 0)), 3)
    sums = rows.select("location_id", "timestamp", "micros", "month", *[rain(hours).alias(f"mm_{hours}") for hours in RAIN_HOURS])
    # Each month's greatest sums are taken first, as one row for all durations.
    most = lambda hours: F.max(F.struct(F.col(f"mm_{hours}").alias("mm"), -F.col("micros"), "timestamp"))
    months = sums.where(F.col("month") == month(time)).groupBy("location_id", "month").agg(F.array(*[
        F.struct(F.lit(hours).alias("duration_hours"), most(hours).alias("most")) for hours in RAIN_HOURS
    ]).alias("months"))
    greatest = months.select("location_id", F.year("month").alias("year"), F.inline("months"))
    return greatest.groupBy("location_id", "year", "duration_hours").agg(F.max("most").alias("most")).select(
        "location_id", "year", "duration_hours", F.col("most.mm").alias("max_precip_mm"), F.col("most.timestamp").alias("window_end")
    )
