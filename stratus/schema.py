"""Column names, variable table, thresholds and fixed schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Archive variables in request order, each with the Silver columns it feeds. The first column holds
# the value as received; the others are converted from it by the units that end their names.
VARIABLES: dict[str, tuple[str, ...]] = {
    "temperature_2m": ("temperature_c", "temperature_f"),
    "relative_humidity_2m": ("humidity_pct",),
    "precipitation": ("precipitation_mm", "precipitation_in"),
    "rain": ("rain_mm", "rain_in"),
    "snowfall": ("snowfall_cm", "snowfall_in"),
    "wind_speed_10m": ("wind_speed_kmh", "wind_speed_mph", "wind_speed_ms"),
    "wind_direction_10m": ("wind_direction_deg",),
    "wind_gusts_10m": ("wind_gusts_kmh", "wind_gusts_mph"),
    "pressure_msl": ("pressure_hpa", "pressure_inhg"),
    "cloud_cover": ("cloud_cover_pct",),
    "weather_code": ("weather_code",),
    "et0_fao_evapotranspiration": ("et0_mm", "et0_in"),
}

RAW_VARIABLES: list[str] = list(VARIABLES)

# Inclusive valid ranges of the checked raw variables; readings outside are reported, never dropped.
RANGE_CHECKS: dict[str, tuple[float, float]] = {
    "temperature_2m": (-90.0, 60.0),
    "relative_humidity_2m": (0.0, 100.0),
    "precipitation": (0.0, 500.0),
    "wind_speed_10m": (0.0, 400.0),
    "pressure_msl": (870.0, 1085.0),
}

# The measure columns of an observation, in stored order.
MEASURES: list[str] = [column for columns in VARIABLES.values() for column in columns]

DOUBLE_MEASURES: list[str] = [m for m in MEASURES if m != "weather_code"]

OBSERVATION_COLUMNS: list[str] = ["location_id", "timestamp", *MEASURES]
GOLD_COLUMNS: list[str] = [*OBSERVATION_COLUMNS, "ingested_at"]

# Extreme-weather thresholds (strict comparisons per observation).
HEAT_C = 35.0
COLD_C = -10.0
HEAVY_RAIN_HOURLY_MM = 10.0
STRONG_WIND_KMH = 89.0
VIOLENT_GUST_KMH = 117.0
# Per-day thresholds.
HEAVY_RAIN_DAILY_MM = 50.0
RAINY_DAY_MM = 1.0
HEATWAVE_MIN_DAYS = 3
NULL_RATIO_LIMIT = 0.5

BRONZE_PREFIX = "wx_hourly_bronze"
SILVER_PREFIX = "wx_hourly_silver"

CATALOG_COLUMNS: list[str] = [
    "location_id", "name", "latitude", "longitude", "timezone", "country", "elevation",
]

CATALOG_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
])

# Fixed read schema of a Bronze document. `hourly` is a map of string arrays so that
# numbers, numeric text, nulls and unknown variables all parse; values are cast later.
BRONZE_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("location", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
    ])),
    T.StructField("business_date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("response", T.StructType([
        T.StructField("elevation", T.DoubleType()),
        T.StructField("hourly", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ])),
    T.StructField("_ingest_metadata", T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("business_date", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
    ])),
])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
    + [
        T.StructField(m, T.IntegerType() if m == "weather_code" else T.DoubleType())
        for m in MEASURES
    ]
)

GOLD_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("ingested_at", T.TimestampType())])
