"""Serve-layer refresh: rebuild the six stored serve relations over all history.

The daily summary is computed once, written, and read back by the five relations derived
from it, so the Gold-state reduction and the daily aggregation run once per refresh.
Each relation is written as its own table (replacing earlier contents), clustered by its
key so that later keyed merges and lookups read few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import serve

RELATION_KEYS: dict[str, list[str]] = {
    "daily_summary": ["location_id", "date"],
    "monthly_summary": ["location_id", "month"],
    "heatwave_periods": ["location_id", "start_date"],
    "heavy_rain_events": ["location_id", "date"],
    "climate_volatility": ["location_id", "month"],
    "city_comparison": ["location_id", "year"],
}


def write_relation(df: DataFrame, path: str, key: list[str]) -> None:
    """Overwrite a relation's table, rows clustered and sorted by key within files."""
    df.repartition(*key).sortWithinPartitions(*key).write.mode("overwrite").parquet(path)


def refresh_serve_layer(spark: SparkSession, state: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Writes the six relations under `root/<relation>` and returns (relation, row_count)."""
    root = root.rstrip("/")
    write_relation(serve.daily_summary(state, catalog), f"{root}/daily_summary", RELATION_KEYS["daily_summary"])
    daily = spark.read.parquet(f"{root}/daily_summary")
    derived = {
        "monthly_summary": serve.monthly_summary(daily),
        "heatwave_periods": serve.heatwave_periods(daily),
        "heavy_rain_events": serve.heavy_rain_events(daily),
        "climate_volatility": serve.climate_volatility(daily),
        "city_comparison": serve.city_comparison(daily),
    }
    for name, df in derived.items():
        write_relation(df, f"{root}/{name}", RELATION_KEYS[name])
    counts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), "row_count"
        )
        for name in RELATION_KEYS
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
