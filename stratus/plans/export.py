"""Export of the stored observations and serve relations to a relational database.

Spark's JDBC writer sends each table in batches of `batchsize` rows over `num_partitions`
connections; the database receives plain tables for SQL users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import gold, serve
from stratus.plans.refresh import RELATION_KEYS
from stratus.schema import GOLD_COLUMNS
from stratus.sources import tables


def export_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The relations exported for SQL users, by table name."""
    state = gold.gold_state(tables.gold_obs(spark, folder))
    catalog = tables.site_catalog(spark, folder)
    daily = serve.daily_summary(state, catalog)
    return {
        "locations": catalog,
        "hourly_observations": gold.gold_current(tables.gold_obs(spark, folder)),
        "daily_summary": daily,
        "monthly_summary": serve.monthly_summary(daily),
        "extreme_events": serve.extreme_events(state, catalog),
        "location_stats": serve.location_stats(state, catalog),
        "heatwave_periods": serve.heatwave_periods(daily),
        "heavy_rain_events": serve.heavy_rain_events(daily),
        "climate_volatility": serve.climate_volatility(daily),
        "city_comparison": serve.city_comparison(daily),
    }


def export_jdbc(
    spark: SparkSession,
    folder: str,
    url: str,
    properties: dict[str, str],
    batchsize: int = 500,
    num_partitions: int = 4,
) -> None:
    """Writes every exported relation to the database at `url`, replacing the tables."""
    for name, df in export_tables(spark, folder).items():
        (
            df.coalesce(num_partitions)
            .write.mode("overwrite")
            .option("batchsize", batchsize)
            .jdbc(url, name, properties=properties)
        )


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Registers the base tables and serve relations as temporary views for SQL users
    (`spark.sql("SELECT ... FROM daily_summary")`); safe to repeat. Returns the names."""
    names = []
    for name, df in export_tables(spark, folder).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def register_tables(spark: SparkSession, gold_dir: str, serve_dir: str, database: str = "stratus") -> list[str]:
    """Registers the stored observation table and serve relations in the session's catalog.

    SQL users then read what the publishing jobs wrote, without computing anything again
    (`SELECT ... FROM stratus.daily_summary`). Safe to repeat after every load: known tables are
    refreshed. The observations are a view that leaves out the markers of emptied days.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stored = {"observation_days": gold_dir} | {name: f"{serve_dir.rstrip('/')}/{name}" for name in RELATION_KEYS}
    for name, path in stored.items():
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    spark.catalog.recoverPartitions(f"{database}.observation_days")
    columns = ", ".join(f"`{c}`" for c in GOLD_COLUMNS)
    days = f"SELECT {columns} FROM {database}.observation_days WHERE location_id IS NOT NULL"
    spark.sql(f"CREATE OR REPLACE VIEW {database}.hourly_observations AS {days}")
    return ["hourly_observations", *RELATION_KEYS]
