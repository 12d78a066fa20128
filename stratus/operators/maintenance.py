"""Keyed table maintenance on plain Parquet: insert-or-update merges, catalog updates and
incremental refresh of the daily summary.

A merge is new rows plus the old rows whose key the new rows lack: an anti join and a
union, planned by Spark as a shuffle (or broadcast) on the key. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import utc_date
from stratus.operators import gold as gold_ops
from stratus.operators import serve
from stratus.schema import CATALOG_COLUMNS

def keyed_upsert(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert-or-update by key without deletes: every incoming row, plus stored rows whose
    key is not incoming. Incoming values win for keys in both."""
    kept = stored.join(incoming.select(*key).distinct(), key, "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def distinct_deliveries(updates: DataFrame) -> DataFrame:
    """Repeated deliveries of one update_id are copies; keep one."""
    return updates.dropDuplicates(["update_id"])


def update_reason() -> F.Column:
    """First failing check of a catalog update, or null when it may be applied."""
    c = F.col
    return (
        F.when(c("name").isNull(), F.lit("null_name"))
        .when(c("latitude").isNull() | c("longitude").isNull(), F.lit("null_coordinates"))
        .when(c("timezone").isNull(), F.lit("null_timezone"))
        .when(~c("latitude").between(-90.0, 90.0), F.lit("latitude_range"))
        .when(~c("longitude").between(-180.0, 180.0), F.lit("longitude_range"))
    )


def catalog_update_violations(updates: DataFrame) -> DataFrame:
    """Incoming catalog records that may not be applied, with the first failing reason."""
    judged = distinct_deliveries(updates).withColumn("reason", update_reason())
    return judged.where(F.col("reason").isNotNull()).select("update_id", "location_id", "reason")


def location_upsert(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after applying accepted updates in (received_at, update_id) order.

    Per location the last accepted update replaces all six attributes (nulls included);
    unknown ids are inserted; other catalog rows stay as they are.
    """
    accepted = distinct_deliveries(updates).where(update_reason().isNull())
    attrs = [c for c in CATALOG_COLUMNS if c != "location_id"]
    latest = accepted.groupBy("location_id").agg(
        F.max_by(F.struct(*attrs), F.struct("received_at", "update_id")).alias("_a")
    ).select("location_id", *[F.col(f"_a.{a}").alias(a) for a in attrs])
    return keyed_upsert(catalog.select(*CATALOG_COLUMNS), latest, ["location_id"])


def _loaded_by(gold: DataFrame, cutoff) -> DataFrame:
    return gold.where(F.col("ingested_at") <= F.lit(cutoff))


def heatwave_upsert(gold: DataFrame, catalog: DataFrame, cutoff) -> DataFrame:
    """Heatwave table kept by insert-or-update on (location_id, start_date): periods stored
    from rows loaded by `cutoff`, merged with periods over all rows; stale ones survive."""
    stored = serve.heatwave_periods(serve.daily_summary(gold_ops.gold_state(_loaded_by(gold, cutoff)), catalog))
    fresh = serve.heatwave_periods(serve.daily_summary(gold_ops.gold_state(gold), catalog))
    return keyed_upsert(stored, fresh, ["location_id", "start_date"])


def heavy_rain_upsert(gold: DataFrame, catalog: DataFrame, cutoff) -> DataFrame:
    """Heavy-rain table kept by insert-or-update on (location_id, date); corrected days keep
    their stale events."""
    stored = serve.heavy_rain_events(serve.daily_summary(gold_ops.gold_state(_loaded_by(gold, cutoff)), catalog))
    fresh = serve.heavy_rain_events(serve.daily_summary(gold_ops.gold_state(gold), catalog))
    return keyed_upsert(stored, fresh, ["location_id", "date"])


def touched_days(gold: DataFrame, cutoff) -> DataFrame:
    """(location_id, UTC date) of rows loaded after `cutoff`."""
    late = gold.where(F.col("ingested_at") > F.lit(cutoff))
    return late.select("location_id", utc_date(F.col("timestamp")).alias("date")).distinct()


def refresh_daily(stored: DataFrame, gold: DataFrame, catalog: DataFrame, touched: DataFrame) -> DataFrame:
    """A stored daily summary with every touched location-day recomputed from all rows.

    Only observations of touched location-days are read for the recomputation: the touched
    set is small next to the table, so the semi join filters the scan's output (and the
    optimizer broadcasts it when its size allows).
    """
    day = utc_date(F.col("timestamp"))
    rows = gold.withColumn("_date", day).join(
        touched.withColumnRenamed("date", "_date"), ["location_id", "_date"], "left_semi"
    ).drop("_date")
    recomputed = serve.daily_summary(gold_ops.gold_state(rows), catalog)
    untouched = stored.join(touched, ["location_id", "date"], "left_anti")
    return recomputed.unionByName(untouched.select(*recomputed.columns))


def daily_summary_incremental(gold: DataFrame, catalog: DataFrame, cutoff) -> DataFrame:
    """Daily summary stored from rows loaded by `cutoff`, refreshed with later loads."""
    stored = serve.daily_summary(gold_ops.gold_state(_loaded_by(gold, cutoff)), catalog)
    return refresh_daily(stored, gold, catalog, touched_days(gold, cutoff))
