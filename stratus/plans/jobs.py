"""Write jobs: preparation into a Silver table, publishing into a Gold table, the compacted
Gold table, the catalog rewrite and the incremental daily refresh. Each job checks its
readiness gates, writes date-bucketed Parquet and returns its reports as DataFrames.

Tables written here are partitioned by business or observation date; a job rewrites only
the partitions it touches (dynamic partition overwrite), after cutting the lineage of the
new contents with checkpoint() so they may replace the partitions they were read from.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.config import ensure_utc, new_work_dir, path_exists
from stratus.functions.numeric import utc_date
from stratus.operators import gold, maintenance, payload, quality, runs, serve
from stratus.plans.refresh import refresh_serve_layer
from stratus.schema import SILVER_PREFIX, SILVER_SCHEMA, VARIABLES
from stratus.sources import bronze, silver, tables
from stratus.sources.gold_table import add_stored_measures, initialise_gold, load_files, read_gold, unusable_files
from stratus.sources.store import (
    BUCKET,
    bucket_of,
    materialize,
    read_or_empty,
    read_partitions,
    replace_partitions,
)

log = logging.getLogger("stratus.jobs")

UNIT = ["location_id", "business_date"]


class GateError(RuntimeError):
    """A readiness gate found expected units missing from a layer."""


def require_present(missing: DataFrame, layer: str, show: int = 50) -> None:
    """Fails if expected units are missing from `layer`.

    The full list is written to a table in the work folder, whose path the error names; the
    message itself shows the first `show` units.
    """
    absent = materialize(missing.where(F.col("layer") == layer))
    rows = absent.orderBy("business_date", "location_id").take(show)
    if rows:
        path = new_work_dir(missing.sparkSession, f"missing-{layer}")
        absent.write.parquet(path)
        listed = ", ".join(f"{r.location_id}@{r.business_date}" for r in rows)
        raise GateError(f"{layer} is missing expected units: {absent.count()} in all, listed in {path}; first {listed}")


def silver_schema(variables: dict[str, tuple[str, ...]] = VARIABLES) -> T.StructType:
    """Columns of a Silver table that carries the given variables."""
    known = SILVER_SCHEMA.fieldNames()
    more = [column for columns in variables.values() for column in columns if column not in known]
    return T.StructType([
        *SILVER_SCHEMA.fields, *[T.StructField(column, T.DoubleType()) for column in more], T.StructField("business_date", T.DateType())
    ])


def read_silver(
    spark: SparkSession, silver_dir: str, first: dt.date | None = None, last: dt.date | None = None,
    variables: dict[str, tuple[str, ...]] = VARIABLES,
) -> DataFrame:
    """A Silver table written by these jobs, with each row's file key; empty before the first run.

    Business dates are partitions, so a range of dates reads the files of those dates only. Files
    written before a variable was added have it as null.
    """
    table = read_or_empty(spark, silver_dir, silver_schema(variables))
    date = F.col("business_date")
    table = table if first is None else table.where(date >= F.lit(first))
    table = table if last is None else table.where(date <= F.lit(last))
    return table.withColumn("file_key", runs.object_key(SILVER_PREFIX, F.col("location_id"), date, "parquet"))


@dataclass
class PrepareReport:
    """Prepared rows, rejected documents, out-of-range readings, and counts taken while writing."""

    rows: DataFrame
    rejects: DataFrame
    range_violations: DataFrame
    counts: dict[str, int]


def prepare_into(
    spark: SparkSession,
    folder: str,
    silver_dir: str,
    force: bool = False,
    check_gates: bool = True,
    units: DataFrame | None = None,
    variables: dict[str, tuple[str, ...]] = VARIABLES,
) -> PrepareReport:
    """Prepares current Bronze documents into the Silver table at `silver_dir`.

    Gate first: expected units of the runs must be in Bronze. Units with Silver output (in
    the folder's silver_obs or in `silver_dir`) are skipped unless `force`, which replaces
    them; `units` (location_id, business_date) limits the job to some. Rows are written partitioned by
    business date; rejects and out-of-range counts come back as reports. Gate after: expected units
    must then be in Silver. `variables` may carry more than the standard table.
    """
    ensure_utc(spark)
    catalog = tables.site_catalog(spark, folder)
    landings = tables.bronze_landings(spark, folder)
    known_silver = tables.silver_obs(spark, folder)
    manifest = runs.unit_manifest(tables.collect_runs(spark, folder), catalog)
    if check_gates:
        require_present(runs.missing_units(manifest, landings, known_silver), "bronze")

    current = bronze.bronze_current(landings)
    if units is not None:
        current = current.join(units.select(*UNIT).distinct(), UNIT, "left_semi")
    if not force:
        done = silver.silver_units(known_silver).unionByName(read_silver(spark, silver_dir).select(*UNIT).distinct())
        current = current.join(done, UNIT, "left_anti")
    judged, counted = payload.count_outcomes(payload.judged(bronze.with_bodies(current, landings), variables))
    judgement = materialize(judged)
    rows = payload.silver_rows(payload.accepted_rows(judgement), variables)
    if force:
        replace_units(spark, rows, silver_dir, variables)
    else:
        time_ordered(rows).write.mode("append").partitionBy("business_date").parquet(silver_dir)
    report = PrepareReport(
        rows=rows,
        rejects=payload.rejected_documents(judgement).select("object_key", *UNIT, "reason"),
        range_violations=payload.range_violations(judgement.where(F.col("kept"))),
        counts=counted.get,
    )
    if check_gates:
        present = known_silver.select("file_key").unionByName(read_silver(spark, silver_dir).select("file_key"))
        require_present(runs.missing_units(manifest, landings, present), "silver")
    return report


def replace_units(
    spark: SparkSession, rows: DataFrame, silver_dir: str, variables: dict[str, tuple[str, ...]] = VARIABLES
) -> None:
    """Replaces the units present in `rows` in the Silver table: their date partitions are
    rewritten with the other units' rows kept and these units' rows replaced."""
    dates = rows.select("business_date").distinct()
    existing = read_partitions(spark, silver_dir, silver_schema(variables), "business_date", dates)
    kept = existing.join(rows.select(*UNIT).distinct(), UNIT, "left_anti")
    merged = time_ordered(kept.unionByName(rows.select(*kept.columns)))
    replace_partitions(materialize(merged), silver_dir, "business_date", "location_id")


def backfill_variable(
    spark: SparkSession, folder: str, silver_dir: str, gold_dir: str, added: dict[str, tuple[str, ...]], granularity: str = "day"
) -> PrepareReport:
    """Adds newly collected variables to the Silver table and to the stored observations.

    All current documents are prepared again with the `added` entries of the variable table, and the
    stored rows of the same place and time take the new measures. Their other columns stay.
    """
    report = prepare_into(spark, folder, silver_dir, force=True, check_gates=False, variables=VARIABLES | added)
    columns = [column for names in added.values() for column in names]
    add_stored_measures(spark, gold_dir, report.rows, columns, granularity)
    return report


def time_ordered(rows: DataFrame) -> DataFrame:
    """Silver rows ordered by unit and time within each file (missing times last), so file
    statistics on timestamp let readers skip row groups. Rows of a date are brought together
    first, so a date gets few files instead of one from every task."""
    return rows.repartitionByRange("business_date", "location_id").sortWithinPartitions("business_date", "location_id", F.col("timestamp").asc_nulls_last())


@dataclass
class PublishReport:
    """Files left out with the reason, row counts of the serve relations, and the health report."""

    files: DataFrame
    serve_counts: DataFrame
    quality: DataFrame


def publish_files(
    spark: SparkSession,
    files: DataFrame,
    catalog: DataFrame,
    gold_dir: str,
    catalog_dir: str,
    serve_dir: str,
    load_time,
    as_of: dt.date,
    granularity: str = "day",
) -> PublishReport:
    """Loads the new and changed Silver files of `files` into the Gold table at `gold_dir`.

    The loaded locations are merged into the catalog table first. Only days that the files cover
    are rewritten. The serve layer is then rebuilt and the health report is logged (it never
    fails the job).
    """
    loaded = files.select("location_id").distinct()
    # The given catalog seeds the table; later runs update it and keep its other locations.
    known = spark.read.parquet(catalog_dir) if path_exists(spark, catalog_dir) else catalog
    merged = maintenance.keyed_upsert(known, catalog.join(loaded, "location_id", "left_semi"), ["location_id"])
    materialize(merged).write.mode("overwrite").parquet(catalog_dir)
    load_files(spark, files, catalog, gold_dir, load_time, granularity)
    current = gold.missing_as_null(read_gold(spark, gold_dir))
    counts = refresh_serve_layer(spark, current, catalog, serve_dir)
    health = quality.quality_metrics(current, as_of)
    try:
        log.info("gold health: %s", health.first().asDict())
    except Exception as exc:
        log.warning("gold health report failed: %s", exc)
    return PublishReport(files=unusable_files(spark, gold_dir, catalog), serve_counts=counts, quality=health)


def publish_into(
    spark: SparkSession,
    folder: str,
    gold_dir: str,
    catalog_dir: str,
    serve_dir: str,
    load_time: dt.datetime,
    as_of: dt.date,
    check_gates: bool = True,
    granularity: str = "day",
) -> PublishReport:
    """Publishes the folder's Silver files into the Gold table at `gold_dir`, as `publish_files` does.

    Gate: expected Silver units must be present. The folder's gold_obs seeds the table on first use.
    """
    ensure_utc(spark)
    catalog = tables.site_catalog(spark, folder)
    files = tables.silver_obs(spark, folder)
    if check_gates:
        manifest = runs.unit_manifest(tables.collect_runs(spark, folder), catalog)
        require_present(runs.missing_units(manifest, tables.bronze_landings(spark, folder), files), "silver")
    if not path_exists(spark, gold_dir):
        initialise_gold(gold.gold_state(tables.gold_obs(spark, folder), "stored"), gold_dir, granularity)
    return publish_files(spark, files, catalog, gold_dir, catalog_dir, serve_dir, load_time, as_of, granularity)


def write_gold_current(spark: SparkSession, folder: str, out_dir: str, granularity: str = "day") -> DataFrame:
    """Rewrites the compacted observation table (one row per key, NaN as null) partitioned
    by UTC date bucket, and returns it read back."""
    ensure_utc(spark)
    compact = gold.gold_current(tables.gold_obs(spark, folder))
    dated = compact.withColumn(BUCKET, bucket_of(utc_date(F.col("timestamp")), granularity))
    dated.write.mode("overwrite").partitionBy(BUCKET).parquet(out_dir)
    return spark.read.parquet(out_dir).drop(BUCKET)


def rewrite_catalog(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the merged catalog table; returns it and the rejected updates."""
    merged = maintenance.location_upsert(tables.site_catalog(spark, folder), tables.site_updates(spark, folder))
    materialize(merged).write.mode("overwrite").parquet(out_dir)
    rejected = maintenance.catalog_update_violations(tables.site_updates(spark, folder))
    return spark.read.parquet(out_dir), rejected


def refresh_daily_table(spark: SparkSession, folder: str, daily_dir: str, cutoff, granularity: str = "day") -> DataFrame:
    """Stores the daily summary as of `cutoff` if not stored yet, then rewrites only the
    touched location-days' date buckets with rows loaded later. Returns the table."""
    ensure_utc(spark)
    g = tables.gold_obs(spark, folder).select(*serve.DAILY_INPUT)
    catalog = tables.site_catalog(spark, folder)
    if not path_exists(spark, daily_dir):
        stored = serve.daily_summary(
            gold.gold_state(g.where(F.col("ingested_at") <= F.lit(cutoff))), catalog
        )
        replace_partitions(
            stored.withColumn(BUCKET, bucket_of(F.col("date"), granularity)), daily_dir, BUCKET, "location_id"
        )
    touched = materialize(maintenance.touched_days(g, cutoff))
    buckets = touched.select(bucket_of(F.col("date"), granularity).alias(BUCKET)).distinct()
    schema = spark.read.parquet(daily_dir).schema
    stored_part = read_partitions(spark, daily_dir, schema, BUCKET, buckets).drop(BUCKET)
    refreshed = maintenance.refresh_daily(stored_part, g, catalog, touched)
    replace_partitions(
        materialize(refreshed.withColumn(BUCKET, bucket_of(F.col("date"), granularity))), daily_dir, BUCKET,
        "location_id",
    )
    return spark.read.parquet(daily_dir).drop(BUCKET)
