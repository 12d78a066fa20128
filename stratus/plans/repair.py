"""Repairing gaps of the stored history from the archive's recorded replies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import ensure_utc, path_exists
from stratus.operators import gold, payload, repair
from stratus.plans import jobs
from stratus.plans.maintenance import LOAD_TIME
from stratus.sources import tables
from stratus.sources.gold_table import initialise_gold, read_gold
from stratus.sources.store import materialize


@dataclass
class RepairReport:
    """Holes that stay open with the reason, and what publishing the added rows reports."""

    open_holes: DataFrame
    published: jobs.PublishReport


def _judged(holes: DataFrame, replies: DataFrame) -> DataFrame:
    documents = repair.archive_documents(holes, replies)
    answered = documents.select(*repair.UNIT, F.col("body").isNotNull().alias("answered"))
    return payload.judged(documents).join(answered, repair.UNIT)


def gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The current observations, with hours that they miss filled from the archive's replies."""
    ensure_utc(spark)
    stored, catalog = tables.gold_obs(spark, folder), tables.site_catalog(spark, folder)
    holes = materialize(repair.holes(stored, catalog))
    documents = repair.archive_documents(holes, tables.read_table(spark, folder, "archive_replies"))
    return repair.repaired(gold.gold_current(stored), repair.missing_rows(holes, payload.judged(documents)), LOAD_TIME)


def repair_into(
    spark: SparkSession,
    folder: str,
    gold_dir: str,
    catalog_dir: str,
    serve_dir: str,
    load_time: dt.datetime,
    as_of: dt.date,
    granularity: str = "day",
) -> RepairReport:
    """Adds the missing hours to the stored observation table and rebuilds the serve relations.

    Only days with added rows are rewritten. Nothing stored changes, and a second call adds
    nothing. The folder's gold_obs seeds the table on first use.
    """
    ensure_utc(spark)
    catalog = tables.site_catalog(spark, folder)
    if not path_exists(spark, gold_dir):
        initialise_gold(gold.gold_state(tables.gold_obs(spark, folder), "stored"), gold_dir, granularity)
    holes = materialize(repair.holes(read_gold(spark, gold_dir), catalog))
    judgement = materialize(_judged(holes, tables.read_table(spark, folder, "archive_replies")))
    added = materialize(repair.missing_rows(holes, judgement))
    published = jobs.publish_files(
        spark, repair.as_files(added), catalog, gold_dir, catalog_dir, serve_dir, load_time, as_of, granularity
    )
    return RepairReport(repair.open_holes(holes, added, judgement), published)
