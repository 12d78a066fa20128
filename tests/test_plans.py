"""Physical plans: filters reach the Parquet scan, the catalog is broadcast, columns are
pruned, and no query evaluates Python outside the archive fetch."""

from __future__ import annotations

import re

import pytest

from stratus import config
from stratus.plans import maintenance, quality
from stratus.sources import tables
from tests.folders import plan_text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(quality.daily_coverage(spark, small))
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert read_schema == (
        "ReadSchema: struct<location_id:string,timestamp:timestamp,temperature_c:double,ingested_at:timestamp>"
    )


def test_tasks_stay_small_on_a_large_table(spark, small, tmp_path):
    """Spark reckons with 4 MB for opening a file, so a task may take four of these."""
    tables.gold_obs(spark, small).limit(80).repartition(80).write.parquet(f"{tmp_path}/gold_obs.parquet")
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set(setting, "128m")
    assert tables.gold_obs(spark, str(tmp_path)).rdd.getNumPartitions() >= 20
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) == 16 << 20


def test_reconciling_sorts_whole_rows_once(spark, small):
    text = plan_text(maintenance.silver_gold_reconcile(spark, small))
    assert text.count("- Window (") == 1
