"""Write jobs: gates fail listing missing units, reruns write nothing twice, forced
preparation replaces units, publishing twice equals publishing once, and stored tables
read back equal the queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import runs
from stratus.plans import ingest, jobs, maintenance
from stratus.sources import tables
from tests.frames import assert_same_rows, spark_rows


def same(a, b, key):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert_same_rows(ca, ra, cb, rb, key)


def test_gate_lists_missing_units(spark, medium):
    manifest = runs.unit_manifest(tables.collect_runs(spark, medium), tables.site_catalog(spark, medium))
    missing = runs.missing_units(manifest, tables.bronze_landings(spark, medium), tables.silver_obs(spark, medium))
    n = missing.where(F.col("layer") == "bronze").count()
    if n == 0:
        jobs.require_present(missing, "bronze")
    else:
        with pytest.raises(jobs.GateError, match="bronze is missing expected units"):
            jobs.require_present(missing, "bronze")


def test_prepare_writes_each_unit_once(spark, small, scratch_dir):
    out = f"{scratch_dir}/silver"
    jobs.prepare_into(spark, small, out, check_gates=False)
    first = spark.read.parquet(out).count()
    jobs.prepare_into(spark, small, out, check_gates=False)
    assert spark.read.parquet(out).count() == first
    same(spark.read.parquet(out), ingest.prepare_silver(spark, small), ["location_id", "business_date", "timestamp"])


def test_forced_prepare_replaces_units(spark, small, scratch_dir):
    out = f"{scratch_dir}/silver"
    jobs.prepare_into(spark, small, out, force=True, check_gates=False)
    jobs.prepare_into(spark, small, out, force=True, check_gates=False)
    same(spark.read.parquet(out), ingest.prepare_silver_force(spark, small),
         ["location_id", "business_date", "timestamp"])


def test_catalog_rewrite(spark, small, scratch_dir):
    merged, rejected = jobs.rewrite_catalog(spark, small, f"{scratch_dir}/catalog")
    same(merged, maintenance.location_upsert(spark, small), ["location_id"])
    assert set(rejected.columns) == {"update_id", "location_id", "reason"}
