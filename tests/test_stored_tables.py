"""Stored tables lose nothing and keep nothing stale, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.config import path_exists
from stratus.functions.parsing import to_double
from stratus.plans import ingest, jobs
from stratus.schema import CATALOG_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from stratus.sources import archive
from stratus.streaming import gold_stream

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)


def catalog(spark, *ids):
    return spark.createDataFrame([(i, i, 1.0, 2.0, "UTC", None, None) for i in ids], CATALOG_SCHEMA)


def rows(spark, schema, *observations):
    """Rows of (location, hours after the start, temperature, load hour)."""
    names = schema.fieldNames()
    made = [
        {"location_id": loc, "timestamp": START + h * HOUR, "temperature_c": t, "ingested_at": START + (1000 + load) * HOUR}
        for loc, h, t, load in observations
    ]
    return spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], schema)


def silver_file(spark, key, *observations):
    return rows(spark, SILVER_SCHEMA, *observations).select(F.lit(key).alias("file_key"), "*")


def temperatures(table):
    return sorted((r.location_id, r.temperature_c) for r in table.collect())


def test_withdrawn_event_leaves_an_empty_day(spark, scratch_dir):
    inbox, root, sites = f"{scratch_dir}/in", f"{scratch_dir}/out", catalog(spark, "a")
    rows(spark, GOLD_SCHEMA, ("a", 1, 40.0, 0)).coalesce(1).write.mode("append").parquet(inbox)
    assert gold_stream.extreme_events_stream(spark, inbox, sites, root).count() == 1
    rows(spark, GOLD_SCHEMA, ("a", 1, 20.0, 1)).coalesce(1).write.mode("append").parquet(inbox)
    assert gold_stream.extreme_events_stream(spark, inbox, sites, root).count() == 0


def test_stored_location_survives_a_publish(spark, small, scratch_dir):
    places = f"{scratch_dir}/catalog"
    catalog(spark, "stored_before").write.parquet(places)
    args = dict(load_time=START, as_of=dt.date(2025, 1, 1), check_gates=False)
    jobs.publish_into(spark, small, f"{scratch_dir}/gold", places, f"{scratch_dir}/serve", **args)
    ids = {r.location_id for r in spark.read.parquet(places).collect()}
    loaded = {r.location_id for r in spark.read.parquet(f"{small}/silver_obs.parquet").select("location_id").distinct().collect()}
    known = {r.location_id for r in spark.read.parquet(f"{small}/site_catalog.parquet").collect()}
    assert ids == {"stored_before"} | (loaded & known)


def test_gate_writes_the_full_list(spark):
    units = [(f"l{i}", dt.date(2024, 1, 1), "bronze") for i in range(70)]
    missing = spark.createDataFrame(units, "location_id string, business_date date, layer string")
    with pytest.raises(jobs.GateError) as failed:
        jobs.require_present(missing, "bronze")
    path = str(failed.value).split("listed in ")[1].split(";")[0]
    assert spark.read.parquet(path).count() == 70


def test_paths_without_a_scheme_follow_the_default_file_system(spark, scratch_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.other.link./data", f"file:{scratch_dir}")
    assert path_exists(spark, scratch_dir)
    try:
        conf.set("fs.defaultFS", "viewfs://other/")
        assert path_exists(spark, "/data")
        assert not path_exists(spark, scratch_dir)
    finally:
        conf.set("fs.defaultFS", before or "file:///")


def test_only_numbers_are_read_as_numbers(spark):
    texts = {"1.5": 1.5, "-2e1": -20.0, " 7. ": 7.0, ".5": 0.5, "NaN": None, "Infinity": None, "1.5f": None, "2d": None, "": None}
    out = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_double(F.col("t")).alias("v"))
    assert {r.t: r.v for r in out.collect()} == texts


def test_each_unit_is_requested_once(spark, scratch_dir):
    calls = spark.sparkContext.accumulator(0)

    def transport(lat, lon, day, variables):
        calls.add(1)
        return {"hourly": {"time": [f"{day}T00:00"]}}

    days = [("r1", "a"), ("r2", "a"), ("r1", "b")]
    manifest = spark.createDataFrame(
        [(r, i, dt.date(2024, 1, 1), f"key/{i}") for r, i in days], "run_id string, location_id string, business_date date, bronze_key string"
    )
    fetched = archive.fetch_units(manifest, catalog(spark, "a", "b"), transport, sleep=lambda _: None)
    for _ in range(2):
        calls.value = 0
        assert archive.write_bronze(fetched, f"{scratch_dir}/bronze").count() == 2
        assert calls.value == 2


def test_recorded_replies_become_documents(spark, small):
    out = ingest.collect_bronze(spark, small).collect()
    assert len({r.bronze_key for r in out}) == len(out)
    assert any(r.body for r in out)
    assert all((r.body is None) == (r.error is not None) and r.attempts <= 5 for r in out)
