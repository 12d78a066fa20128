"""Comparison of Silver files with their documents, and new variables for stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators import backfill, gold, payload
from stratus.plans import ingest
from stratus.schema import MEASURES, VARIABLES
from stratus.sources import tables

DAY = dt.date(2024, 3, 1)


def _prepared(spark, rows):
    """Rows of (location, hour or None, temperature); all other measures are null."""
    given = [(loc, DAY, None if h is None else dt.datetime(2024, 3, 1, h), t) for loc, h, t in rows]
    df = spark.createDataFrame(given, "location_id string, business_date date, timestamp timestamp, temperature_c double")
    rest = [F.lit(None).cast("int" if m == "weather_code" else "double").alias(m) for m in MEASURES[1:]]
    return df.select("*", *rest)


def _files(spark, rows):
    key = F.concat(F.lit("silver/location="), "location_id", F.lit("/2024/20240301.parquet"))
    return _prepared(spark, rows).withColumn("file_key", key).drop("business_date")


def test_stale_files(spark):
    files = _files(spark, [("same", 0, 1.0), ("same", None, None), ("moved", 0, 1.0), ("moved", 1, 2.0),
                           ("gone", 0, 1.0), ("gone", 1, None), ("no_document", 0, 1.0)])
    docs = _prepared(spark, [("same", 0, 1.0), ("same", None, None), ("moved", 0, 4.0), ("moved", 2, 2.0),
                             ("gone", 0, None), ("gone", 1, None), ("no_file", 0, 1.0)])
    got = {r[0]: tuple(r[2:]) for r in backfill.stale_silver(files, docs).collect()}
    assert got == {
        "same": (2, 2, 2, 0, 0.0, False),
        "moved": (2, 2, 1, 1, 3.0, True),
        "gone": (2, 2, 2, 1, None, True),
    }


def test_latest_unit_gives_the_new_measure(spark):
    state = _prepared(spark, [("a", 0, 1.0), ("a", 1, 1.0), ("b", 0, 1.0)]).drop("business_date")
    hour = dt.datetime(2024, 3, 1)
    new = [("a", DAY, hour, 5.0), ("a", DAY + dt.timedelta(1), hour, None), ("b", DAY, hour, 7.0)]
    prepared = spark.createDataFrame(new, "location_id string, business_date date, timestamp timestamp, dew_point_c double")
    rows = backfill.add_measures(state, prepared, ["dew_point_c"]).collect()
    assert {(r.location_id, r.timestamp.hour): r.dew_point_c for r in rows} == {("a", 0): None, ("a", 1): None, ("b", 0): 7.0}


def test_one_entry_carries_a_variable_to_silver(spark):
    body = '{"location":{"id":"a"},"response":{"hourly":{"time":["2024-03-01T00:00"],"temperature_2m":[1],"depth":[2.54]}}}'
    docs = spark.createDataFrame([("l", "k", "a", DAY, body)], "landing_id string, object_key string, location_id string, business_date date, body string")
    row = payload.prepare_rows(docs, VARIABLES | {"depth": ("depth_cm", "depth_in")}).first()
    assert (row.temperature_c, row.depth_cm, row.depth_in) == (1.0, 2.54, 1.0)


def test_stored_rows_stay_as_they_are(spark, small):
    filled = ingest.variable_backfill(spark, small)
    stored = gold.gold_current(tables.gold_obs(spark, small))
    assert filled.drop("dew_point_c").exceptAll(stored).isEmpty()
    assert filled.count() == stored.count()
