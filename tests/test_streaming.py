"""Streams over split inputs: several micro-batches, a stop and a restart, and the final
result equal to the batch query over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators import gold, serve
from stratus.sources import tables
from stratus.streaming import gold_stream, prepare_stream
from tests.folders import SCHEMAS, landing, temperatures
from tests.frames import assert_same_rows, spark_rows


def split_table(df, column: str, parts: int, folder: str) -> list[str]:
    """Writes `df` as `parts` files ordered by `column`, one folder per part; returns them."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    out = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def feed(parts: list[str], inbox: str, upto: int) -> None:
    """Makes the first `upto` parts visible in the stream's source folder."""
    os.makedirs(inbox, exist_ok=True)
    for path in parts[:upto]:
        name = os.path.basename(path)
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(f"{inbox}/{name}-{f}"):
                os.link(f"{path}/{f}", f"{inbox}/{name}-{f}")


def test_daily_summary_stream_restart_equals_batch(spark, small, scratch_dir):
    g = tables.gold_obs(spark, small)
    catalog = tables.site_catalog(spark, small)
    parts = split_table(g, "ingested_at", 4, f"{scratch_dir}/parts")
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/daily"
    feed(parts, inbox, 2)
    gold_stream.daily_summary_stream(spark, inbox, catalog, root, files_per_batch=1, granularity="month")
    feed(parts, inbox, 4)
    got = gold_stream.daily_summary_stream(spark, inbox, catalog, root, files_per_batch=1, granularity="month")
    expected = serve.daily_summary(gold.gold_state(g), catalog)
    cols, rows = spark_rows(got)
    ecols, erows = spark_rows(expected)
    assert_same_rows(cols, rows, ecols, erows, ["location_id", "date"], rel=1e-9)


def test_extreme_events_stream_withdraws_superseded_events(spark, small, scratch_dir):
    g = tables.gold_obs(spark, small)
    catalog = tables.site_catalog(spark, small)
    parts = split_table(g, "ingested_at", 3, f"{scratch_dir}/parts")
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/events"
    feed(parts, inbox, 3)
    got = gold_stream.extreme_events_stream(spark, inbox, catalog, root, files_per_batch=1)
    expected = serve.extreme_events(gold.gold_state(g), catalog)
    cols, rows = spark_rows(got)
    ecols, erows = spark_rows(expected)
    assert_same_rows(cols, rows, ecols, erows, ["location_id", "timestamp"])


def test_landing_time_decides_not_file_order(spark, scratch_dir):
    """Files arrive latest first and are read one by one; the earliest accepted document still counts."""
    landed = [landing(1, "a", 1, [None, None]), landing(2, "a", 1, [2.0]), landing(3, "b", 1, [1.0]), landing(50, "a", 1, [9.0]), landing(60, "b", 1, [9.0])]
    units = spark.createDataFrame([], "location_id string, business_date date")
    results = []
    for name, order in (("up", landed), ("down", landed[::-1])):
        inbox, root = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-out"
        for row in order[:3]:
            spark.createDataFrame([row], SCHEMAS["bronze_landings"]).coalesce(1).write.mode("append").parquet(inbox)
        if name == "up":
            prepare_stream.prepare_silver_stream(spark, inbox, units, root, 1, documents_per_step=1)
        for row in order[3:]:
            spark.createDataFrame([row], SCHEMAS["bronze_landings"]).coalesce(1).write.mode("append").parquet(inbox)
        results.append(temperatures(prepare_stream.prepare_silver_stream(spark, inbox, units, root, 1, documents_per_step=1)))
        assert [r.reason for r in prepare_stream.rejects_output(spark, root).collect()] == ["temperature_nulls"]
    assert results == [{("a", 1, 0): 2.0, ("b", 1, 0): 1.0}] * 2

