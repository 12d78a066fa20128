"""Properties: results do not depend on partitioning; a key holding a third of all rows
changes nothing about the result; loading days one by one equals loading them together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators import gold, quality
from stratus.sources import tables


def test_a_hot_repeated_key_is_reduced_exactly(spark, small):
    g = tables.gold_obs(spark, small)
    first = g.orderBy("location_id", "timestamp").limit(1)
    n = g.count() // 2
    copies = first.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_copy")
    later = first.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "temperature_c", F.lit(-99.0)
    )
    hot = g.unionByName(copies).unionByName(later)
    state = gold.gold_state(hot)
    key = first.select("location_id", "timestamp")
    chosen = state.join(key, ["location_id", "timestamp"]).collect()
    assert len(chosen) == 1 and chosen[0].temperature_c == -99.0
    assert state.count() == gold.gold_state(g).count()
    report = quality.constraint_violations(hot, tables.site_catalog(spark, small))
    row = report.join(key, ["location_id", "timestamp"]).first()
    assert row.rows >= g.count() // 2 + 2 and row.distinct_rows >= 2
