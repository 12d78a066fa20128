"""Bring stored rows up to date with documents that landed before: new variables, corrected values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.parsing import key_date, key_location
from stratus.schema import MEASURES

# Values further apart than this count as changed.
TOLERANCE = 1e-6


def add_measures(state: DataFrame, prepared: DataFrame, columns: list[str]) -> DataFrame:
    """`state` with further measure columns from prepared rows of the same location and time.

    Where several units hold a time, the one with the latest business date counts, null or not.
    Rows without a prepared counterpart get null.
    """
    latest = prepared.groupBy("location_id", "timestamp").agg(
        F.max_by(F.struct(*columns), "business_date").alias("_new")
    )
    joined = state.join(latest, ["location_id", "timestamp"], "left")
    return joined.select(*state.columns, *[F.col("_new")[c].alias(c) for c in columns])


def stale_silver(silver: DataFrame, prepared: DataFrame) -> DataFrame:
    """Each unit with both a Silver file and prepared rows: how far the two agree.

    Rows are paired by time within the unit; a missing time pairs with a missing one. A unit is
    stale unless both sides hold the same times and no measure differs.
    """
    unit = ["location_id", "business_date"]
    measures = F.struct(*MEASURES)
    stored = silver.select(
        key_location(F.col("file_key")).alias("location_id"),
        key_date(F.col("file_key")).alias("business_date"),
        "timestamp",
        measures.alias("old"),
        F.lit(None).alias("new"),
    )
    fresh = prepared.select(*unit, "timestamp", F.lit(None).alias("old"), measures.alias("new"))
    pairs = stored.unionByName(fresh).groupBy(*unit, "timestamp").agg(
        F.count("old").alias("n_old"), F.count("new").alias("n_new"), F.max("old").alias("old"), F.max("new").alias("new")
    )
    matched = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    gap = {m: F.abs(F.col("old")[m] - F.col("new")[m]) for m in MEASURES}
    changed = sum(
        (F.coalesce(gap[m] > TOLERANCE, F.col("old")[m].isNull() != F.col("new")[m].isNull())).cast("long") for m in MEASURES
    )
    counts = pairs.groupBy(*unit).agg(
        F.sum("n_old").alias("silver_rows"),
        F.sum("n_new").alias("document_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.coalesce(F.sum(F.when(matched, changed)), F.lit(0)).alias("changed_values"),
        F.max(F.when(matched, gap["temperature_c"])).alias("max_temp_change_c"),
        F.count_if(~matched).alias("_alone"),
    )
    stale = (F.col("_alone") > 0) | (F.col("changed_values") > 0)
    return counts.where("silver_rows > 0 AND document_rows > 0").withColumn("stale", stale).drop("_alone")
