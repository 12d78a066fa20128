"""The Gold state: the stored observation table reduced to its current rows.

The stored table may hold exact repeats and reloads of the same (location_id, timestamp).
The current row is the one loaded last; among rows loaded at the same instant the one
with the greatest temperature wins, NaN and null ranking lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import nan_to_null, null_to_nan
from stratus.schema import DOUBLE_MEASURES, GOLD_COLUMNS, MEASURES


def temperature_rank_key(c: Column) -> Column:
    """Temperature for ranking ties: NaN and null both become null (ranked lowest)."""
    return F.when(~F.isnan(c), c)


def _tie_break(names: list[str]) -> list[Column]:
    """Descending order on the raw columns (NaN above numbers, null last): makes the choice
    among rows loaded at the same instant with the same temperature deterministic without
    materialising extra sort columns."""
    return [F.col(name).desc_nulls_last() for name in names]


def current_rows(gold: DataFrame, *more_keys: str) -> DataFrame:
    """One row per (location_id, timestamp) and any further keys: latest ingested_at, ties by greatest temperature
    (NaN and null lowest), remaining ties by the other measures in stored order.

    The window is partitioned by the full key, so one busy station spreads over as many
    tasks as it has distinct timestamps. Columns the caller drops later are pruned below
    the window by the optimizer.
    """
    rest = [m for m in MEASURES if m != "temperature_c" and m in gold.columns]
    temperature = F.col("temperature_c")
    order = [F.col("ingested_at").desc(), temperature_rank_key(temperature).desc_nulls_last(),
             F.isnan(temperature).desc(), *_tie_break(rest)]
    w = Window.partitionBy("location_id", "timestamp", *more_keys).orderBy(*order)
    return gold.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def row_versions(gold: DataFrame) -> DataFrame:
    """Every row that was current at some time, with `replaced_at`, when a later load of its key took over (or null).

    Among rows of one load the choice is that of `current_rows`.
    """
    key = Window.partitionBy("location_id", "timestamp")
    loads = current_rows(gold, "ingested_at")
    return loads.withColumn("replaced_at", F.lead("ingested_at").over(key.orderBy("ingested_at")))


def missing_as_null(df: DataFrame) -> DataFrame:
    """Every NaN measure becomes null."""
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in DOUBLE_MEASURES else F.col(c) for c in df.columns])


def missing_as_nan(df: DataFrame) -> DataFrame:
    """Every null double measure becomes NaN (the original loader's representation)."""
    return df.select(*[null_to_nan(F.col(c)).alias(c) if c in DOUBLE_MEASURES else F.col(c) for c in df.columns])


def gold_state(gold: DataFrame, missing: str = "null") -> DataFrame:
    """Current Gold rows with missing measures as null (`missing="null"`), as NaN
    (`missing="nan"`), or as stored (`missing="stored"`)."""
    current = current_rows(gold)
    if missing == "null":
        return missing_as_null(current)
    if missing == "nan":
        return missing_as_nan(current)
    if missing == "stored":
        return current
    raise ValueError(f"missing must be 'null', 'nan' or 'stored', not {missing!r}")


def gold_current(gold: DataFrame) -> DataFrame:
    """The compacted observation table: one row per key, NaN as null, all columns."""
    return gold_state(gold.select(*GOLD_COLUMNS)).select(*GOLD_COLUMNS)


def observation_slice(state: DataFrame, start, end, location_id: str | None = None) -> DataFrame:
    """Current rows with start <= timestamp < end, optionally of one location."""
    cond = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    if location_id is not None:
        cond = cond & (F.col("location_id") == F.lit(location_id))
    return state.where(cond)
