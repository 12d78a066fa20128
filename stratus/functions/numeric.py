"""Missing-value handling, decimal rounding and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))


def null_to_nan(c: Column) -> Column:
    """Null becomes NaN, reproducing a loader that stores missing values as NaN."""
    return F.coalesce(c, F.lit(float("nan")))


def decimal_round(c: Column, places: int) -> Column:
    """Round half away from zero on the value read as a 10-place decimal, returned as double.

    Going through the decimal absorbs float noise near ties (1.005 rounds to 1.01).
    """
    return F.round(c.try_cast("decimal(38,10)"), places).cast("double")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(ts)
