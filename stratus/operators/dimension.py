"""Joins to the location catalog, broadcasting it only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog shipped to every task. Catalog rows carry names of a few hundred
# characters at most, so this bound keeps a broadcast under roughly 100 MB.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether a dimension has at most `max_rows` rows (reads at most max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str] = "location_id",
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join facts to a dimension with a unique key.

    A dimension within the bound is broadcast (no shuffle of the facts); a larger one
    goes through a regular shuffle join, which adaptive execution may still re-plan.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on, how)


def catalog_attributes(catalog: DataFrame, *extra: str) -> DataFrame:
    """Catalog columns used by the serve relations: id, name as location_name, country, ..."""
    cols = [F.col("location_id"), F.col("name").alias("location_name"), F.col("country")]
    cols += [F.col(c) for c in extra]
    return catalog.select(*cols)
