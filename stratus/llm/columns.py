"""Column selection that survives extra and clashing column names, and joins with narrow keys.

Columns are found by exact spelling first and taken by position, so a further column that
differs only in letter case does not make a reference ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1 << 20  # of a key and a few numbers, some 24 bytes each


def _positions(table: DataFrame, names: dict[str, str]) -> dict[str, int]:
    have = table.columns
    lowered = [name.lower() for name in have]
    return {alias: have.index(n) if n in have else lowered.index(n.lower()) for alias, n in names.items()}


def pick(table: DataFrame, **names: str) -> DataFrame:
    """Only the given columns, as alias=name."""
    flat = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    return flat.select(*[F.col(f"c{i}").alias(alias) for alias, i in _positions(table, names).items()])


def pack(table: DataFrame, **names: str) -> DataFrame:
    """The given columns as alias=name, and all others together in the struct column `rest`."""
    at = _positions(table, names)
    flat = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    rest = [F.col(f"c{i}") for i in range(len(table.columns)) if i not in at.values()]
    return flat.select(
        *[F.col(f"c{i}").alias(alias) for alias, i in at.items()],
        (F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("rest"),
    )


def unpack(packed: DataFrame, like: DataFrame, added: tuple[str, ...] = (), **names: str) -> DataFrame:
    """Undo `pack`: the columns of `like` in their order, then the added columns of `packed`.

    A column of `like` that is named like an added one gives way to it.
    """
    at = {i: alias for alias, i in _positions(like, names).items()}
    taken = {a.lower() for a in added}
    return packed.select(
        *[
            (F.col(at[i]) if i in at else F.col("rest").getField(f"c{i}")).alias(name)
            for i, name in enumerate(like.columns)
            if name.lower() not in taken
        ],
        *added,
    )


def broadcast_few(keys: DataFrame) -> DataFrame:
    """Broadcast a table of keys if it has few rows; else Spark joins it by a shuffle."""
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys
