"""Deal rows into equal shards in a reproducible random order that can be computed, not stored.

Rows get global numbers, and a keyed Feistel network permutes the numbers 0 to n - 1. The place of
a row follows from its number alone, and the number of the row at a place from the place alone.
Only hashes of the rows are numbered; the rows themselves are then joined to their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import broadcast_few, pack, unpack
from stratus.llm.hashing import mix
from stratus.sources.store import materialize

SHARDS = 8
NUMBER_RANGES = 4096  # ranges that are numbered side by side; their totals are one small table
_ROUNDS = 6


class Permutation:
    """A permutation of 0 to n - 1, fixed by a seed.

    The network permutes the next power of four. A number that lands outside the range is sent
    through again until it lands inside (cycle walking), which takes fewer than four turns on average.
    """

    def __init__(self, n: int, seed: int = 0) -> None:
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed << 8))

    def _once(self, x: np.ndarray, forward: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys if forward else self.keys[::-1]:
            if forward:
                left, right = right, left ^ (mix(right ^ key) & self.mask)
            else:
                left, right = right ^ (mix(left ^ key) & self.mask), left
        return left << self.half | right

    def _walk(self, x: np.ndarray, forward: bool) -> np.ndarray:
        out = self._once(np.asarray(x).astype(np.uint64), forward)
        while len(outside := np.flatnonzero(out >= self.n)):
            out[outside] = self._once(out[outside], forward)
        return out.astype(np.int64)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The place of each row number in the shuffled order."""
        return self._walk(number, True)

    def number(self, place: np.ndarray) -> np.ndarray:
        """The row number at each place: the inverse of `place`."""
        return self._walk(place, False)


def number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """`rows` with `row_number` from 0 without gaps, `copies` and `copy`, and their count.

    `copies` counts the rows equal to this one, and `copy` numbers them from 0.

    The number depends on the rows' values alone, not on files or partitions. Equal rows are
    counted before they are numbered, so many copies of one row meet in no task.
    """
    columns = rows.columns
    kinds = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    kinds = kinds.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(NUMBER_RANGES)))
    sizes = {r.part: r.n for r in kinds.groupBy("part").agg(F.sum("copies").alias("n")).collect()}
    starts, total = [], 0
    for part in range(NUMBER_RANGES):
        starts.append(total)
        total += sizes.get(part, 0)
    before = Window.partitionBy("part").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = F.get(F.from_json(F.lit(str(starts)), "array<long>"), F.col("part").cast("int")) + F.coalesce(F.sum("copies").over(before), F.lit(0))
    numbered = kinds.withColumn("first", first)
    spread = numbered.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    return spread.select(*columns, (F.col("first") + F.col("copy")).alias("row_number"), "copies", "copy"), total


def deal_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, whole, with `row_number`, `shard` and `slot`.

    Shards differ by at most one row, and slots count from 0 without gaps. Rows without an id or
    text are dealt too, and so is every copy of a repeated row. Input columns named like the
    results are replaced.
    """
    other = F.to_json("rest")
    packed = pack(docs, doc_id=doc_id, text=text).withColumn("row_key", F.xxhash64("doc_id", "text", other))
    numbered, total = number_rows(packed.select("row_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(total, seed)
        for batch in batches:
            place = permutation.place(batch.column("row_number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((place % shards).astype(np.int32)), pa.array(place // shards)],
                [*batch.schema.names, "shard", "slot"],
            )

    places = materialize(numbered.mapInArrow(run, "row_key long, row_number long, copies long, copy long, shard int, slot long"))
    single = packed.join(broadcast_few(places.where("copies = 1").drop("copies", "copy")), "row_key")
    # Rows that share a key are mostly equal. They are counted by their values, so different rows stay apart.
    shared = packed.join(broadcast_few(places.where("copies > 1 AND copy = 0").select("row_key")), "row_key")
    kinds = shared.groupBy("row_key", "doc_id", "text", "rest").agg(F.count("*").alias("n"))
    before = Window.partitionBy("row_key").orderBy("doc_id", "text", other).rowsBetween(Window.unboundedPreceding, -1)
    kinds = kinds.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    copies = kinds.withColumn("copy", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
    repeated = copies.join(places.where("copies > 1"), ["row_key", "copy"])
    added = ("row_number", "shard", "slot")
    wanted = ["doc_id", "text", "rest", *added]
    return unpack(single.select(wanted).unionByName(repeated.select(wanted)), docs, added, doc_id=doc_id, text=text)
