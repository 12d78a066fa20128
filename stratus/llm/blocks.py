"""Find values that occur more than once across a corpus, and tell each text where its own are.

Texts are dealt into blocks by a hash. A block computes its 64-bit keys, drops its own repeats,
sorts them and cuts them into slices, one for each range of key values. All slices of a range
meet in one task, which answers every slice with one bit per key: seen more than once, or not.
The answers go back to the blocks, which compute the same keys again and read the bits in order.

A key held by any share of all texts crosses the network once per block, so it makes no hot
task. Positions are never shuffled, and the answers need one bit per key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.hashing import distinct
from stratus.llm.thrift import thrifty

BLOCK_BYTES = 8 << 20
MAX_RANGES = 1 << 16

KEY_SLICES = "block int, step int, part int, keys binary"
KEY_FLAGS = "block int, step int, part int, n int, flags binary"
_SLICE_ARROW = pa.schema([("block", pa.int32()), ("step", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())])


def count_blocks(texts: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed so that each holds about `block_bytes` of text."""
    total = texts.select(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def into_blocks(texts: DataFrame, n: int, *by: str) -> DataFrame:
    """Deal rows into n blocks by a hash of the given columns, kept as `row_key`.

    Sorting a block by `row_key` gives the same order whenever it is computed again. All steps
    of a query share this one shuffle.
    """
    keyed = texts.withColumn("row_key", F.xxhash64(*by))
    return keyed.withColumn("block", F.pmod("row_key", F.lit(n)).cast("int")).repartition(n, "block")


def key_slices(block: int, step: int, keys: np.ndarray, n: int) -> pa.Table:
    """The distinct keys of a block, sorted and cut into up to n ranges of values.

    A key that the block itself holds twice is sent like any other; the block knows of it.
    """
    ranges = min(n, MAX_RANGES)
    parts = range_of(keys, ranges)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
    ends = np.append(cuts[1:], len(keys))
    return pa.table(
        [
            pa.array(np.full(len(cuts), block, np.int32)),
            pa.array(np.full(len(cuts), step, np.int32)),
            pa.array(parts[cuts].astype(np.int32)),
            pa.array([pack_keys(keys[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()),
        ],
        schema=_SLICE_ARROW,
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps of their upper 32 bits and planes of their lower 32, which compress better."""
    upper = np.diff(keys >> np.uint64(32), prepend=np.uint64(0)).astype("<u4")
    lower = keys.astype("<u4")
    return upper.view(np.uint8).reshape(-1, 4).T.tobytes() + lower.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    n = len(packed) // 8
    upper = np.ascontiguousarray(np.frombuffer(packed, np.uint8, 4 * n).reshape(4, n).T).view("<u4").reshape(-1)
    return np.cumsum(upper, dtype=np.uint64) << np.uint64(32) | np.frombuffer(packed, "<u4", n, 4 * n)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def flag_repeats(slices: DataFrame) -> DataFrame:
    """For each slice, one bit per key: whether another block has the key too."""

    @thrifty
    def judge(table: pa.Table) -> pa.Table:
        slices = [unpack_keys(b) for b in table["keys"].to_pylist()]
        sizes = np.array([len(k) for k in slices])
        keys = np.concatenate(slices)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        ends = np.cumsum(sizes)
        flags = [np.packbits(twice[e - s : e]).tobytes() for s, e in zip(sizes, ends, strict=True)]
        return pa.table(
            [
                table["block"],
                table["step"],
                table["part"],
                pa.array(sizes.astype(np.int32)),
                pa.array(flags, pa.binary()),
            ],
            names=["block", "step", "part", "n", "flags"],
        )

    return slices.groupBy("part").applyInArrow(judge, KEY_FLAGS)


def read_flags(answers: pa.Table, step: int) -> np.ndarray:
    """The bits for a block's distinct sorted keys of one step."""
    rows = sorted(
        (part, n, flags)
        for s, part, n, flags in zip(*(answers[c].to_pylist() for c in ("step", "part", "n", "flags")), strict=True)
        if s == step
    )
    bits = [np.unpackbits(np.frombuffer(flags, np.uint8), count=n) for _, n, flags in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def repeated(keys: np.ndarray, answers: pa.Table, step: int) -> np.ndarray:
    """For each key of a block, whether it occurs more than once in the corpus."""
    distinct, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return ((counts > 1) | read_flags(answers, step))[at] if len(distinct) else np.zeros(0, bool)


class Block(Protocol):
    """The texts of one block, opened anew in every step with the same result."""

    def anchors(self) -> np.ndarray:
        """Keys such that a repeated window implies a repeated key."""

    def windows(self, repeated: np.ndarray) -> np.ndarray:
        """Keys of the full windows that belong to repeated anchors."""

    def cut(self, repeated: np.ndarray) -> pa.Table:
        """The block's rows without what the repeated windows cover."""


def cut_repeats(texts: DataFrame, open_block: Callable[[pa.Table], Block], schema: str) -> DataFrame:
    """Find the windows that occur more than once in the corpus, and cut them from `texts` (text, rest).

    Anchors are compared first, and full windows only where an anchor is repeated.
    """
    n = count_blocks(texts)
    dealt = into_blocks(texts, n, "text", "rest")

    @thrifty
    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        return key_slices(key[0].as_py(), 1, distinct(open_block(table).anchors()), n)

    @thrifty
    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = open_block(table)
        keys = block.windows(repeated(block.anchors(), answers, 1))
        return key_slices(key[0].as_py(), 2, distinct(keys), n)

    @thrifty
    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = open_block(table)
        return block.cut(repeated(block.windows(repeated(block.anchors(), answers, 1)), answers, 2))

    anchors = flag_repeats(dealt.groupBy("block").applyInArrow(send_anchors, KEY_SLICES))
    windows = dealt.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(send_windows, KEY_SLICES)
    answers = anchors.unionByName(flag_repeats(windows))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
