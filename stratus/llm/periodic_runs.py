"""Find stretches of a text that repeat one passage over and over, and keep the passage once.

A run is a stretch of words in which every word equals the one a period earlier, held at least four
times its shortest period and six words, that no neighbour extends.

Periods are taken an octave at a time (1, 2 to 3, 4 to 7, ...). For each octave the words are cut into
overlapping tiles whose length grows with the period, so that every run shows four periods in some
tile. A tile compares aligned blocks of words with the blocks one period later. Where two agree, the
Z-function at that boundary, forwards and backwards, tells how far the text goes on repeating. Its
values come from prefix hashes by binary search. Runs longer than a tile leave one fragment in each;
fragments meet by text and period and are joined where they overlap by a period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import pack, unpack
from stratus.llm.hashing import SPACE_BYTES, hashed_words, mix, powers, prefix_sums, ragged_range, word_table
from stratus.sources.store import materialize

TIMES = 4
LEAST_WORDS = 6
TILE_WORDS = 1 << 16  # at least; tiles of long periods hold 64 of them
BROADCAST_RUNS = 1 << 21  # of three numbers each

_KEY = ("text_hash", "text_bytes")
_FRAGMENTS = "text_hash long, text_bytes int, period long, start long, end long"


@lru_cache(1 << 16)
def _prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def _agree(sums: np.ndarray, at: np.ndarray, length: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Whether the words [at, at + length) equal those `lag` words later."""
    shift = powers(int(np.max(lag, initial=0)) + 1)[0][lag]
    return (sums[at + length] - sums[at]) * shift == sums[at + lag + length] - sums[at + lag]


def z_values(sums: np.ndarray, at: np.ndarray, lag: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from `at` on (or up to `at`) equal those `lag` words later."""
    low, high = np.zeros(len(at), np.int64), at.copy() if backwards else len(sums) - 1 - at - lag
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = _agree(sums, at - middle if backwards else at, middle, lag)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _compared(words: np.ndarray, period: int) -> list[tuple[int, int]]:
    """(start, end) of stretches of at least four periods, by comparing the words themselves."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    turns = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    return [(int(a), int(b) + period) for a, b in turns if b - a >= (TIMES - 1) * period]


def tile_runs(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(period, start, end) of the longest stretches with a shortest period from `least` to 2 * least - 1.

    A stretch holds at least four periods, of which one aligned block and the next-but-a-period agree.
    """
    if len(words) < TIMES * least:
        return []
    sums = prefix_sums(words)
    at = np.arange(len(words) - least + 1)
    blocks = (sums[at + least] - sums[at]) * powers(len(words))[1][at]
    padded = np.concatenate([blocks, mix(np.arange(1, 3 * least + 1, dtype=np.uint64))])
    same = sliding_window_view(padded[least:], least)[: len(blocks) : least] == blocks[::least, None]
    same[1:] &= ~same[:-1]  # the first block of each stretch
    row, column = np.nonzero(same)
    at, lag = row * least, column + least
    fits = at + lag + least <= len(words)
    at, lag = at[fits], lag[fits]
    start, end = at - z_values(sums, at, lag, True), at + lag + z_values(sums, at, lag)
    long = end - start >= TIMES * lag
    found = set()
    for a, b, q in zip(start[long].tolist(), end[long].tolist(), lag[long].tolist(), strict=True):
        shorter = np.array([q // p for p in _prime_factors(q)], np.int64)
        if not _agree(sums, np.full(len(shorter), a), b - a - shorter, shorter).any():
            exact = np.array_equal(words[a : b - q], words[a + q : b])
            found.update((q, *run) for run in ([(a, b)] if exact else _compared(words, q)))
    return sorted(found)


def fragments(words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, period, start, end) in all texts: whole runs, and the parts of runs that cross tiles."""
    n, least = np.diff(offsets), 1
    while len(rows := np.flatnonzero(n >= max(LEAST_WORDS, TIMES * least))):
        # Texts lie end to end, each closed by a word of its own that occurs nowhere else.
        room = n[rows] + 1
        ends = np.cumsum(room)
        flat = mix(np.arange(ends[-1], dtype=np.uint64) + np.uint64(1 << 40))
        flat[ragged_range(ends - room, n[rows])] = words[ragged_range(offsets[rows], n[rows])]
        tile, overlap = max(TILE_WORDS, 64 * least), 2 * TIMES * least
        for left in range(0, max(1, len(flat) - overlap), tile - overlap):
            right = min(left + tile, len(flat))
            for q, a, b in tile_runs(flat[left:right], least):
                whole = (a > 0 or left == 0) and (left + b < right or right == len(flat))
                if not whole or b - a >= LEAST_WORDS:
                    text = int(np.searchsorted(ends, left + a, "right"))
                    first = int(ends[text] - room[text])
                    yield int(rows[text]), q, left + a - first, left + b - first
        least *= 2


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(fragments(*hashed_words(batch.column("text"), word_table(SPACE_BYTES))))
        if found:
            text, *rest = (np.array(c, np.int64) for c in zip(*found, strict=True))
            keys = [batch.column(name).take(pa.array(text)) for name in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, *[pa.array(c) for c in rest]], [*_KEY, "period", "start", "end"])


def stitch(found: DataFrame, *text: str) -> DataFrame:
    """(text..., period, start, end): fragments of one text and period joined where they share a period."""
    ordered = Window.partitionBy(*text, "period").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > before).cast("int"), F.lit(1))
    numbered = found.distinct().withColumn("apart", apart).withColumn("run", F.sum("apart").over(ordered))
    joined = numbered.groupBy(*text, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")
    return joined.where(F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), TIMES * F.col("period")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop every word that a run holds after its first period."""
    for batch in batches:
        kept, counts = [], []
        for text, runs in zip(batch.column("text").cast(pa.large_binary()), batch.column("runs").to_pylist(), strict=True):
            words = (text.as_py() or b"").split()  # at the bytes 0x20 and 0x09 to 0x0D
            counts.append(len(words))
            out, at = [], 0
            for left, right in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs or ()):
                out += words[at:left]
                at = max(at, right)
            kept.append(b" ".join(out + words[at:]).decode())
        added = [pa.array(counts, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_words", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `runs` and `collapsed`.

    `runs` lists every run as (start, length, period) in words, by start and then period; `collapsed`
    holds the words outside runs and the first period of each run, joined by single spaces. A null
    text has no words, an empty list and an empty result. Equal texts are solved as one. Input
    columns named like the results are replaced.
    """
    packed = pack(docs, text=text).withColumns({"text_hash": F.xxhash64("text"), "text_bytes": F.octet_length("text")})
    joined = stitch(packed.select("text", *_KEY).mapInArrow(_solve, _FRAGMENTS), *_KEY)
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    runs = materialize(joined.groupBy(*_KEY).agg(F.sort_array(F.collect_list(run)).alias("runs")))
    total = runs.agg(F.sum(F.size("runs") + 1)).first()[0] or 0
    found = packed.join(F.broadcast(runs) if total <= BROADCAST_RUNS else runs, [*_KEY], "left").drop(*_KEY)
    empty = F.array().cast(runs.schema["runs"].dataType)
    found = found.withColumn("runs", F.coalesce("runs", empty))
    schema = found.selectExpr("*", "0L AS n_words", "'' AS collapsed").schema
    return unpack(found.mapInArrow(_collapse, schema), docs, ("n_words", "runs", "collapsed"), text=text)
