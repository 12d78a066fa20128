"""Remove long byte strings that occur more than once in a corpus.

A window of 400 bytes is represented by the least hash among the 200-byte strings inside it.
Equal windows have the same representative, and neighbouring windows mostly share theirs, so a
text has one for about every hundred bytes. Only windows whose representative is repeated are
hashed in full and compared over the whole corpus, with a second hash that is independent of
the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm import blocks, hashing
from stratus.llm.columns import pack, unpack

WINDOW_BYTES = 400
PIECE_BYTES = 1 << 17
_SECOND_BASE = 0xC2B2AE3D27D4EB4F


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).reshape(-1)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _every_slice(data: np.ndarray, width: int, base: int) -> np.ndarray:
    """The hash of every `width` consecutive bytes."""
    sums = hashing.prefix_sums(data, base)
    return hashing.mix((sums[width:] - sums[:-width]) * hashing.powers(len(sums), base)[1][: len(sums) - width])


class _Block:
    """The bytes of one block of texts, end to end, in an order that every step repeats."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.take(pa.array(np.argsort(table["row_key"].to_numpy())))
        parts, sizes = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for _, data, offsets in hashing.slabs(self.table["text"]):
            parts.append(data)
            sizes.append(np.diff(offsets))
        self.data, self.offsets, self.window = np.concatenate(parts), np.cumsum(np.concatenate(sizes)), window

    def _pieces(self):
        """(first byte, bytes, whether a window starting at each byte stays in its text)."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        long = np.flatnonzero(np.diff(self.offsets) >= self.window)
        np.add.at(edges, self.offsets[long], 1)
        np.add.at(edges, self.offsets[long + 1] - self.window + 1, -1)
        whole = np.cumsum(edges, dtype=np.int8) > 0
        for at in range(0, max(len(self.data) - self.window + 1, 0), PIECE_BYTES):
            part = self.data[at : at + PIECE_BYTES + self.window - 1]
            yield at, part, whole[at : at + len(part) - self.window + 1]

    def anchors(self) -> np.ndarray:
        """The representatives at every place where they stand, so that a repeat within a window counts.

        Windows are kept as runs with one representative, as there is one window for almost every byte.
        """
        inner = self.window // 2
        width = self.window - inner + 1
        starts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        least, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for at, part, whole in self._pieces():
            values = _every_slice(part, inner, hashing.BASE)
            own = np.where(whole, sliding_least(values, width), np.uint64(0))
            # A place represents some window if its value is the greatest least value around it.
            around = ~sliding_least(~np.pad(own, width - 1), width)
            keys.append(values[values == around])
            first = np.append(0, np.flatnonzero((own[1:] != own[:-1]) | (whole[1:] != whole[:-1])) + 1)
            inside = whole[first]
            starts.append(first[inside] + at)
            sizes.append(np.diff(first, append=len(own))[inside])
            least.append(own[first[inside]])
        self.starts, self.sizes, self.least, self.keys = map(np.concatenate, (starts, sizes, least, keys))
        return self.keys

    def windows(self, repeated: np.ndarray) -> np.ndarray:
        wanted = np.isin(self.least, self.keys[repeated])
        self.starts, self.sizes = self.starts[wanted], self.sizes[wanted]
        found = [np.zeros(0, np.uint64)]
        for at, part, whole in self._pieces():
            a, b = np.searchsorted(self.starts, (at, at + len(whole)))
            if b > a:
                start = hashing.ragged_range(self.starts[a:b] - at, self.sizes[a:b])
                found.append(hashing.slice_hashes(hashing.prefix_sums(part, _SECOND_BASE), start, start + self.window, _SECOND_BASE))
        return np.concatenate(found)

    def cut(self, repeated: np.ndarray) -> pa.Table:
        starts = hashing.ragged_range(self.starts, self.sizes)[repeated]
        apart = np.flatnonzero(np.diff(starts, prepend=-self.window - 1) > self.window)
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[starts[apart]] = 1
        edges[starts[np.append(apart, len(starts))[1:] - 1] + self.window] = -1
        gone = np.cumsum(edges, dtype=np.int8)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        full = np.flatnonzero(np.diff(self.offsets))
        first = self.offsets[full]
        opens[first] = gone[first]

        def count(marks: np.ndarray) -> np.ndarray:
            out = np.zeros(len(self.offsets) - 1, np.int64)
            if len(full):
                out[full] = np.add.reduceat(marks, first, dtype=np.int64)
            return out

        removed = count(gone)
        ends = np.concatenate([[0], np.cumsum(np.diff(self.offsets) - removed)]).tolist()
        kept = self.data[~gone].tobytes()
        return pa.table(
            [
                self.table["text"],
                self.table["rest"],
                pa.array(np.diff(self.offsets)),
                pa.array(removed),
                pa.array(count(opens)),
                pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
            ],
            names=["text", "rest", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, text: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """`docs` with `n_bytes`, `n_removed`, `n_spans` and `kept`.

    Every byte is removed that a string of `window` UTF-8 bytes covers which also starts anywhere
    else, in the same text or another; overlaps count. `kept` holds the remaining bytes, which may
    begin or end inside a character, and `n_spans` counts the removed runs. A null text is empty.
    Repeated rows are repeated texts. Input columns named like the results are replaced.
    """
    packed = pack(docs, text=text)
    schema = (
        f"text string, rest {packed.schema['rest'].dataType.simpleString()}, "
        "n_bytes long, n_removed long, n_spans long, kept binary"
    )
    result = blocks.cut_repeats(packed, lambda table: _Block(table, window), schema)
    return unpack(result, docs, ("n_bytes", "n_removed", "n_spans", "kept"), text=text)
