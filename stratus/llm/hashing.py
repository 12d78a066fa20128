"""Vectorised word splitting and polynomial hashing over the flat bytes of many texts.

Texts arrive as Arrow string columns, whose values lie end to end in one buffer. All functions
work on that buffer, so the cost per byte is a few array operations and no Python object is
made per word. Hashes are 64-bit: a prefix sum of values times powers of an odd base,
from which the hash of any slice follows by one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 17  # small enough for the working arrays to stay in cache
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])

BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z


def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        have = _powers[base] = (both[0], both[1])
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Prefix sums from which `slice_hashes` derives the hash of any slice."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers(len(values), base)[0], out=out[1:])
    np.cumsum(out, out=out)
    return out


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Mixed hashes of the slices [start, end); equal slices have equal hashes."""
    inverse = powers(len(sums), base)[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def slabs(column: pa.Array | pa.ChunkedArray, limit: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of up to `limit` bytes; null is empty.

    A longer text makes a run of its own.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary())
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        n = len(chunk)
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = chunk.buffers()[2] if n else None
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield row + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to
        row += n


def word_table(separators: bytes) -> bytes:
    """A translation table: 0 for bytes that separate words, 1 for all others."""
    return bytes(0 if c in separators else 1 for c in range(256))


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Every byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets per text) of the words; no word crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = translated(data, in_word).view(bool)
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    turns = np.concatenate([[0] * int(inside[0]), turns, [len(data)] * int(inside[-1])]).astype(np.int64)
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cut = inner[inside[inner] & inside[inner - 1]]  # two texts meet without white space
    starts, ends = (np.sort(np.concatenate([t, cut])) if len(cut) else t for t in (turns[::2], turns[1::2]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    return slice_hashes(prefix_sums(data), starts, ends)


def hashed_words(column: pa.Array | pa.ChunkedArray, in_word: bytes, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, offsets per text) of all words of a text column."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in slabs(column):
        data = translated(data, LOWER_CASE) if fold_case else data  # first, as a table may exclude A to Z
        starts, ends, at = word_bounds(data, offsets, in_word)
        words.append(word_hashes(data, starts, ends))
        counts.append(np.diff(at))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of `width` consecutive words inside one text."""
    n = np.diff(offsets)
    room = np.maximum(n - width + 1, 0)
    first = ragged_range(offsets[:-1], room)
    sums = prefix_sums(words, BASE ^ 0x5555555555555554)
    return first, slice_hashes(sums, first, first + width, BASE ^ 0x5555555555555554)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0] if len(keys) else keys
