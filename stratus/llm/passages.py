"""Remove word passages that occur more than once in a corpus, found through cover anchors.

Two equal windows of words start at positions i and j. A difference cover of a period v is a
set of residues in which some shift d < v brings both i + d and j + d. So it is enough to hash
short anchors at the cover positions: any repeated window contains a repeated anchor at the
same distance from its start. Only windows that contain one are then extended to full length
and compared over the whole corpus. Nothing is sent for text without repeated anchors.

An anchor and a full window use different hashes of the words, so unique text is removed only
if a window's 64-bit hash collides inside text that also has a repeated anchor.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm import blocks, hashing
from stratus.llm.columns import pack, unpack

WINDOW_WORDS = 35
# Period and residues of perfect difference covers: every difference occurs.
COVERS = {21: (3, 6, 7, 12, 14), 13: (0, 1, 3, 9), 7: (1, 2, 4), 3: (0, 1), 1: (0,)}

_WITH_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_SPACES = hashing.word_table(hashing.SPACE_BYTES)


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of the window."""
    return next((v, residues) for v, residues in COVERS.items() if window - v + 1 >= max(1, window // 3))


class _Block:
    """The words of one block of texts, in an order that every pass repeats."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.take(pa.array(np.argsort(table["row_key"].to_numpy())))
        self.words, self.offsets = hashing.hashed_words(self.table["text"], _SPACES)
        self.counts = np.diff(self.offsets)
        self.window = window

    def anchors(self) -> np.ndarray:
        """Hashes at the cover positions of texts that hold a whole window."""
        period, residues = cover_for(self.window)
        first, keys = hashing.window_hashes(self.words, self.offsets, self.window - period + 1)
        within = first - np.repeat(self.offsets[:-1], np.maximum(self.counts - (self.window - period), 0))
        chosen = np.isin(np.arange(period), residues)[within % period]
        self.anchor_at = first[chosen]
        return keys[chosen]

    def windows(self, repeated: np.ndarray) -> np.ndarray:
        """Hashes of the full windows that contain a repeated anchor."""
        period, _ = cover_for(self.window)
        seen = np.zeros(len(self.words) + 1, np.int64)
        seen[self.anchor_at[repeated] + 1] = 1
        seen = np.cumsum(seen)
        first = hashing.ragged_range(self.offsets[:-1], np.maximum(self.counts - self.window + 1, 0))
        first = first[seen[np.minimum(first + period, len(self.words))] > seen[first]]
        other = hashing.mix(self.words ^ np.uint64(0xD1B54A32D192ED03))
        sums = hashing.prefix_sums(other)
        self.window_at = first
        return hashing.slice_hashes(sums, first, first + self.window)

    def cut(self, repeated: np.ndarray) -> pa.Table:
        return _without(self, self.window_at[repeated])


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Each row of `docs` without the words covered by a repeated window of `window` words.

    A window is repeated if the same words start anywhere else, in the same text or another;
    both places lose them. Windows are judged on the input texts. Returns the input columns
    with the words cut from the text, each with the white space after it, and `n_words`,
    `n_removed` and `removed_spans` (word positions [start, end)). Other texts stay as they are.
    Words are runs of anything but ASCII white space. A null text has no words and stays null.
    Repeated rows are repeated texts. Input columns named like the results are replaced.
    """
    packed = pack(docs, text=text)
    schema = (
        f"text string, rest {packed.schema['rest'].dataType.simpleString()}, "
        "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"
    )
    result = blocks.cut_repeats(packed, lambda table: _Block(table, window), schema)
    return unpack(result, docs, ("n_words", "n_removed", "removed_spans"), text=text)


def _without(block: _Block, repeated_starts: np.ndarray) -> pa.Table:
    """The block's rows with the covered words cut out."""
    edges = np.zeros(len(block.words) + 1, np.int64)
    np.add.at(edges, repeated_starts, 1)
    np.add.at(edges, repeated_starts + block.window, -1)
    gone = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[block.offsets[1:]] - total[block.offsets[:-1]]
    texts, spans = block.table["text"].to_pylist(), [[] for _ in removed]
    for k in np.flatnonzero(removed).tolist():
        a, b = block.offsets[k], block.offsets[k + 1]
        inner = turns[np.searchsorted(turns, a, "right") : np.searchsorted(turns, b)] - a
        marks = [*[0] * bool(gone[a]), *inner.tolist(), *[int(b - a)] * bool(gone[b - 1])]
        spans[k] = [{"start": s, "end": e} for s, e in zip(marks[::2], marks[1::2], strict=True)]
        words = _WITH_SPACE.findall(texts[k].encode())
        kept = [0, *marks, len(words)]
        texts[k] = b"".join(w for s, e in zip(kept[::2], kept[1::2], strict=True) for w in words[s:e]).rstrip().decode()
    return pa.table(
        [
            pa.array(texts, pa.string()),
            block.table["rest"],
            pa.array(block.counts),
            pa.array(removed),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ],
        names=["text", "rest", "n_words", "n_removed", "removed_spans"],
    )
