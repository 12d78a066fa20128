"""Find benchmark passages in documents with a positional inverted index.

The index is partitioned by document, like that of a distributed search engine: each task lists
the word positions of its own texts by term, and answers all queries for them. A query is a
window of consecutive benchmark words. Its rarest term gives the candidate places; the lists of
the other terms, moved by their offset in the window, are intersected with them from rare to
common, so that most candidates end at the first list. With a tolerance, a term may stand a few
words from its place (a proximity match). Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.llm.columns import pack, pick, unpack
from stratus.llm.thrift import thrifty

WINDOW_WORDS = 10
NEAR_WORDS = 3
QUERY_BYTES = 8 << 20  # benchmark text that is broadcast at once; more is searched in further passes
INDEX_BYTES = 4 << 20
CANDIDATES = 1 << 20

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
_WORDS = hashing.word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_HIT = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
_HITS_SQL = "array<struct<item_id:string,start:long,end:long,exact:boolean>>"


def _lowered_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return hashing.hashed_words(column, _WORDS, fold_case=True)


@dataclass
class Queries:
    """Windows of benchmark items, as rows of term numbers padded with -1."""

    items: list[str | None]
    terms: np.ndarray  # sorted distinct term hashes
    windows: np.ndarray
    lengths: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, items: list[str | None], texts: list[str | None], width: int) -> Queries:
        words, offsets = _lowered_words(pa.array(texts, pa.string()))
        counts = np.diff(offsets)
        terms, at = np.unique(words, return_inverse=True)
        n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        starts, lengths = hashing.ragged_range(offsets[:-1], n), np.repeat(np.minimum(counts, width), n)
        columns = np.arange(width)
        inside = columns < lengths[:, None]
        windows = np.where(inside, at[np.minimum(starts[:, None] + columns, max(len(at) - 1, 0))] if len(at) else -1, -1)
        return cls(items, terms, windows, lengths, np.repeat(np.arange(len(texts)), n))


class Index:
    """Positions by term of the words of some texts; terms that no query has are left out."""

    def __init__(self, column: pa.Array, queries: Queries) -> None:
        words, self.offsets = _lowered_words(column)
        self.size = len(words) + 1
        term = np.minimum(np.searchsorted(queries.terms, words), max(len(queries.terms) - 1, 0))
        at = np.flatnonzero(queries.terms[term] == words) if len(queries.terms) else np.zeros(0, np.int64)
        self.postings = np.sort(term[at] * self.size + at)
        self.counts = np.bincount(term[at], minlength=len(queries.terms))
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def search(self, queries: Queries, tolerance: int) -> tuple[np.ndarray, ...]:
        """(window, text, first word, exact) of every place where a window's terms meet within the tolerance."""
        padding = queries.windows < 0
        frequency = np.where(padding, self.size, self.counts[queries.windows] if len(self.counts) else 0)
        order = np.argsort(frequency, axis=1, kind="stable")
        places = frequency.min(axis=1, initial=self.size) if len(frequency) else np.zeros(0, np.int64)
        alive = np.flatnonzero(places > 0)
        groups = np.split(alive, np.flatnonzero(np.diff(np.cumsum(places[alive]) // CANDIDATES)) + 1)
        found = [self._meet(queries, group, order, tolerance) for group in groups if len(group)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)

    def _meet(self, queries: Queries, group: np.ndarray, order: np.ndarray, tolerance: int) -> tuple[np.ndarray, ...]:
        rarest = order[group, 0]
        term = queries.windows[group, rarest]
        window = np.repeat(group, self.counts[term])
        start = self.postings[hashing.ragged_range(self.first[term], self.counts[term])] % self.size - np.repeat(rarest, self.counts[term])
        text = np.searchsorted(self.offsets, start + order[window, 0], "right") - 1
        low, high = self.offsets[text], self.offsets[text + 1]
        exact = np.ones(len(window), bool)
        for k in range(1, queries.windows.shape[1]):
            slot = order[window, k]
            term = queries.windows[window, slot]
            place = start + slot
            near = np.maximum(place - tolerance, low)
            at = np.minimum(np.searchsorted(self.postings, term * self.size + near), len(self.postings) - 1)
            meets = self.postings[at] <= term * self.size + np.minimum(place + tolerance, high - 1)
            meets &= self.postings[at] >= term * self.size + near
            in_place = (place >= low) & (place < high)
            at = np.minimum(np.searchsorted(self.postings, term * self.size + place), len(self.postings) - 1)
            exact &= (in_place & (self.postings[at] == term * self.size + place)) | (term < 0)
            keep = meets | (term < 0)
            window, text, start, low, high, exact = (x[keep] for x in (window, text, start, low, high, exact))
        return window, text, start, exact


def _hits(index: Index, queries: Queries, tolerance: int, rows: int) -> list[list[dict]]:
    """For each text, its matches, with overlapping windows of one item joined."""
    window, text, start, exact = index.search(queries, tolerance)
    end = np.minimum(start + queries.lengths[window], index.offsets[text + 1])
    out: list[list[dict]] = [[] for _ in range(rows)]
    order = np.lexsort((start, queries.item[window], exact, text))
    last = None
    for t, i, e, a, b in zip(*(x[order].tolist() for x in (text, queries.item[window], exact, start, end)), strict=True):
        a, b = max(a - int(index.offsets[t]), 0), b - int(index.offsets[t])
        if last == (t, i, e) and a <= out[t][-1]["end"]:
            out[t][-1]["end"] = max(b, out[t][-1]["end"])
        else:
            out[t].append({"item_id": queries.items[i], "start": a, "end": b, "exact": e})
        last = (t, i, e)
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    tolerance: int = NEAR_WORDS,
) -> DataFrame:
    """`docs` with `n_words`, `n_hit`, `item_ids`, `near_item_ids` and `hits`.

    A window is `window` consecutive words of a benchmark item, or all words of a shorter item.
    `n_hit` counts document words inside an exact occurrence of a window; `item_ids` names the
    items with one, `near_item_ids` those whose terms all stand within `tolerance` words of their
    place. `hits` holds the places as word positions. Letter case of A to Z is ignored. A null
    text and a null or empty item have no words. An item without an id marks words but is not
    listed. Input columns named like the results are replaced.
    """
    packed = pack(docs, text=text)
    schema = f"text string, rest {packed.schema['rest'].dataType.simpleString()}, n_words long, hits {_HITS_SQL}"
    found = packed.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS_SQL).alias("hits"))
    for queries in _query_blocks(pick(benchmark, item=item_id, text=item_text), window):
        found = found.mapInArrow(_search_with(queries, tolerance), schema)
    spans = F.array_sort(F.transform(F.filter("hits", lambda h: h.exact), lambda h: F.struct(h.start, h.end)))
    zero = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        spans,
        zero,
        lambda a, s: F.struct(
            F.greatest(a.to, s.end).alias("to"), (a.n + F.greatest(s.end - F.greatest(a.to, s.start), F.lit(0))).alias("n")
        ),
        lambda a: a.n,
    )
    names = lambda hits: F.array_sort(F.array_distinct(F.filter(F.transform(hits, lambda h: h.item_id), F.isnotnull)))
    result = found.select(
        "text", "rest", "n_words", covered.alias("n_hit"), names(F.filter("hits", lambda h: h.exact)).alias("item_ids"),
        names(F.col("hits")).alias("near_item_ids"), "hits",
    )
    return unpack(result, docs, ("n_words", "n_hit", "item_ids", "near_item_ids", "hits"), text=text)


def _query_blocks(benchmark: DataFrame, window: int) -> Iterator[object]:
    """The benchmark as broadcast blocks of bounded size; at least one."""
    spark = benchmark.sparkSession
    total = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // QUERY_BYTES))
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block)
        rows = rows.select(F.col("item").cast("string"), "text").collect()
        yield spark.sparkContext.broadcast(Queries.of([r.item for r in rows], [r.text for r in rows], window))


def _search_with(queries, tolerance: int):
    @thrifty
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in hashing.slabs(batch.column("text"), INDEX_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                index = Index(part.column("text"), queries.value)
                new = _hits(index, queries.value, tolerance, part.num_rows)
                hits = [a + b for a, b in zip(part.column("hits").to_pylist(), new, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text"), part.column("rest"), pa.array(np.diff(index.offsets)), pa.array(hits, pa.list_(_HIT))],
                    ["text", "rest", "n_words", "hits"],
                )

    return run
