"""The permutation is one, and shards are even, gapless and independent of the input's layout."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.sharding import Permutation, deal_into_shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_and_inverse(n):
    p = Permutation(n, seed=3)
    places = p.place(np.arange(n))
    assert sorted(places) == list(range(n))
    assert (p.number(places) == np.arange(n)).all()


def test_shards(spark):
    rows = [(i, f"text ü {i}") for i in range(301)] + [(7, "text ü 7")] * 40 + [(None, None), (None, ""), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = deal_into_shards(docs).collect()
    assert len(out) == len(rows)
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sizes = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sorted((len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in out) == sizes
    again = deal_into_shards(docs.repartition(5)).collect()
    assert sorted(out, key=str) == sorted(again, key=str)
    assert deal_into_shards(docs.limit(0)).count() == 0


def test_shards_hold_whole_rows(spark, monkeypatch):
    """Repeated and missing ids, equal rows, and rows that differ only in another column."""
    rows = [(i, f"text {i}", "web", {"k": i}) for i in range(50)] + [(7, "text 7", "web", {"k": 7})] * 9
    rows += [(None, "a", None, None), (None, "a", "book", None), (7, "text 7", "book", {"k": 7}), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, meta map<string,int>")
    wanted = sorted(rows, key=str)
    assert sorted((tuple(r)[:4] for r in deal_into_shards(docs).collect()), key=str) == wanted
    # All rows share one key, so only their values tell them apart.
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(5).cast("long"))
    out = deal_into_shards(docs).collect()
    assert sorted((tuple(r)[:4] for r in out), key=str) == wanted
    assert sorted(r.row_number for r in out) == list(range(len(rows)))
