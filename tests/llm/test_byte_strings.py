"""Repeated byte strings against a brute-force search over small texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratus.llm import blocks, byte_strings


def brute_force(texts: list[str | None], width: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + width] for b in raw for i in range(len(b) - width + 1))
    out = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("piece", [1 << 17, 700])
def test_equals_brute_force(spark, monkeypatch, piece):
    """Made-up texts with shared, periodic and nearly long enough strings."""
    monkeypatch.setattr(byte_strings, "PIECE_BYTES", piece)
    rng = random.Random(piece)
    salad = lambda n: "".join(rng.choice("abcdé 日") for _ in range(n))
    shared = [salad(n) for n in (250, 300, 330, 700)]
    texts: list[str | None] = [None, "", "x", "a" * 399, "b" * 400, "c" * 401, "no " * 300, "ab" * 201]
    texts += ["".join(rng.choice(shared)[rng.randint(0, 5) :] + salad(rng.randint(0, 200)) for _ in range(rng.randint(1, 3))) for _ in range(40)]
    texts += texts[-2:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, KEPT int")
    rows = {r.doc_id: r for r in byte_strings.remove_repeated_strings(docs).collect()}
    for i, expected in enumerate(brute_force(texts, 400)):
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected, i
    assert byte_strings.remove_repeated_strings(docs.limit(0)).count() == 0


def test_windows_of_a_block_take_little_memory():
    """There is a window for almost every byte, so nothing may be kept for each of them."""
    rng = np.random.default_rng(1)
    texts = [rng.integers(97, 123, 1 << 20, np.uint8).tobytes().decode() for _ in range(6)]
    table = pa.table({"row_key": range(6), "text": texts, "rest": [b""] * 6})
    block = byte_strings._Block(table, 400)
    tracemalloc.start()
    block.anchors()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * len(block.data)


def test_keys_survive_packing():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64 - 1, 1000, dtype=np.uint64))
    assert (blocks.unpack_keys(blocks.pack_keys(keys)) == keys).all()
    assert len(blocks.unpack_keys(b"")) == 0
