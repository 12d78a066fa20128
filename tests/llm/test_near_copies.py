"""Near-copy groups against a brute-force comparison of all pairs, and components of known graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stratus.llm import hashing, near_copies
from stratus.llm.components import connect
from stratus.llm.near_copies import group_near_copies, keep_one_of_each, sketches


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in rows}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Made-up texts with copies that differ in a few words, around and far from the threshold."""
    rng = random.Random(11)
    rows: list[str | None] = [None, "", " \n", "one", "ONE", "a b c", "a b c d e", "a b c d e f"]
    for _ in range(25):
        origin = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([5, 40, 150, 400]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(origin)
            for _ in range(rng.randint(0, max(1, len(copy) // 45))):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9999)}"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("members", [1024, 2])
def test_equals_brute_force(spark, monkeypatch, members):
    monkeypatch.setattr(near_copies, "TILE_MEMBERS", members)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, Bands int")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in group_near_copies(docs).collect()}
    expected = brute_force(rows)
    assert found == {i: (expected[i], len(shingles(t))) for i, t in rows}


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "A  b"), (None, "c"), (6, None)], "doc_id long, text string")
    out = sorted(((r.doc_id, r.component_id) for r in group_near_copies(docs).collect()), key=str)
    assert out == [(5, 5), (5, 5), (6, 6), (None, 5), (None, None)]
    assert group_near_copies(docs.limit(0)).count() == 0
    assert sorted(map(tuple, keep_one_of_each(docs).collect()), key=str) == [(5, "a b"), (6, None), (None, "c")]


def test_sketches_fill_and_estimate_overlap():
    keys = hashing.mix(np.arange(1, 3001, dtype=np.uint64))
    parts = [keys[:1], keys[:2000], keys[500:2500]]
    out = sketches(np.concatenate(parts), np.cumsum([0, 1, 2000, 2000]), 400)
    assert (out < np.iinfo(np.uint64).max).all()
    assert abs((out[1] == out[2]).mean() - 1500 / 2500) < 0.1


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    roots = {r.node: r.root for r in connect(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
