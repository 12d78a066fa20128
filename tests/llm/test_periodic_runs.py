"""Periodic runs equal those found by trying every period at every word."""

from __future__ import annotations

import random

import numpy as np

from stratus.llm import periodic_runs


def plain(words):
    """(start, length, period) of every run, by comparing all words at all distances."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng, n):
    """Words of a small alphabet with repeated passages of any length in between."""
    out = []
    while len(out) < n:
        passage = [rng.choice("abcdefghij"[: rng.choice([1, 2, 10])]) for _ in range(rng.choice([1, 2, 3, 5, 17, 60, 300]))]
        out += (passage * 12)[: rng.randrange(1, 12 * len(passage))]
    return out[:n]


def test_equals_trying_every_period():
    rng = random.Random(1)
    texts = [made_up(rng, rng.choice([0, 1, 5, 6, 7, 40, 500, 1500])) for _ in range(60)] + [["a"] * 700, list("ab") * 300, []]
    words = np.array([hash((w, 1)) & (1 << 63) - 1 for t in texts for w in t], np.uint64)
    parts = list(periodic_runs.fragments(words, np.cumsum([0, *map(len, texts)])))
    assert [sorted((a, b - a, q) for i, q, a, b in parts if i == k) for k in range(len(texts))] == [plain(t) for t in texts]


def test_fragments_are_joined_over_tiles(spark, monkeypatch):
    rng = random.Random(5)
    texts = [made_up(rng, n) for n in (3000, 2000, 900, 30)] + [["x"] * 2500]
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 64)
    words = np.array([hash((w, 1)) & (1 << 63) - 1 for t in texts for w in t], np.uint64)
    parts = list(periodic_runs.fragments(words, np.cumsum([0, *map(len, texts)])))
    table = spark.createDataFrame([*parts, *parts], "text int, period long, start long, end long")
    got = [(r.text, r.start, r.end - r.start, r.period) for r in periodic_runs.stitch(table, "text").collect()]
    assert sorted(got) == [(i, *run) for i, t in enumerate(texts) for run in plain(t)]


def test_texts_keep_each_passage_once(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "é b é b " * 3, "x\x0by " * 9]
    texts += [" ".join(made_up(rng, 400)) for _ in range(5)]
    rows = [(t, "old", k) for k, t in enumerate(texts + texts[-2:])]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "text string, RUNS string, n int")).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"text", "n", "n_words", "runs", "collapsed"}
    for r in got:
        words = [w.decode() for w in (r.text or "").encode().split()]
        assert [tuple(x) for x in r.runs] == plain(words)
        assert (r.n_words, r.collapsed) == (len(words), collapsed(words, plain(words)))


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "text string")).collect() == []
