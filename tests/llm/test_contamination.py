"""Benchmark passages in documents against a brute-force search."""

from __future__ import annotations

import random
import re

from stratus.llm import contamination
from stratus.llm.contamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        terms = words_of(item_text)
        width = min(10, len(terms))
        for k in range(len(terms) - width + 1 if terms else 0):
            for i in range(len(words) - width + 1):
                if words[i : i + width] == terms[k : k + width]:
                    hit.update(range(i, i + width))
                    found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def tables(spark):
    """Made-up items and texts over a tiny vocabulary, so that terms repeat and windows overlap."""
    rng = random.Random(3)
    vocabulary = ["a", "b", "C3", "É", "dd", "e"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 4, 9, 10, 11, 25]) + 3 * (i < 9)))) for i in range(12)]
    items += [(12, None), (13, "  .!? "), (None, "zz yy xx ww"), (1, items[1][1])]
    texts: list[str | None] = [None, "", "...", "zz-YY, xx ww"]
    for _ in range(60):
        parts = [rng.choice(items)[1] or "", " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 40))), "q r s"]
        rng.shuffle(parts)
        texts.append(", ".join(parts).upper() if rng.random() < 0.3 else " ".join(parts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, HITS int")
    return docs, spark.createDataFrame(items, "item_id long, text string"), texts, items


def check(spark):
    docs, benchmark, texts, items = tables(spark)
    rows = {r.doc_id: r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, r.item_ids) == brute_force(text, items), (i, text)
        assert set(r.item_ids) <= set(r.near_item_ids)


def test_equals_brute_force(spark):
    check(spark)


def test_large_benchmark_is_searched_in_passes(spark, monkeypatch):
    monkeypatch.setattr(contamination, "QUERY_BYTES", 200)
    monkeypatch.setattr(contamination, "INDEX_BYTES", 300)
    check(spark)


def test_near_match_and_empty_benchmark(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text.replace("five", "five really"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
    row = find_benchmark_passages(docs, benchmark).first()
    assert (row.n_hit, row.item_ids, row.near_item_ids) == (0, [], ["7"])
    assert find_benchmark_passages(docs, benchmark.limit(0)).first().n_words == 11
