"""Repeated word passages against a brute-force search over small texts."""

from __future__ import annotations

import random
from collections import Counter

from stratus.llm.passages import COVERS, cover_for, remove_repeated_passages


def brute_force(texts: list[str | None], width: int) -> list[tuple[str | None, int]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for text, words in zip(texts, split, strict=True):
        gone = set()
        for i in range(len(words) - width + 1):
            if seen[tuple(words[i : i + width])] > 1:
                gone.update(range(i, i + width))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((None if text is None else kept, len(gone)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Made-up word salad with passages copied between and within texts."""
    rng = random.Random(seed)
    vocabulary = ["a", "b", "über", "çion", "dd", "e!", "日本"]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts: list[str | None] = [None, "", "  \n\t ", "one", "same " * 80, "x y " * 40]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [f"{rng.choice(vocabulary)}{rng.randint(0, 99)}" for _ in range(rng.randint(0, 70))]
            words += rng.choice(shared)[rng.randint(0, 3) :]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts + texts[-3:]


def test_equals_brute_force(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, N_Words int")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(rows) == len(texts)
    for i, (kept, removed) in enumerate(brute_force(texts, 35)):
        left = rows[i].text
        assert (left if left is None else b" ".join(left.encode().split()).decode(), rows[i].n_removed) == (kept, removed), i
        assert removed or left == texts[i]
        assert sum(s.end - s.start for s in rows[i].removed_spans) == removed


def test_repeated_rows_null_ids_and_empty_table(spark):
    long = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, long), (None, long), (3, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0), (50, 50), (50, 50)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_every_difference_is_covered():
    for period, residues in COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))
    assert cover_for(35)[0] == 21
