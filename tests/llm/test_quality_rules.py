"""Rule measures against plain Python, and the likelihood ratio on separable texts."""

from __future__ import annotations

import math
import random
from collections import Counter

from stratus.llm import quality_rules as rules


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    lines = [s for s in text.split("\n") if s.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    """Made-up texts over a tiny vocabulary, so that windows and lines repeat."""
    rng = random.Random(2)
    bits = ["a", "b", "cé", "日本", "#x", "***", " ", "\n", "\n", "\t", "\x0b", "\xa0", "\x1c"]
    texts: list[str | None] = [None, "", " ", "\n\n", "a", "a b c", "a b c a b c", "a a a a", "|"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = rules.apply_quality_rules(docs, rules.log_ratios(docs.limit(0), docs)).collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_ratio_tells_junk_from_text(spark):
    rng = random.Random(4)
    text = lambda end: " ".join(f"{rng.choice('abcdefg')}{rng.randint(0, 999)}{end}" for _ in range(80))
    good, junk = [text("ing") for _ in range(40)], [text("***") for _ in range(10)]
    rows = [(i, t, 7.0) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, Kept double")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(45, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    weights = rules.log_ratios(rules.trusted_texts(docs, labels), docs)
    kept = {r.doc_id for r in rules.apply_quality_rules(docs, weights).where("kept").collect()}
    assert kept == set(range(40))
    nothing = rules.log_ratios(docs.limit(0), docs).table.collect()
    assert not any(w for r in nothing for w in r.ws)


def exact_ratios(trusted, corpus):
    """Each text's ratio with a count for every n-gram of its own."""

    def grams(text):
        words = text.split()
        return [*words, *[("end", w[-3:]) for w in words]], list(zip(words, words[1:]))

    t, c = (Counter(g for text in texts for part in grams(text) for g in part) for texts in (trusted, corpus))
    share = t.total() / c.total()
    weight = {g: round(1000 * math.log((t[g] + 5) / (share * c[g] + 5))) for g in c}
    return [sum(sum(weight[g] for g in part) / max(1, len(part)) for part in grams(text)) / 1000 for text in corpus]


def test_ratio_is_that_of_separate_counts(spark, monkeypatch):
    """Made-up texts. With wide tables hardly any n-grams share a count, and none of them all do."""
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice('abc')}{int(rng.expovariate(0.1))}" for _ in range(60)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = exact_ratios(texts[:20], texts)
    for width, error in ((1 << 16, 0.002), (256, 0.1)):
        monkeypatch.setattr(rules, "WIDTH_PER_ROOT", width)
        weights = rules.log_ratios(docs.where("doc_id < 20"), docs)
        got = {r.doc_id: r.log_ratio for r in rules.apply_quality_rules(docs, weights).collect()}
        assert all(abs(got[i] - ratio) < error for i, ratio in enumerate(want))


def test_ratio_reads_every_word_and_their_order(spark):
    """Made-up texts: the tables grow with 40,000 different words, and shuffled words score lower."""
    vocabulary = [f"{i:05d}" for i in range(40_000)]
    good = " ".join(f"g{i}" for i in range(60))
    shuffled = good.split()
    random.Random(1).shuffle(shuffled)
    rows = [(0, " ".join(vocabulary)), (1, " ".join(shuffled)), *[(i, good) for i in range(2, 30)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = rules.log_ratios(docs.where("doc_id BETWEEN 2 AND 20"), docs)
    assert weights.width > rules.log_ratios(docs.limit(1), docs.where("doc_id > 1")).width
    assert sum(w != 0 for r in weights.table.collect() for w in r.ws) > weights.width
    ratio = {r.doc_id: r.log_ratio for r in rules.apply_quality_rules(docs, weights).collect()}
    assert ratio[0] < ratio[1] < ratio[2] == ratio[29]
