"""Trained classifiers on made-up separable texts, and the network's gradients."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stratus.llm import subword_classifier, toxicity


def tables(spark, bad):
    """Made-up texts; a third of them holds a few made-up marker words."""
    rng = random.Random(6)
    rows = []
    for i in range(240):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), bad)
        rows.append((i, " ".join(words), 1.0, int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, 0.0), (1000, "", 0.0)], "doc_id long, text string, SCORE double")
    labels = spark.createDataFrame([(i, y, y) for i, _, _, y in rows] + [(5000, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    return docs, labels, {i: y for i, _, _, y in rows}


def accuracy(out, truth) -> float:
    rows = [r for r in out.collect() if r.doc_id in truth]
    assert len(rows) == len(truth)
    return float(np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in rows]))


def test_subword_classifier(spark):
    docs, labels, truth = tables(spark, "zzz### zzz###")
    model = subword_classifier.train(docs, labels)
    assert accuracy(subword_classifier.score(docs, model), truth) > 0.95
    assert subword_classifier.train(docs, labels.limit(0)).scores(pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_toxicity_network(spark):
    docs, labels, truth = tables(spark, "Qblurg")
    network = toxicity.train(docs, labels)
    assert accuracy(toxicity.score(docs, network), truth) > 0.95
    assert toxicity.score(docs.limit(0), network).count() == 0


def test_toxicity_sees_inside_unknown_words(spark):
    # The made-up marker is always inside another word, with ever new letters around it.
    docs, labels, truth = tables(spark, "xx")
    hidden = F.transform(F.split("text", " "), lambda w, i: F.when(w == "xx", F.concat(F.hex(F.crc32(F.concat("text", i.cast("string")))), F.lit("qblurg"), F.hex(i + 4000))).otherwise(w))
    docs = docs.withColumn("text", F.array_join(hidden, " "))
    assert accuracy(toxicity.score(docs, toxicity.train(docs, labels)), truth) > 0.95


def test_long_words_are_read_whole():
    words, offsets = toxicity.read_words(pa.array(["a" * 100 + "b", None, "Abc abc abd"]))
    assert offsets.tolist() == [0, 2, 2, 4]  # equal pieces in a row count once
    assert words.n_grams[words.forms].tolist() == [32, 5, 3, 3]


def test_windows_cover_every_word():
    offsets = np.cumsum([0, 0, 1, 32, 33, 48, 200])
    start, text = toxicity.windows(offsets)
    seen = {(t, p) for s, t in zip(start, text) for p in range(s, min(s + toxicity.WINDOW, offsets[t + 1]))}
    assert seen == {(t, p) for t in range(6) for p in range(offsets[t], offsets[t + 1])}
    assert set(text) == set(range(6))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network.new(np.arange(1, 6, dtype=np.uint64), dtype=np.float64)
    n_grams = np.array([3, 1, 0, 4, 2, 0])
    words = rng.integers(0, 6, (5, 4)), np.array([1, 0, 0, 3, 5, 6]), rng.integers(0, 9, n_grams.sum()), n_grams
    labels = np.array([0, 1, 1, 0])
    _, g = network.gradients(*words, labels)
    for name, weights in network.weights.items():
        flat = weights.reshape(-1)
        for k in np.argsort(-np.abs(g[name].reshape(-1)))[:3]:
            was, step = flat[k], 1e-6
            flat[k] = was + step
            up = network.gradients(*words, labels)[0]
            flat[k] = was - step
            down = network.gradients(*words, labels)[0]
            flat[k] = was
            assert abs((up - down) / (2 * step) - g[name].reshape(-1)[k]) < 1e-6, name
