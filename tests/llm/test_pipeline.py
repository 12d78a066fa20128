"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_narrow_the_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    rows = out.collect()
    assert 0 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows)
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sum(r.decoded == kept[r.doc_id] for r in rows) > len(rows) // 2


def test_near_copies_are_dropped_from_80_percent(spark, small):
    """Made-up texts of 100 words: two changed words leave 86 of 106 shingles, three leave 81 of 111."""
    words = [f"w{i}" for i in range(100)]
    changed = lambda *at: " ".join("x" if i in at else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60)), (3, changed(20, 50, 80))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, small).collect()) == [1, 3]


def test_every_stage_takes_effect(spark, scratch_dir):
    """Made-up texts, one for each stage to act on: leaving out any stage changes the result."""
    rng = random.Random(3)
    new = lambda n: [f"word{rng.randrange(100_000)}" for _ in range(n)]
    texts = {i: new(150) for i in range(20)}
    shared, item = new(40), new(20)
    texts[20] = texts[0][:70] + ["other"] + texts[0][71:]  # a near copy
    texts[21], texts[22] = new(100) + shared + new(30), new(60) + shared + new(90)  # a passage in both
    texts[23] = new(80) + item + new(80)  # quotes a benchmark item
    texts[24] = new(20)  # too short
    docs = [(i, " ".join(words), "en", "made-up", 0) for i, words in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", " ".join(item))], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(out) == [*range(20), 21, 22]
    assert all(r.n_tokens > 0 for r in out.values())
    assert all(out[i].decoded.split() == texts[i] for i in range(20))
    assert all(out[i].decoded.split() == [w for w in texts[i] if w not in shared] for i in (21, 22))
