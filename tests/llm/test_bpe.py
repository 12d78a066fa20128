"""Byte-level BPE against the tokenizers library, and the round trip back to text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stratus.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Made-up strings of white space, marks, digits, contractions and rare characters."""
    rng = random.Random(5)
    bits = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85", "\xa0", " ", "​", "﻿", "᠎", "a", "aaaa"]
    bits += ["'s", "'ll", "'S", "the", " and", "ß", "日本語", "é", "é", "١٢", "²", "½", "Ⅷ", "😀", "\x00", "_", "--", "ab12", "<|endoftext|>"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["a" * 700, "<|endoftext|>" * 3]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def same(texts: list[str], library: Tokenizer) -> None:
    with open(FILE, encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    ours = encoder.encode(texts)
    for text, ids, expected in zip(texts, ours, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text[:200])


def test_odd_texts(library):
    same(odd_texts(), library)


def test_documents(library, small):
    same([t or "" for t in pq.read_table(f"{small}/documents.parquet")["text"].to_pylist()], library)


def test_round_trip_keeps_rows_and_columns(spark, library):
    rows = [(1, None, "x"), (1, "", "y"), (None, "Hello  world <|endoftext|>\n", None), (2, "ß" * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    vocabulary = bpe.load_vocabulary(docs)
    out = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert sorted(r.decoded for r in out) == sorted(t or "" for _, t, _ in rows)
    assert all(r.decoded == library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) for r in out)
    assert bpe.encode(docs.limit(0), vocabulary).columns == ["doc_id", "text", "ids"]
