"""A text classifier on averaged word and character n-gram vectors, trained by gradient descent.

Every word, every pair of neighbouring words and every run of three and four bytes is hashed to a
learned vector. A text is the mean of its vectors, and a softmax layer reads the two labels from it.
The layer is linear, so after training each n-gram has one number, and a text of any length is
scored by looking up and averaging these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm import hashing
from stratus.llm.columns import pack, unpack
from stratus.llm.training import labelled_texts

TABLE_BITS = 16
DIMENSIONS = 12
TEXTS_PER_LABEL = 1_000
EPOCHS = 6

_SPACES = hashing.word_table(hashing.SPACE_BYTES)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashed n-grams, offsets per text) for each kind of n-gram; none crosses two texts."""
    starts, ends, at = hashing.word_bounds(data, offsets, _SPACES)
    words = hashing.word_hashes(data, starts, ends)
    yield _bucket(words), at
    # A pair is the difference of its words, so that a word said twice is the same pair for all words.
    inner = np.ones(len(words), bool)
    inner[at[:-1][at[:-1] < len(words)]] = False
    second = np.flatnonzero(inner)
    yield _bucket(hashing.mix((words[second] - words[second - 1]) | np.uint64(1 << 63))), np.searchsorted(second, at)
    wide = data.astype(np.uint64)
    for size in (3, 4):
        run = sum((wide[k : len(wide) - size + 1 + k] << np.uint64(8 * k) for k in range(size)), np.uint64(size << 40)) if len(wide) >= size else wide[:0]
        place = np.arange(len(run))
        whole = np.repeat(offsets[1:], np.diff(offsets))[: len(run)] - place >= size
        yield _bucket(run[whole]), np.searchsorted(place[whole], offsets)


def _means(values: np.ndarray, column: pa.Array) -> np.ndarray:
    """The mean number of all n-grams of each text; 0 for a text without any."""
    out = []
    for _, data, offsets in hashing.slabs(column):
        total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for keys, at in features(data, offsets):
            sums = np.concatenate([[0.0], np.cumsum(values[keys], dtype=np.float64)])
            total += sums[at[1:]] - sums[at[:-1]]
            n += np.diff(at)
        out.append(total / np.maximum(n, 1))
    return np.concatenate(out) if out else np.zeros(0)


@dataclass
class Model:
    values: np.ndarray  # one number per n-gram bucket: its share in the log odds of label 1
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_means(self.values, column) + self.bias, -50, 50)))


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Train on (distinct buckets, their shares of the text, label) of each text.

    Labels weigh alike however often they occur. Without texts of both labels all scores are 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = (rng.random((1 << TABLE_BITS, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    count = np.bincount([y for *_, y in texts], minlength=2)
    if not count.all():
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0)
    weight = len(texts) / (2 * count)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for k in rng.permutation(len(texts)).tolist():
            keys, shares, label = texts[k]
            rate = np.float32(2.0 * (1 - step / steps))
            step += 1
            mean = shares @ vectors[keys]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max())
            error = (p / p.sum() - np.eye(2, dtype=np.float32)[label]) * np.float32(weight[label])
            vectors[keys] -= np.outer(shares, rate * 10 * (layer @ error))
            layer -= rate * np.outer(mean, error)
            bias -= rate * np.float32(0.1) * error
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each text and their shares."""
    for batch in batches:
        keys, shares = [], []
        for row in range(batch.num_rows):
            counts = np.zeros(1 << TABLE_BITS)
            for _, data, offsets in hashing.slabs(batch.column("text").slice(row, 1)):
                for found, _ in features(data, offsets):
                    counts += np.bincount(found, minlength=1 << TABLE_BITS)
            at = np.flatnonzero(counts)
            keys.append(at.astype(np.int32).tobytes())
            shares.append((counts[at] / max(counts.sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(shares), batch.column("label")], ["keys", "shares", "label"])


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", texts_per_label: int = TEXTS_PER_LABEL) -> Model:
    """Fit on a sample of at most `texts_per_label` whole texts of either label."""
    sample = labelled_texts(docs, labels, target, texts_per_label).mapInArrow(_sparse, "keys binary, shares binary, label int")
    rows = sorted((bytes(r.keys), bytes(r.shares), r.label) for r in sample.collect())
    return fit([(np.frombuffer(k, np.int32), np.frombuffer(s, np.float32), y) for k, s, y in rows])


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`docs` with `score`: how likely label 1 is for the whole text, from 0 to 1.

    A null or empty text gets the score of the bias alone. An input column `score` is replaced.
    """
    packed = pack(docs, text=text)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sent.value.scores(batch.column("text")))], [*batch.schema.names, "score"]
            )

    schema = f"text string, rest {packed.schema['rest'].dataType.simpleString()}, score double"
    return unpack(packed.mapInArrow(run, schema), docs, ("score",), text=text)
