"""A toxicity scorer: a bidirectional gated recurrent network with attention over word windows.

A text is cut into overlapping windows that cover every word. Each word enters as a learned
vector of the word, if it was common enough in training, plus the mean vector of all its character
n-grams. Two gated recurrent passes read the window, attention pools their states, and the
text's score is that of its worst window. The network is trained here with numpy.

Only the label of a whole text is known, not where it is toxic. Training alternates: score all
windows with the present network, then learn from the worst windows of each text.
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

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 12
CHARACTER_BUCKETS = 1 << 14
GRAM_BYTES, PIECE_BYTES = 4, 32
MOST_WORDS = 8_000
LEAST_TEXTS = 5  # a word in fewer training texts is known by its characters only
TEXTS_PER_LABEL = 1_000
TURNS, EPOCHS, BATCH = 4, 3, 64
WINDOWS_AT_ONCE = 2048

_WORDS = hashing.word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    """The words of some texts: which form each word has, and per form its hash and character n-grams."""

    forms: np.ndarray  # per word
    hashes: np.ndarray  # per form
    grams: np.ndarray  # buckets of the n-grams of all forms, end to end
    n_grams: np.ndarray  # per form


def read_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of some texts, A to Z lowered, and their offsets per text.

    A word said several times in a row is read once. Very long words, as in scripts without
    spaces, are read in pieces.
    """
    nothing = np.zeros(0, np.int64)
    parts, counts, n_forms = [(nothing, np.zeros(0, np.uint64), nothing, nothing)], [np.zeros(1, np.int64)], 0
    for _, data, offsets in hashing.slabs(column):
        data = hashing.translated(data, hashing.LOWER_CASE)
        starts, ends, _ = hashing.word_bounds(data, offsets, _WORDS)
        pieces = -(-(ends - starts) // PIECE_BYTES)
        ends = np.repeat(ends, pieces)
        starts = np.repeat(starts, pieces) + PIECE_BYTES * hashing.ragged_range(np.zeros(len(pieces), np.int64), pieces)
        ends = np.minimum(starts + PIECE_BYTES, ends)
        sums = hashing.prefix_sums(data)
        word, text = hashing.slice_hashes(sums, starts, ends), np.searchsorted(offsets, starts, "right")
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
        starts, ends = starts[new], ends[new]
        hashes, first, forms = np.unique(word[new], return_index=True, return_inverse=True)
        length = ends[first] - starts[first]
        at, start, end = hashing.ragged_range(starts[first], length), np.repeat(starts[first], length), np.repeat(ends[first], length)
        # One n-gram around each byte; those at either end of the word are shorter and say so.
        grams = hashing.slice_hashes(sums, np.maximum(at - 1, start), np.minimum(at + GRAM_BYTES - 1, end))
        grams = hashing.mix(grams + (at == start) + np.uint64(2) * (at + GRAM_BYTES - 1 > end))
        parts.append((forms + n_forms, hashes, (grams % np.uint64(CHARACTER_BUCKETS)).astype(np.int64), length))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
        n_forms += len(hashes)
    return Words(*(np.concatenate(x) for x in zip(*parts))), np.cumsum(np.concatenate(counts))


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, text) of overlapping windows that cover all words; the last ends with its text."""
    counts = np.diff(offsets)
    n = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), n)
    start = hashing.ragged_range(np.zeros(len(n), np.int64), n) * STRIDE
    return offsets[text] + np.minimum(start, np.maximum(counts[text] - WINDOW, 0)), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(gates: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The states of one recurrent pass over gates[time, window, 3 * hidden], and what its gradient needs."""
    h = np.zeros((gates.shape[1], HIDDEN), gates.dtype)
    states, kept = np.empty((*gates.shape[:2], HIDDEN), gates.dtype), []
    for t in range(len(gates)):
        a = h @ u
        zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + a[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * a[:, 2 * HIDDEN :])
        kept.append((h, z, r, n, a[:, 2 * HIDDEN :]))
        h = states[t] = n + z * (h - n)
    return states, kept


def _unread(d_states: np.ndarray, kept: list[tuple[np.ndarray, ...]], u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of the recurrent weights."""
    d_gates, d_u = np.empty((*d_states.shape[:2], 3 * HIDDEN), d_states.dtype), np.zeros_like(u)
    d_h = np.zeros_like(d_states[0])
    for t in reversed(range(len(kept))):
        h, z, r, n, a = kept[t]
        d_h = d_h + d_states[t]
        d_n = d_h * (1 - z) * (1 - n * n)
        d_z = d_h * (h - n) * z * (1 - z)
        d_r = d_n * a * r * (1 - r)
        d_gates[t] = np.concatenate([d_z, d_r, d_n], axis=1)
        d_a = np.concatenate([d_z, d_r, d_n * r], axis=1)
        d_u += h.T @ d_a
        d_h = d_h * z + d_a @ u.T
    return d_gates, d_u


@dataclass
class Network:
    vocabulary: np.ndarray  # sorted hashes of the known words; row 0 of `words` stands for all others
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, vocabulary: np.ndarray, seed: int = 1, dtype=np.float32) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(dtype)
        return cls(
            vocabulary,
            {
                "words": draw(len(vocabulary) + 2, INPUTS, scale=0.1),  # the last row fills short windows
                "characters": draw(CHARACTER_BUCKETS + 1, INPUTS, scale=0.05),
                "input": draw(INPUTS, 6 * HIDDEN, scale=INPUTS**-0.5),
                "gate_bias": np.zeros(6 * HIDDEN, dtype),
                "forward": draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
                "backward": draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
                "attention": draw(2 * HIDDEN, scale=0.1),
                "output": draw(2 * HIDDEN, scale=0.3),
                "bias": np.zeros(1, dtype),
            },
        )

    def rows(self, words: Words) -> np.ndarray:
        """The row in `words` of each form, and a last one for the filler after short texts."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[at] == words.hashes if len(self.vocabulary) else np.zeros(len(at), bool)
        return np.append(np.where(known, at + 1, 0), len(self.vocabulary) + 1)

    def vectors(self, rows: np.ndarray, grams: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        """The input of each form: its word's vector and the mean of its n-grams' vectors."""
        out = self.weights["words"][rows]
        some = np.flatnonzero(n_grams)
        if len(some):
            first = (np.cumsum(n_grams) - n_grams)[some]
            out[some] += np.add.reduceat(self.weights["characters"][grams], first) / n_grams[some, None].astype(out.dtype)
        return out

    def gates(self, words: Words) -> np.ndarray:
        """The gates of each form and of the filler."""
        vectors = self.vectors(self.rows(words), words.grams, np.append(words.n_grams, 0))
        return vectors @ self.weights["input"] + self.weights["gate_bias"]

    def forward(self, gates: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds for gates[time, window, 6 * hidden]."""
        w = self.weights
        ahead, kept_a = _read(gates[:, :, : 3 * HIDDEN], w["forward"])
        back, kept_b = _read(gates[::-1, :, 3 * HIDDEN :], w["backward"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        attention = states @ w["attention"]
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        return pooled @ w["output"] + w["bias"], (kept_a, kept_b, states, attention, pooled)

    def gradients(
        self, forms: np.ndarray, rows: np.ndarray, grams: np.ndarray, n_grams: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss and its gradients for windows given as forms[time, window], with the rows and n-grams of each form."""
        w = self.weights
        vectors = self.vectors(rows, grams, n_grams)
        logits, (kept_a, kept_b, states, attention, pooled) = self.forward((vectors @ w["input"] + w["gate_bias"])[forms])
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        d = (_sigmoid(logits) - labels).astype(logits.dtype) / len(labels)
        g = {"output": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = np.outer(d, w["output"])
        d_attention = (states * d_pooled).sum(axis=2)
        d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
        g["attention"] = np.einsum("tn,tnh->h", d_attention, states)
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * w["attention"]
        d_ahead, g["forward"] = _unread(d_states[:, :, :HIDDEN], kept_a, w["forward"])
        d_back, g["backward"] = _unread(d_states[::-1, :, HIDDEN:], kept_b, w["backward"])
        d_gates = np.concatenate([d_ahead, d_back[::-1]], axis=2)
        g["gate_bias"] = d_gates.sum(axis=(0, 1))
        by_form = np.zeros((len(rows), 6 * HIDDEN), d_gates.dtype)
        np.add.at(by_form, forms, d_gates)
        g["input"] = vectors.T @ by_form
        d_vectors = by_form @ w["input"].T
        g["words"], g["characters"] = np.zeros_like(w["words"]), np.zeros_like(w["characters"])
        np.add.at(g["words"], rows, d_vectors)
        np.add.at(g["characters"], grams, np.repeat(d_vectors / np.maximum(n_grams, 1)[:, None].astype(d_vectors.dtype), n_grams, axis=0))
        return loss, g

    def score_windows(self, words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log odds, first word, text) of every window."""
        start, text = windows(offsets)
        gates, forms = self.gates(words), np.append(words.forms, len(words.hashes))
        out = np.zeros(len(start), np.float32)
        for at in range(0, len(start), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            out[part] = self.forward(gates[forms[places(start[part], offsets[text[part] + 1], len(forms) - 1)]])[0]
        return out, start, text

    def scores(self, column: pa.Array) -> np.ndarray:
        """The score of each text: that of its worst window."""
        out = []
        for row, _, offsets in hashing.slabs(column, 1 << 19):
            words, offsets = read_words(column.slice(row, len(offsets) - 1))
            odds, _, text = self.score_windows(words, offsets)
            out.append(np.maximum.reduceat(odds, np.flatnonzero(np.diff(text, prepend=-1))))
        return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.zeros(0)


def places(start: np.ndarray, end: np.ndarray, filler: int) -> np.ndarray:
    """[time, window] word places; places after the end of a text are the filler's."""
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < end, at, filler)


def fit(words: Words, offsets: np.ndarray, labels: np.ndarray, seed: int = 1) -> Network:
    """Train on whole texts; without texts of both labels the network stays as drawn."""
    text = np.repeat(np.arange(len(labels)), np.diff(offsets))
    pairs = np.unique(np.stack([words.hashes[words.forms], text.astype(np.uint64)]), axis=1)[0]
    common, n = np.unique(pairs, return_counts=True)
    order = np.argsort(-n, kind="stable")[:MOST_WORDS]
    network = Network.new(np.sort(common[order][n[order] >= LEAST_TEXTS]), seed)
    if len(np.unique(labels)) < 2:
        return network
    rng = np.random.default_rng(seed)
    rows, mean, square, step = network.rows(words), {}, {}, 0
    forms, n_grams = np.append(words.forms, len(words.hashes)), np.append(words.n_grams, 0)
    first_gram = np.cumsum(n_grams) - n_grams
    for turn in range(TURNS):
        odds, start, text = network.score_windows(words, offsets)
        odds = odds if turn else rng.random(len(odds))
        ranked = np.lexsort((-odds, text))
        rank = np.arange(len(ranked)) - np.repeat(*np.unique(text[ranked], return_index=True, return_counts=True)[1:])
        # The worst window speaks for a toxic text; a clean text is clean in all, so more are shown.
        chosen = ranked[rank < np.where(labels[text[ranked]] == 1, 1 if turn else 3, 3)]
        for _ in range(EPOCHS):
            chosen = rng.permutation(chosen)
            for at in range(0, len(chosen), BATCH):
                part = chosen[at : at + BATCH]
                step += 1
                used, at_form = np.unique(forms[places(start[part], offsets[text[part] + 1], len(forms) - 1)], return_inverse=True)
                grams = words.grams[hashing.ragged_range(first_gram[used], n_grams[used])]
                _, g = network.gradients(at_form, rows[used], grams, n_grams[used], labels[text[part]])
                for name, d in g.items():
                    mean[name] = 0.9 * mean.get(name, 0) + 0.1 * d
                    square[name] = 0.99 * square.get(name, 0) + 0.01 * d * d
                    rate = 0.01 * (1 - 0.9 * turn / TURNS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    network.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
    return network


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL) -> Network:
    """Fit on a sample of at most `texts_per_label` whole texts of either label."""
    rows = sorted((r.text or "", r.label) for r in labelled_texts(docs, labels, target, texts_per_label).collect())
    words, offsets = read_words(pa.array([t for t, _ in rows], pa.string()))
    return fit(words, offsets, np.array([y for _, y in rows], np.int64))


def score(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """`docs` with `score`: how likely the text is toxic, from 0 to 1.

    A null or empty text is one window without words. An input column `score` is replaced.
    """
    packed = pack(docs, text=text)
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sent.value.scores(batch.column("text")))], [*batch.schema.names, "score"]
            )

    schema = f"text string, rest {packed.schema['rest'].dataType.simpleString()}, score double"
    return unpack(packed.mapInArrow(run, schema), docs, ("score",), text=text)
