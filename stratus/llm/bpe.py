"""Byte-level BPE encoding and decoding: guess by longest match, verify, merge only failures.

A sequence of tokens is the BPE encoding of a word exactly if every two neighbours would also
be the encoding of their own bytes. So each new word is cut greedily into the longest tokens,
and all neighbouring pairs of a batch are verified at once with array operations. Words with a
failing pair are merged pair by pair in rank order. A bounded memo keeps encoded words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import pack, unpack
from stratus.llm.thrift import thrifty

# The split pattern that belongs to this family of vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space next to a blank: such a text is split by the pattern as a whole.
_RUNS = re.compile(r"\s | \s|\0")
MEMO_WORDS = 200_000
ROWS_AT_ONCE = 256
NEVER = np.int64(1) << 40


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files of this format."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_tokens(model: dict) -> list[bytes]:
    """The bytes of every token by id."""
    to_byte = _printable_bytes()
    ids, special = model["model"]["vocab"], model["added_tokens"]
    tokens = [b""] * (max([*ids.values(), *(t["id"] for t in special)]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    for token in special:
        tokens[token["id"]] = token["content"].encode()
    return tokens


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file."""

    def __init__(self, text: str) -> None:
        model = json.loads(text)
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = read_tokens(model)
        self.ids = {self.tokens[i]: i for i in ids.values()}
        n = len(self.tokens)
        self.left, self.right = np.arange(n), np.arange(n)
        self.rank = np.full(n, -1, np.int64)  # when a token is made; single bytes are there from the start
        merges = model["model"]["merges"]
        keys, self.made = np.zeros(len(merges), np.int64), np.zeros(len(merges), np.int64)
        for rank, pair in enumerate(merges):
            a, b = (ids[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            made = self.ids[self.tokens[a] + self.tokens[b]]
            keys[rank], self.made[rank] = a << 32 | b, made
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = a, b, rank
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.byte_ids = np.array([self.ids.get(bytes([b]), 0) for b in range(256)], np.int64)
        # A few tokens may not be what merging their own bytes gives; the guess leaves them out.
        _, word = self.merge(list(self.ids))
        alone = np.bincount(word, minlength=len(self.ids)) == 1
        self._plant({token: i for (token, i), one in zip(self.ids.items(), alone.tolist(), strict=True) if one})

    def _plant(self, tokens: dict[bytes, int]) -> None:
        """A prefix tree of the tokens: sorted edges (node, byte) -> node, and the token that ends at each node."""
        nodes = {prefix: 0 for token in tokens for prefix in (token[:k] for k in range(len(token) + 1))}
        nodes = {prefix: i for i, prefix in enumerate(sorted(nodes, key=len))}
        edges = np.array([nodes[p[:-1]] << 8 | p[-1] for p in nodes if p], np.int64)
        order = np.argsort(edges)
        self.edges, self.edge_to = edges[order], order + 1
        self.node_token = np.array([tokens.get(p, -1) for p in nodes], np.int64)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which tokens a and b merge, or NEVER."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encodings: in every word, again and again merge the first pair of the lowest rank.

        Returns the tokens of all words end to end, and the word that each belongs to.
        """
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_parts, done_words = [], []
        while len(parts):
            rank = np.full(len(parts), NEVER)
            rank[:-1] = np.where(word[1:] == word[:-1], self.pair_rank(parts[:-1], parts[1:]), NEVER)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            per_part = np.repeat(lowest, np.diff(starts, append=len(parts)))
            done = per_part == NEVER
            done_parts.append(parts[done])
            done_words.append(word[done])
            hits = np.flatnonzero((rank == per_part) & ~done)
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            parts[hits] = self.made[rank[hits]]
            keep = ~done
            keep[hits + 1] = False
            parts, word = parts[keep], word[keep]
        parts, word = np.concatenate([*done_parts, parts]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return parts[order], word[order]

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each point, in the form that `merge` returns."""
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        last = np.repeat(ends, sizes)
        token, length = np.zeros(len(data), np.int64), np.ones(len(data), np.int64)
        at, node, depth = np.arange(len(data) - 1), np.zeros(len(data) - 1, np.int64), 0
        while len(at):
            key = node << 8 | data[at + depth]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[edge] == key
            at, node, depth = at[found], self.edge_to[edge[found]], depth + 1
            whole = self.node_token[node]
            token[at[whole >= 0]], length[at[whole >= 0]] = whole[whole >= 0], depth
            more = at + depth < last[at]
            at, node = at[more], node[more]
        chosen = np.zeros(len(data), bool)
        at, ends = ends - sizes, ends
        while len(at):
            chosen[at] = True
            at = at + length[at]
            at, ends = at[at < ends], ends[at < ends]
        at = np.flatnonzero(chosen)
        return token[at], np.repeat(np.arange(len(words)), sizes)[at]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins the end of token a with the start of token b.

        Walks back through the merges that made both tokens, always undoing the latest. At each
        moment the two pieces at the border must not merge before either is merged away.
        """
        a, b = a.copy(), b.copy()
        good = np.ones(len(a), bool)
        a_gone, b_gone = np.full(len(a), NEVER), np.full(len(a), NEVER)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self.pair_rank(x, y)
            joined = (rank < a_gone[open_]) & (rank <= b_gone[open_]) & (rank < NEVER)
            good[open_[joined]] = False
            undo_a = self.rank[x] > self.rank[y]
            more = ~joined & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            in_a, in_b = open_[more & undo_a], open_[more & ~undo_a]
            a_gone[in_a], b_gone[in_b] = self.rank[a[in_a]], self.rank[b[in_b]]
            a[in_a], b[in_b] = self.right[a[in_a]], self.left[b[in_b]]
            open_ = open_[more]
        return good

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word: guessed, verified in one go, and merged where it fails."""
        tokens, word = self.guess(words)
        at = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(tokens[at] << 32 | tokens[at + 1], return_inverse=True)
        failed = np.zeros(len(words), bool)
        failed[word[at[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[where]]]] = True
        again = np.flatnonzero(failed)
        merged, of = self.merge([words[k] for k in again.tolist()])
        good = ~failed[word]
        tokens, word = np.concatenate([tokens[good], merged]), np.concatenate([word[good], again[of]])
        flat = tokens[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts with a memo of words; the memo is emptied when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.memo: dict[str, bytes] = {}
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self._units(t or "") for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = set().union(*split).difference(self.memo)
        if new:
            self._learn(new)
        return [b"".join(map(self.memo.__getitem__, units)) for units in split]

    def _learn(self, units: set[str]) -> None:
        special = self.vocabulary.special
        self.memo.update((u, special[u].to_bytes(4, "little")) for u in units & special.keys())
        units = units - special.keys()
        single = {u for u in units if u[u[:1] == " " :].isalpha()}
        several = {u: WORDS.findall(u) for u in units - single}
        new = list(single.union(*several.values()).difference(self.memo))
        if new:
            self.memo.update(zip(new, self.vocabulary.encode_words([w.encode() for w in new]), strict=True))
        self.memo.update((u, b"".join(map(self.memo.__getitem__, w))) for u, w in several.items())

    def _units(self, text: str) -> list[str]:
        """Pieces of a text that are encoded alone: special tokens, and words with what follows them.

        Where single blanks separate words, no token of the split pattern crosses the start of a
        blank, so the text is cut there at once and the pattern sees only new pieces.
        """
        if self.marks is not None and self.marks.search(text):
            parts = self.marks.split(text)
            return [u for p in parts for u in ([p] if p in self.vocabulary.special else self._units(p))]
        return WORDS.findall(text) if _RUNS.search(text) else text.replace(" ", "\0 ").split("\0")


_loaded: dict[int, tuple[str, Vocabulary]] = {}


def _vocabulary(text: str) -> Vocabulary:
    """The parsed vocabulary, kept for the life of a Python worker."""
    have = _loaded.get(hash(text))
    if have is None or have[0] != text:
        have = _loaded[hash(text)] = (text, Vocabulary(text))
    return have[1]


def load_vocabulary(docs: DataFrame, path: str | None = None) -> Broadcast:
    """Send a vocabulary file of about a megabyte to all tasks.

    `path` defaults to the byte-level file in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: Broadcast, text: str = "text") -> DataFrame:
    """`docs` with the column `ids`: the token ids of the whole text, 4 little-endian bytes each.

    Special tokens written in a text become their ids. A null text is encoded like an empty one.
    """

    @thrifty
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(vocabulary.value))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])

    packed = pack(docs, text=text)
    schema = f"text string, rest {packed.schema['rest'].dataType.simpleString()}, ids binary"
    return unpack(packed.mapInArrow(run, schema), docs, ("ids",), text=text)


def decode(tokens: DataFrame, vocabulary: Broadcast, ids: str = "ids") -> DataFrame:
    """`tokens` with the column `decoded`: the text of the ids; bytes that are no UTF-8 become U+FFFD."""

    @thrifty
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = read_tokens(json.loads(vocabulary.value)).__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [
                    b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                    for x in part.column("ids").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    packed = pack(tokens, ids=ids)
    schema = f"ids binary, rest {packed.schema['rest'].dataType.simpleString()}, decoded string"
    return unpack(packed.mapInArrow(run, schema), tokens, ("decoded",), ids=ids)


def token_count(ids: str = "ids"):
    """The number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
