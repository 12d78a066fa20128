"""Group near copies: filled similarity sketches, banding, and exact checks on full shingle sets.

Texts with equal shingle sets form one class and count once from there on. Every class gets a
sketch whose coordinates agree between two sets about as often as the sets overlap; equal runs
of coordinates (bands) bring candidates together. Instead of all pairs of a bucket, each member
is compared with the bucket's hub, the member that shares the most buckets with others. Hubs of
a large group of near copies are close to all of them, so this joins nearly everything. Then
the members of a bucket that are still in different components are compared with each other
inside a task, which returns links only. So no link that a bucket holds is lost.

Sets are compared in tiles: a tile holds the pairs between two hash classes of texts, and each
set is sent to a tile once, however many pairs it has there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.llm.columns import broadcast_few, pack, pick, unpack
from stratus.llm.components import connect
from stratus.llm.thrift import thrifty
from stratus.sources.store import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS, BAND_ROWS = 32, 5  # a pair at 85 % shares no band with a probability below 1e-8, one at 80 % with 3e-6
TILE_MEMBERS = 1024
TILE_BYTES = 32 << 20

_SPACES = hashing.word_table(hashing.SPACE_BYTES)
_SLAB_BYTES = 4 << 20


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes per text end to end, offsets). A shorter text is one shingle."""
    words, offsets = hashing.hashed_words(column, _SPACES, fold_case=True)
    counts = np.diff(offsets)
    first, keys = hashing.window_hashes(words, offsets, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    sums = hashing.prefix_sums(words)
    keys = np.concatenate([keys, hashing.slice_hashes(sums, offsets[short], offsets[short + 1])])
    text = np.concatenate([np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0)), short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(counts)))])


def sketches(keys: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of `size` coordinates per non-empty set.

    In each round every element falls into a hashed bin, and a bin keeps the least value of the
    first round that reached it. After `size` rounds, round size + k puts all elements into bin
    k, so every coordinate fills. Most sets are full after two or three rounds.
    """
    out = np.full((len(offsets) - 1, size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for turn in range(2 * size):
        if not len(keys):
            break
        h = hashing.mix(keys ^ hashing.mix(np.array([turn + 1], np.uint64)))
        bins = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, row * size + bins, np.uint64(turn << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_ = (out == np.iinfo(np.uint64).max).any(axis=1)[row]
        keys, row = keys[open_], row[open_]
    return out


def _signatures(width: int, bands: int, band_rows: int):
    @thrifty
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, offsets in hashing.slabs(batch.column("text"), _SLAB_BYTES):
                part = batch.slice(at, len(offsets) - 1)
                keys, offsets = shingle_sets(part.column("text"), width)
                sizes = np.diff(offsets)
                values = sketches(keys, offsets, bands * band_rows) + np.arange(bands * band_rows, dtype=np.uint64)
                starts = np.arange(0, values.size, band_rows)
                hashes = hashing.slice_hashes(hashing.prefix_sums(hashing.mix(values.reshape(-1))), starts, starts + band_rows)
                raw = keys.tobytes()
                nodes = [hashlib.md5(raw[8 * a : 8 * b]).digest() if b > a else None for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row_key"),
                        pa.array(sizes),
                        pa.array(nodes, pa.binary()),
                        pa.FixedSizeListArray.from_arrays(pa.array(hashes.view(np.int64)), bands).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "row_key", "n_shingles", "node", "bands"],
                )

    return run


def _sets(width: int):
    @thrifty
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, offsets in hashing.slabs(batch.column("text"), _SLAB_BYTES):
                keys, offsets = shingle_sets(batch.column("text").slice(at, len(offsets) - 1), width)
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(offsets) - 1), sets], ["node", "shingles"])

    return run


def group_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, group_key): one row per document.

    Two documents are linked if their sets of `width`-word shingles overlap in at least `percent`
    of their union, A to Z lowered. `component_id` is the smallest id reachable over links. A
    text without words has no shingles and is linked with nothing. A repeated row is a copy of
    itself. A component whose documents all lack an id has a null `component_id`. `row_key`
    hashes the id and the text, to join rows back; `group_key` names the component and is null
    for a text without words.
    """
    texts = pick(docs, doc_id=doc_id, text=text).withColumn("row_key", F.xxhash64("doc_id", "text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(
        _signatures(width, bands, band_rows), f"doc_id {id_type}, row_key long, n_shingles long, node binary, bands array<long>"
    ).transform(materialize)
    classes = (
        signed.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("bands").alias("bands"))
    )
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band").transform(materialize)
    popular = shared.groupBy("node").agg(F.sum("n").alias("popularity"))
    chosen = classes.join(popular, "node", "left_semi").select("node", "row_key")
    sets = (
        texts.join(broadcast_few(chosen), "row_key")
        .select("node", "text")
        .mapInArrow(_sets(width), "node binary, shingles array<long>")
        .dropDuplicates(["node"])
        .transform(materialize)
    )
    buckets = shared.select("band", "node").join(popular, "node")
    compare = _comparison(sets, percent)
    links = compare(_with_hubs(buckets)).transform(materialize)
    roots = connect(links.unionByName(_links_across(buckets, connect(links), sets, percent)).transform(materialize))
    placed = classes.select("node", "least_id").join(roots, "node", "left").withColumn("group_key", F.coalesce("root", "node"))
    least = placed.groupBy("group_key").agg(F.min("least_id").alias("component_id"))
    found = placed.select("node", "group_key").join(least, "group_key")
    return signed.join(found, "node", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "group_key",
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of `docs` without near copies: of each group the row with the smallest id stays.

    Texts are near copies if their shingle sets overlap in at least `percent` of their union.
    Rows without an id come last, equal rows are one, and texts without words all stay.
    """
    groups = group_near_copies(docs, doc_id, text, percent=percent)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).row_key
    chosen = groups.where("group_key IS NOT NULL").groupBy("group_key").agg(best.alias("row_key"))
    copies = groups.groupBy("row_key").agg(F.count("*").alias("n"), F.first("group_key").isNull().alias("wordless"))
    wanted = copies.join(chosen.select("row_key", F.lit(True).alias("best")), "row_key", "left").where("wordless OR best")
    wanted = wanted.select("row_key", (~F.col("wordless") & (F.col("n") > 1)).alias("repeated")).transform(materialize)
    packed = pack(docs, doc_id=doc_id, text=text).withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = packed.join(broadcast_few(wanted), "row_key")
    kept = found.where("NOT repeated").unionByName(found.where("repeated").dropDuplicates(["row_key"]))
    return unpack(kept, docs, doc_id=doc_id, text=text)


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Each bucket member paired with the bucket's hub, every pair once as (a, b) with a < b."""
    hubs = buckets.groupBy("band").agg(F.max(F.struct("popularity", "node")).node.alias("hub"))
    pairs = buckets.join(hubs, "band").where("node <> hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _links_across(buckets: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members that are still in different components.

    A task gets the members' sets and returns links only. A bucket of more than TILE_MEMBERS is
    cut into parts, and each pair of parts is a task of its own.
    """
    placed = buckets.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    torn = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    torn = torn.where("low <> high").select("band", F.ceil(F.col("n") / TILE_MEMBERS).alias("parts"))
    split = placed.join(torn, "band").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    tiled = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiled = tiled.select("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "root")

    def search(table: pa.Table) -> pa.Table:
        part, nodes = table["part"].to_numpy(), table["node"].to_pylist()
        _, root = np.unique(np.array([r.hex() for r in table["root"].to_pylist()]), return_inverse=True)
        lists = table["shingles"].combine_chunks()
        ends = lists.offsets.to_numpy()
        _, codes = np.unique(lists.values.to_numpy()[ends[0] : ends[-1]], return_inverse=True)
        ends = ends - ends[0]
        sizes, mark = np.diff(ends), np.zeros(int(codes.max(initial=0)) + 1, bool)
        low, high = int(part.min()), int(part.max())
        found: list[tuple[bytes, bytes]] = []
        for k in np.flatnonzero(part == low).tolist():
            own = codes[ends[k] : ends[k + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[codes], ends[:-1], dtype=np.int64)
            mark[own] = False
            similar = (100 * common >= percent * (sizes + sizes[k] - common)) & (root != root[k]) & (part == high)
            found += [(nodes[k], nodes[m]) for m in np.flatnonzero(similar).tolist()]
        return pa.table([pa.array([x[side] for x in found], pa.binary()) for side in (0, 1)], names=["a", "b"])

    return tiled.join(sets, "node").groupBy("band", "i", "j").applyInArrow(search, "a binary, b binary").distinct()


def _comparison(sets: DataFrame, percent: int):
    """A function that keeps the pairs whose full sets are similar enough."""
    total = sets.select(F.sum(8 * F.size("shingles"))).first()[0] or 0
    side = max(1, -(-total // TILE_BYTES))

    def judge(pairs: pa.Table, members: pa.Table) -> pa.Table:
        place = {node: k for k, node in enumerate(members["node"].to_pylist())}
        lists = members["shingles"].combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        found = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            i, j = place[a], place[b]
            x, y = values[ends[i] : ends[i + 1]], values[ends[j] : ends[j + 1]]
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                found.append(False)
                continue
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            found.append(100 * common >= percent * (len(both) - common))
        return pairs.filter(pa.array(found, pa.bool_())).select(["a", "b"])

    def compare(pairs: DataFrame) -> DataFrame:
        hashed = lambda name: F.pmod(F.xxhash64(name), F.lit(side))
        tiled = pairs.withColumn("tile", hashed("a") * side + hashed("b"))
        needed = tiled.select(F.col("tile").alias("place"), F.explode(F.array("a", "b")).alias("node"))
        needed = needed.distinct().join(sets, "node")
        return tiled.groupBy("tile").cogroup(needed.groupBy("place")).applyInArrow(judge, "a binary, b binary")

    return compare
