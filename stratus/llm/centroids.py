"""Group vectors around centroids, with bounds that spare most distance computations.

Vectors become whole numbers first, so every distance, sum and centroid is exact and a result does
not depend on how the rows are spread over tasks. The rows are packed into blocks. Each round reads
the blocks, moves vectors to their nearest centroid and writes the blocks anew, with the sums that
give the next centroids. Only those sums reach the driver, and no vector is ever shuffled.

A block remembers, per vector, how far the second-nearest centroid was when all centroids were last
compared, and in which round that was. In a later round that distance has shrunk by no more than the
farthest any other centroid has moved since, from its place then straight to its place now. A vector
that is still nearer to its own centroid stays; all others are compared again in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import new_work_dir
from stratus.llm.columns import pick

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
STEPS = 256  # whole numbers per unit of a component
LARGEST = 1 << 27  # of a component in steps; squared distances then fit 64 bits
_EXACT_FLOAT = 1 << 22  # up to here, squared distances are exact in floating point as well
_MARGIN = 1e-6  # more than the rounding of a bound

_BLOCK = """vec_ids array<long>, vectors binary, cluster binary, second binary, compared binary,
            sums array<long>, counts array<long>, inertia array<long>"""
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, vector): vectors of the right length without null or non-finite components, in whole steps.

    A vector with a component beyond half a million is left out too: its distances exceed 64 bits.
    """
    steps = lambda x: STEPS * x.cast("double")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(steps(x)) < LARGEST))
    return (
        pick(vectors, vec_id=vec_id, embedding=embedding)
        .where((F.size("embedding") == dimensions) & sound)
        .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(steps(x))).alias("vector"))
    )


def first_centroids(whole: DataFrame, k: int = CENTROIDS, seed: str = "2") -> np.ndarray:
    """The vectors whose `seed:id` have the smallest SHA-256 digests, in the order of these."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


class History:
    """The centroids of all rounds, and how far they have moved since each."""

    def __init__(self, rounds: list[np.ndarray]) -> None:
        self.now = rounds[-1]
        self.round = len(rounds) - 1
        moved = [np.sqrt(((self.now - then).astype(float) ** 2).sum(1)) for then in rounds]
        # farthest[t, a]: the farthest that any centroid but a has moved since round t
        self.farthest = np.array([[np.delete(m, a).max(initial=0.0) for a in range(len(m))] for m in moved])


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    v, c = (x.astype(float if peak < _EXACT_FLOAT else np.int64) for x in (vectors, centroids))
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def assign(vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, compared: np.ndarray, history: History) -> tuple[np.ndarray, ...]:
    """Move every vector to its nearest centroid: the new (cluster, second, compared), and its squared distance.

    `second` is the distance of the second-nearest centroid in round `compared`, or -1 where a vector
    has never been compared. Of equally near centroids, the one with the smaller number counts.
    """
    own = ((vectors - history.now[cluster]) ** 2).sum(1)
    bound = second - history.farthest[compared, cluster]
    again = np.flatnonzero((second < 0) | (np.sqrt(own) + _MARGIN >= bound))
    cluster, second, compared = cluster.copy(), second.copy(), compared.copy()
    if len(again):
        far, rows = distances(vectors[again], history.now), np.arange(len(again))
        nearest = far.argmin(1)
        own[again] = far[rows, nearest]
        far[rows, nearest] = np.iinfo(np.int64).max
        cluster[again], second[again], compared[again] = nearest, np.sqrt(far.min(1)), history.round
    return cluster, second, compared, own


def _stored(vectors: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them all; the length tells how many."""
    return vectors.astype("<i2" if np.abs(vectors).max(initial=0) < 1 << 15 else "<i4").tobytes()


def _opened(row: dict) -> tuple[np.ndarray, ...]:
    """(vectors, cluster, second, compared) of a stored block."""
    n = len(row["vec_ids"])
    values = np.frombuffer(row["vectors"], "<i2" if len(row["vectors"]) == 2 * n * DIMENSIONS else "<i4")
    state = (np.frombuffer(row[name], kind) for name, kind in (("cluster", "<i2"), ("second", "<f8"), ("compared", "<i2")))
    return values.reshape(n, -1).astype(np.int64), *state


def _block(vec_ids: pa.Array, vectors: bytes, state: tuple[np.ndarray, ...], *totals: np.ndarray) -> pa.RecordBatch:
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    held = [pa.array([part.tobytes()], pa.binary()) for part in state]
    return pa.RecordBatch.from_arrays(
        [one(vec_ids), pa.array([vectors], pa.binary()), *held, *[one(pa.array(t.reshape(-1).astype(np.int64))) for t in totals]],
        ["vec_ids", "vectors", "cluster", "second", "compared", "sums", "counts", "inertia"],
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each batch of vectors, not yet compared with any centroid."""
    for batch in batches:
        if n := batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            state = np.zeros(n, "<i2"), np.full(n, -1.0, "<f8"), np.zeros(n, "<i2")
            yield _block(batch.column("vec_id"), _stored(vectors), state, *[np.zeros(0)] * 3)


def _round(blocks: DataFrame, history: History) -> DataFrame:
    """The blocks after one assignment, with the sums, counts and squared distances of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(history.now)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("vec_ids", "vectors", "cluster", "second", "compared")}
                held = {name: value.as_py() for name, value in row.items() if name != "vec_ids"}
                vectors, *state = _opened({"vec_ids": row["vec_ids"].values, **held})
                *state, distance = assign(vectors, *state, history)
                inside = [np.flatnonzero(state[0] == a) for a in range(k)]
                totals = (np.array([f(at) for at in inside]) for f in (lambda at: vectors[at].sum(0), len, lambda at: distance[at].sum()))
                yield _block(row["vec_ids"].values, held["vectors"], tuple(state), *totals)

    return blocks.mapInArrow(run, _BLOCK)


def _total(blocks: DataFrame, column: str) -> np.ndarray:
    """Element-wise sum of one list column: one number per cluster, or per cluster and dimension."""
    totals = blocks.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
    return np.array([r.n for r in totals], np.int64)


class _Rounds:
    """A folder of this run that holds the blocks of the latest round only."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.n = spark, new_work_dir(spark, "centroids"), 0

    def store(self, blocks: DataFrame) -> DataFrame:
        """Write the blocks of a round, then remove those of the round before, which they were read from."""
        self.n += 1
        blocks.write.parquet(f"{self.folder}/{self.n}")
        before = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.n - 1}")
        before.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        return self.spark.read.parquet(f"{self.folder}/{self.n}")


def group_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: str = "2", vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every sound vector with its cluster after `rounds` rounds.

    (vec_id, cluster, distance, cluster_inertia, inertia, centroid): the squared distance to the
    centroid, its sum over the cluster and over all vectors, and the centroid itself. Distances are
    in whole steps of 1/256. An empty cluster keeps its centroid. Vectors of another length, or with
    null or non-finite components, are left out; repeated rows count each time. A vector without an
    id is grouped like any other. With fewer than k vectors there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, DIMENSIONS, vec_id, embedding)
    history = [first_centroids(whole, k, seed)]
    if not len(history[0]):
        return spark.createDataFrame([], _RESULT)
    folder = _Rounds(spark)
    blocks = folder.store(whole.mapInArrow(_pack, _BLOCK))
    for _ in range(rounds):
        blocks = folder.store(_round(blocks, History(history)))
        sums, counts = _total(blocks, "sums").reshape(-1, DIMENSIONS), _total(blocks, "counts")[:, None]
        history.append(np.where(counts > 0, sums // np.maximum(counts, 1), history[-1]))
    blocks = folder.store(_round(blocks, History(history)))
    inertia, centroids = _total(blocks, "inertia"), history[-1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(centroids.tolist(), pa.list_(pa.int64()))
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("vec_ids")[i].values
                held = {name: batch.column(name)[i].as_py() for name in ("vectors", "cluster", "second", "compared")}
                found, cluster, _, _ = _opened({"vec_ids": ids, **held})
                distance = ((found - centroids[cluster]) ** 2).sum(1)
                columns = [cluster.astype(np.int32), distance, inertia[cluster], np.full(len(ids), inertia.sum())]
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(c) for c in columns], listed.take(pa.array(cluster))],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"],
                )

    return blocks.mapInArrow(unpack, _RESULT)
