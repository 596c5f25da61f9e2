"""Exact k-means over vectors kept in blocks along a Hilbert curve.

Vectors are turned into integers, so sums and distances are exact and a run
always gives the same clusters, however Spark spreads the work. They are sorted
along a Hilbert curve, which keeps near vectors near each other, and cut into
blocks. Each block knows the box that its vectors lie in, their number and their
sums. Distances between a box and the centroids tell which centroids can be
nearest to any vector in it, and only those are compared. A block with one such
centroid is counted as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.common import stored

BLOCK_VECTORS = 1024
CURVE_BITS = 2  # per component: below, within and above one standard deviation around the mean
LARGEST = 2 ** 27  # components beyond this could make a squared distance overflow


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: str = "3:", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Put every vector in the cluster of its nearest centroid.

    Vectors without exactly ``size`` components, or with one that is null or not
    finite, take no part. A component ``x`` counts as the integer ``floor(scale * x)``;
    one beyond 2**27 is an error. The first centroids are the vectors whose ``seed``
    followed by their id has the smallest SHA-256. Each of up to ``rounds`` rounds
    assigns all vectors by squared Euclidean distance (ties go to the smaller number)
    and moves every centroid to the rounded-down mean of its vectors; one without
    vectors stays. Fewer vectors than ``clusters`` make fewer centroids, an empty
    table gives no rows, and repeated rows count each. Other columns are not read.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).
    """
    blocks = hilbert_blocks(whole_vectors(vectors, size, id_col, vector_col), size, scale)
    centroids = _first_centroids(blocks, clusters, size, seed)
    for _ in range(rounds):
        moved = _moved(blocks, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = stored(_assigned(blocks, centroids), "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = [sums.get(i, 0) for i in range(len(centroids))]

    def per_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select("*", per_cluster(inertia, "long").alias("cluster_inertia"),
                           F.lit(sum(inertia)).cast("long").alias("inertia"),
                           per_cluster(digests, "string").alias("centroid_sha256"))


def whole_vectors(vectors: DataFrame, size: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of vectors with ``size`` finite components."""
    chosen = vectors.select(vectors[f"`{id_col}`"].alias("vec_id"), vectors[f"`{vector_col}`"].cast("array<double>").alias("vector"))
    return chosen.where((F.size("vector") == size)
                        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def hilbert_blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Blocks of up to 1024 vectors that follow each other along a Hilbert curve.

    One row per block: ``ids``, ``vectors`` (32-bit integers), ``low`` and ``high``
    (the corners of their box) and ``sums``.
    """
    summary = Summarizer.metrics("mean", "std").summary(array_to_vector("vector"))
    spread = vectors.groupBy(F.lit(True)).agg(summary.alias("s")).first()  # none for an empty table
    mean, deviation = (spread.s.mean.toArray(), spread.s.std.toArray()) if spread else np.zeros((2, size))
    deviation[~(deviation > 0)] = 1
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, size)
            whole = np.floor(values * scale)
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"a component is beyond {LARGEST} after scaling by {scale}")
            cells = np.clip(np.floor((values - mean) / deviation) + 2 ** CURVE_BITS // 2, 0, 2 ** CURVE_BITS - 1)
            keys = hilbert_keys(cells.astype(np.uint8), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(keys), _binary(whole.astype("<i4"))],
                                             ["vec_id", "key", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                values = np.frombuffer(b"".join(part.column(1).to_pylist()), "<i4").reshape(-1, size)
                wide = values.astype(np.int64)
                ids = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([values.tobytes()]), *[pa.array([v.tolist()], pa.list_(pa.int64()))
                                                          for v in (wide.min(0), wide.max(0), wide.sum(0))]],
                    ["ids", "vectors", "low", "high", "sums"])

    placed = stored(vectors.mapInArrow(place, f"vec_id {kind}, key binary, vector binary"), "placed-vectors")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal vectors are spread by their ids and their places in the table.
    order = ["key", "vec_id", "row"]
    return stored(placed.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(parts, *order)
                  .sortWithinPartitions(*order).select("vec_id", "vector")
                  .mapInArrow(cut, f"ids array<{kind}>, vectors binary, low array<long>, high array<long>, "
                                   "sums array<long>"), "vector-blocks")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (numbers of ``bits`` bits) along a Hilbert curve, as bytes that sort by it.

    Each bit, from the highest on, reflects and swaps the axes for the lower ones;
    a Gray code then orders the corners.
    """
    cells = cells.T.copy()
    first = cells[0]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in cells:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (first ^ axis) & lower).astype(np.uint8)
            first ^= np.where(high, lower, swapped).astype(np.uint8)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turns = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        turns ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    cells ^= turns
    return np.packbits(np.concatenate([cells >> bit & 1 for bit in reversed(range(bits))]).T, axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box from ``low`` to ``high``.

    A centroid is out if even the box's nearest point is farther from it than the
    box's farthest point is from another one.
    """
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((nearest ** 2).sum(1) <= (farthest ** 2).sum(1).min())


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each row's nearest centroid, the first of equally near ones, and its squared distance.

    Products of doubles are exact where no sum can exceed 2**53; integers serve beyond.
    """
    largest = max(int(np.abs(values).max()), int(np.abs(centroids).max()))
    if 4 * values.shape[1] * largest ** 2 < 2 ** 53:
        values, centroids = values.astype(np.float64), centroids.astype(np.float64)
        distances = (values ** 2).sum(1)[:, None] - 2 * values @ centroids.T + (centroids ** 2).sum(1)
    else:
        distances = np.stack([((values - c) ** 2).sum(1) for c in centroids], axis=1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _first_centroids(blocks: DataFrame, clusters: int, size: int, seed: str) -> np.ndarray:
    width = 4 * size
    rows = blocks.select(F.posexplode("ids").alias("i", "id"), "vectors").select(
        F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256).alias("draw"),
        F.substring("vectors", F.col("i") * width + 1, F.lit(width)).alias("vector"))
    drawn = rows.orderBy("draw", "vector").limit(clusters).collect()
    return np.array([np.frombuffer(r.vector, "<i4") for r in drawn], np.int64).reshape(-1, size)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of the vectors nearest to it."""
    count, size = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, 1 + size), np.int64)  # the number of vectors and their sums
        for row in _rows(batches):
            near = candidates(np.array(row["low"]), np.array(row["high"]), centroids)
            if len(near) == 1:
                totals[near[0]] += [len(row["ids"]), *row["sums"]]
                continue
            values = _matrix(row["vectors"], size)
            found = near[nearest(values, centroids[near])[0]]
            for cluster in np.unique(found):
                own = values[found == cluster]
                totals[cluster] += np.concatenate([[len(own)], own.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(totals.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "totals"])

    parts = blocks.mapInArrow(total, "cluster int, totals array<long>").select("cluster", F.posexplode("totals").alias("i", "part"))
    sums = np.zeros((count, 1 + size), object)
    for r in parts.groupBy("cluster", "i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        sums[r.cluster, r.i] = int(r.total)
    return np.array([total[1:] // total[0] if total[0] else old for total, old in zip(sums, centroids)],
                    np.int64).reshape(count, size)


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_rows([batch])):
                near = candidates(np.array(row["low"]), np.array(row["high"]), centroids)
                found, distances = nearest(_matrix(row["vectors"], centroids.shape[1]), centroids[near])
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(near[found].astype(np.int32)),
                                                  pa.array(distances)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _matrix(vectors: bytes, size: int) -> np.ndarray:
    return np.frombuffer(vectors, "<i4").reshape(-1, size).astype(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())
