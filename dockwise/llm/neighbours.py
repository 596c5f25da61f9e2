"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and rotated so that the signs of their coordinates keep as
much of their geometry as possible (iterative quantization on a bounded
sample). A code is split into substrings, and rows are indexed by each of them.
Two codes within ``radius`` bits agree on some substring up to ``radius //
substrings`` bits, so probing those values finds every code within the radius.
The codes found are ranked by their exact distance.

Rows and queries meet in a grid of blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.llm.common import stored

SAMPLE_ROWS = 8_000
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
WORD = 8  # bits of a substring


@dataclass
class HashCodes:
    """``mean`` and ``rotation`` of the codes, and the bit ``radius`` that held the sample's neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Sign bits packed into substrings of eight bits, one row per vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, bits: int = 64, rounds: int = 30, kept: float = 0.98) -> HashCodes:
    """Learn the rotation, and the radius that holds a share ``kept`` of the k nearest neighbours in the sample."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:bits].T
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    learned = HashCodes(mean, axes @ turn, 0)
    codes, asked = learned.codes(sample), np.arange(min(len(sample), 200))
    far = squared_distances(sample[asked], sample)
    far[asked, asked] = np.inf
    near = np.argsort(far, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    apart = np.bitwise_count(codes[asked][:, None] ^ codes[near]).sum(axis=2)
    learned.radius = int(np.quantile(apart, kept, method="higher"))
    return learned


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class SubstringIndex:
    """Rows of a block by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange((1 << WORD) + 1)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        values = np.arange(1 << WORD, dtype=np.uint8)
        found = np.zeros(len(self.codes), bool)
        for i, part in enumerate(code):
            for value in values[np.bitwise_count(values ^ part) <= radius // len(code)].tolist():
                found[self.order[self.starts[i, value]:self.starts[i, value + 1], i]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Find the ``k`` nearest of ``vectors`` for each row of ``queries``, itself left out.

    Nearness is the Euclidean distance in double precision; ties go to the
    smaller id. Codes and radius are learned on ``sample_rows`` vectors; all
    vectors are indexed. A block that holds fewer than ``k`` codes within the
    radius is searched with a wider one, so a query gets ``k`` rows whenever
    there are as many.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance. Null ids, and vectors that are null, zero, hold null or non-finite
    numbers or have another length than most, take no part. Queries that repeat
    an id are answered once. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    most = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if most is None:
        kind = rows.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    rows, asked = (x.where(F.size("v") == most["n"]) for x in (rows, asked))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    same = Window.partitionBy("v").orderBy("id")
    rows = stored(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"),
                  "vectors")
    asked = stored(asked.dropDuplicates(["id"]), "queries")
    sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).select("v").toArrow()
    learned = spark.sparkContext.broadcast(learn_codes(_matrix(sample["v"]), k))
    across, down = -(-rows.count() // BLOCK_ROWS), max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        return search_block(held, wanted, learned.value, k)

    kind = rows.schema["id"].dataType.simpleString()
    found = (dealt(rows, "x", across, "y", down).groupBy("x", "y")
             .cogroup(dealt(asked, "y", down, "x", across).groupBy("x", "y"))
             .applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (frame.select(frame[f"`{id_col}`"].alias("id"), frame[f"`{vector_col}`"].cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~odd)
            .where(F.exists("v", lambda x: x != 0)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_block(held: pa.Table, wanted: pa.Table, learned: HashCodes, k: int) -> pa.Table:
    """The nearest rows of ``held`` for each row of ``wanted`` (both ``id`` and ``v``)."""
    ids, queries, rows, scores = held["id"].combine_chunks(), [], [], []
    if len(held) and len(wanted):
        vectors, asked = _matrix(held["v"]), _matrix(wanted["v"])
        index, order = SubstringIndex(learned.codes(vectors)), np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False)))
        codes, own = learned.codes(asked), ids.to_pylist()
        place = {x: i for i, x in enumerate(own)}
        for q, query in enumerate(wanted["id"].to_pylist()):
            itself, radius = place.get(query), learned.radius
            while True:
                near = index.within(codes[q], radius)
                near = near[near != itself] if itself is not None else near
                if len(near) >= k or radius >= 8 * codes.shape[1]:
                    break
                radius += 2 * codes.shape[1]
            apart = np.sqrt(((vectors[near] - asked[q]) ** 2).sum(axis=1))
            best = np.lexsort([order[near], apart])[:k]
            queries += [q] * len(best)
            rows += near[best].tolist()
            scores += apart[best].tolist()
    return pa.table({"query_id": wanted["id"].combine_chunks().take(pa.array(queries, pa.int64())),
                     "vec_id": ids.take(pa.array(rows, pa.int64())), "score": pa.array(scores, pa.float64())})
