"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``max_distance`` bits agree on at least three of
``max_distance + 3`` bit blocks. Fingerprints that share three blocks meet in
one bucket, where a table of Hamming distances to fixed reference fingerprints
(pivots) discards pairs: by the triangle inequality, a pair whose distances to
any pivot differ by more than ``max_distance`` is further apart than that. The
survivors are compared bit by bit. Buckets with very many fingerprints are
split into a grid of tiles, so that no task holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockwise.llm.common import small_batches, stored, texts
from dockwise.llm.components import connected_components

SHARED_BLOCKS = 3
TILE_ROWS = 4096
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def near_duplicates(docs: DataFrame, ngram: int, max_distance: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached, one row per input row. Null and empty
    texts have fingerprint zero and link like any other. Null ids are grouped,
    but never name a group that has another id. Repeated rows get equal results,
    and other columns of ``docs`` are not used.
    """
    marked = stored(fingerprints(texts(docs, id_col, text_col), ngram), "fingerprints")
    firsts = marked.groupBy("mark").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked_marks(firsts.select("mark"), max_distance))
    grouped = (firsts.join(roots, firsts["mark"] == roots["node"], "left")
               .select("mark", "first", F.coalesce("root", "mark").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(grouped.join(least, "root").select("mark", "component_id"), "mark")
            .select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"))


def fingerprints(docs: DataFrame, ngram: int) -> DataFrame:
    """``doc_id`` and ``mark``, the fingerprint as a signed 64-bit number."""
    small_batches(docs.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(text.as_py(), ngram) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    return docs.mapInArrow(mark, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long")


def fingerprint(text: str, ngram: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word n-grams, repeats included.

    A-Z are lower-cased. A text of fewer words is one n-gram; no word gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    begins = (ends - lengths).tolist()
    ends = ends[min(ngram, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[i:j], 42) for i, j in zip(begins, ends)), np.uint64, len(ends))
    ones = np.empty((8, 8), np.int64)  # [byte, bit]
    runs = np.arange(0, len(hashes), 255)  # so many ones fit in a byte
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, runs)
        ones[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    bits = ones.reshape(64) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def linked_marks(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``mark`` values within
    ``max_distance`` bits, directly or over others."""
    keys = marks.select("mark", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(block_masks(max_distance + SHARED_BLOCKS))])).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    tile = F.pmod(F.xxhash64("mark"), tiles).cast("int")
    cells = (keys.join(shared, "bucket").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("mark", F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell")))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long"))


def block_masks(blocks: int) -> list[int]:
    """Signed 64-bit masks of all choices of ``SHARED_BLOCKS`` among ``blocks`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each cell; rows come sorted by cell."""
    marks, cells = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        marks = np.concatenate([marks, batch.column(0).to_numpy().view(np.uint64)])
        cells = np.concatenate([cells, batch.column(1).to_numpy()])
        whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
        yield _link_table(marks[:whole], cells[:whole], max_distance)
        marks, cells = marks[whole:], cells[whole:]
    yield _link_table(marks, cells, max_distance)


def _link_table(marks: np.ndarray, cells: np.ndarray, max_distance: int) -> pa.RecordBatch:
    a, b = cell_links(marks, cells, max_distance)
    return pa.RecordBatch.from_arrays([pa.array(marks[a].view(np.int64)), pa.array(marks[b].view(np.int64))],
                                      ["a", "b"])


def cell_links(marks: np.ndarray, cells: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect, as a forest, all rows of a cell within ``max_distance`` bits."""
    table = np.bitwise_count(marks[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(marks))
    found: list[tuple[int, int]] = []
    left, step = np.arange(len(marks)), 1
    while True:
        left = left[left + step < len(marks)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        i = left[group[left] != group[left + step]]
        for column in table.T:
            i = i[np.abs(column[i] - column[i + step]) <= max_distance]
        i = i[np.bitwise_count(marks[i] ^ marks[i + step]) <= max_distance]
        for x in i.tolist():
            a, b = _root(group, x), _root(group, x + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((x, x + step))
        if len(i):
            while (flat := group[group]).tobytes() != group.tobytes():
                group = flat
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = group[i]
    return i
