"""Finding the long runs of symbols that occur more than once in a corpus.

Documents are cut into phrases (see ``phrases``). Only small rows of hashes are
shuffled to find the phrases whose content or anchor repeats. Where the whole
content repeats, so does every window in it. Where only the anchor does, the
windows must be compared, and their text is fetched from the documents for one
occurrence of each different content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.common import small_batches, stored, texts
from dockwise.llm.phrases import RunHashes, phrases

Symbols = Callable[[str], np.ndarray]


@dataclass
class Repeats:
    """``whole``: (doc_id, key, start, end), runs known to repeat throughout.
    ``unclear``: (doc_id, key, wanted), the phrases of a document to compare, each
    with its ``anchor``, ``first`` window, number of ``windows``, whether it occurs
    ``once``, and the ``variants`` of its anchor."""

    docs: DataFrame
    whole: DataFrame
    unclear: DataFrame


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with a key, so that rows which share an id but not a text stay apart."""
    return texts(docs, id_col, text_col).withColumn("key", F.xxhash64("doc_id", "text"))


def find_repeats(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> Repeats:
    """Compare the phrases of ``docs`` (see ``keyed_texts``) for windows of ``window`` symbols."""
    small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrases(symbols(text.as_py()), window, gram) for text in batch.column(1)]
            row = np.repeat(np.arange(len(found)), [len(p.first) for p in found])
            joined = [np.concatenate([getattr(p, name) for p in found]) if found else np.empty(0, np.int64)
                      for name in ("anchor", "digest", "first", "windows")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(joined[0].view(np.int64)), pa.array(joined[1].view(np.int64)),
                 batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)),
                 pa.array(joined[2].astype(np.int32)), pa.array(joined[3].astype(np.int32))],
                ["anchor", "digest", "doc_id", "key", "first", "windows"])

    cuts = stored(docs.mapInArrow(cut, f"anchor long, digest long, doc_id {kind}, key long, first int, windows int"),
                  "phrases")
    counted = cuts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"),
                                         F.max("digest").alias("high"))
    # Stored, so that the join shuffles both sides anew and a very frequent anchor can be split over tasks.
    shared = stored(counted.where("n > 1").selectExpr("anchor", "low = high as alike"), "shared-anchors")
    met = stored(cuts.join(shared, "anchor"), "shared-phrases")
    differing = met.where("not alike")
    place = F.struct("doc_id", "key", "first", "windows")
    contents = stored(differing.groupBy("anchor", "digest")
                      .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "contents")
    again = contents.where("n > 1").select("anchor", "digest")
    run = [F.col("doc_id"), F.col("key"), F.col("first").alias("start"),
           (F.col("first") + F.col("windows") + (window - 1)).alias("end")]
    whole = met.where("alike").select(*run).union(differing.join(again, ["anchor", "digest"]).select(*run))
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    wanted = F.struct("anchor", "one.first", "one.windows", (F.col("n") == 1).alias("once"), "variants")
    unclear = (contents.join(variants, "anchor").select("one.doc_id", "one.key", wanted.alias("wanted"))
               .groupBy("doc_id", "key").agg(F.collect_list("wanted").alias("wanted")))
    return Repeats(docs, whole, unclear)


def by_document(docs: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a (doc_id, key) to their documents."""
    rows = rows.withColumnRenamed("doc_id", "of").withColumnRenamed("key", "of_key")
    return docs.join(rows, (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of")), how)


def compare_windows(found: Repeats, symbols: Symbols, window: int, most: int = 0) -> DataFrame:
    """Runs (doc_id, key, start, end) of the unclear phrases whose windows occur in several contents.

    Only phrases whose anchor has more than ``most`` variants are compared. Each
    window is counted by its own 128-bit digest, so no group has to fit in a task.
    """
    fetched = by_document(found.docs, found.unclear.where(F.exists("wanted", lambda w: w["variants"] > most)))
    kind = fetched.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, parts = [], [np.empty((4, 0), np.int64)]
            for i, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
                chosen = [w for w in wanted.as_py() if w["variants"] > most]
                if chosen:
                    held = symbols(text.as_py())
                    starts = np.concatenate([np.arange(w["first"], w["first"] + w["windows"]) for w in chosen])
                    once = np.repeat([w["once"] for w in chosen], [w["windows"] for w in chosen])
                    parts.append(np.stack([RunHashes(held, which).of(starts, starts + window).view(np.int64)
                                           for which in (0, 1)] + [starts, once.astype(np.int64)]))
                    row.append(np.full(len(starts), i))
            a, b, starts, once = np.concatenate(parts, axis=1)
            row = pa.array(np.concatenate(row) if row else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), batch.column(0).take(row), batch.column(1).take(row),
                 pa.array(starts.astype(np.int32)), pa.array(once.astype(bool))],
                ["a", "b", "doc_id", "key", "start", "once"])

    rows = fetched.select("doc_id", "key", "text", "wanted").mapInArrow(
        digests, f"a long, b long, doc_id {kind}, key long, start int, once boolean")
    rows = stored(rows, "windows")
    again = stored(rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b"),
                   "repeated-windows")
    return (rows.where("once").join(again, ["a", "b"])
            .select("doc_id", "key", "start", (F.col("start") + window).alias("end")))


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents with all their ``runs`` (a list of start and end), null where there are none."""
    listed = runs.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return by_document(docs, listed, "left").select("doc_id", "text", "runs")


def covered(length: int, runs: pa.Scalar) -> np.ndarray:
    """Which of ``length`` symbols the runs cover."""
    if not runs.is_valid:
        return np.zeros(length, bool)
    edges = runs.values
    change = (np.bincount(edges.field(0).to_numpy(), minlength=length + 1)
              - np.bincount(edges.field(1).to_numpy(), minlength=length + 1))
    return np.cumsum(change[:length]) > 0
