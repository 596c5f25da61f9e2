"""Exact duplicates of whole texts, with frequent texts handled apart.

A text that makes up a large part of the corpus would send all its rows to one
task if digests were simply shuffled. Each partition therefore keeps a bounded
Misra-Gries summary of its most frequent digests. The merged candidates are
counted exactly and the confirmed ones are broadcast, so their rows are decided
where they lie. Only the remaining digests, none of which can be frequent, are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.llm.common import SPACE, not_null, stored

COUNTERS = 1000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """Tell for every document which row of its equal texts stays.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; null counts as empty. Of equal texts the smallest id
    stays. ``counters`` bounds each summary and the broadcast table: a text held
    by more than one in ``counters`` rows is always found.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (hex), one row per input row. Rows that repeat an id are
    copies of one document and share its verdict. A null id stays only if every
    equal text has a null id. Other columns of ``docs`` are not used.
    """
    digest = F.unhex(F.sha2(F.regexp_replace(not_null(docs[f"`{text_col}`"]), SPACE, " "), 256))
    digests = stored(docs.select(docs[f"`{id_col}`"].alias("doc_id"), digest.alias("digest")), "digests")
    frequent = F.broadcast(frequent_digests(digests, counters))
    winners = (digests.join(frequent, "digest").groupBy("digest")
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = F.broadcast(stored(winners.where("group_size > 1"), "frequent-texts"))
    same = Window.partitionBy("digest")
    rest = (digests.join(winners, "digest", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(same))
            .withColumn("group_size", F.count(F.lit(1)).over(same)))
    return (digests.join(winners, "digest").select(rest.columns).union(rest)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them every one that more than
    ``1 / (counters + 1)`` of the rows hold."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for found in batch.column(0).value_counts().to_pylist():
                held[found["values"]] = held.get(found["values"], 0) + found["counts"]
            held = _reduced(held, counters)
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()),
                                          pa.array(held.values(), pa.int64())], ["digest", "n"])

    merged = (digests.select("digest").mapInArrow(summarize, "digest binary, n long")
              .groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters + 1))
    least = Window.orderBy(F.desc("n"), "digest")  # over the few rows just limited
    return (merged.withColumn("place", F.row_number().over(least))
            .withColumn("surplus", F.max(F.when(F.col("place") > counters, F.col("n"))).over(Window.partitionBy()))
            .where("n > coalesce(surplus, 0)").select("digest"))


def _reduced(held: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """Misra-Gries step: lower all counts by the largest one that doesn't fit."""
    if len(held) <= counters:
        return held
    surplus = sorted(held.values(), reverse=True)[counters]
    return {key: n - surplus for key, n in held.items() if n > surplus}
