"""The corpus operators applied to the stored tables of a folder.

Each function takes a session and the folder holding ``documents``, ``labels``,
``pages``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm import (balanced_packing, chat, clustering, exact_dedup, mixing, neighbours, packing, quality,
                          simhash, substring_dedup, suffix_dedup, url_filter)
from dockwise.llm.common import table

SHINGLE_WORDS = 4
MARK_DISTANCE = 4
GOOD_SCORE = 0.3
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the smallest id among its equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MARK_DISTANCE)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from their text and loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (of the text that is
    trained on) and ``formatted_chars``.
    """
    kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
             "formatted_chars": pa.int64()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, *arrays in zip(*(batch.column(c) for c in ("formatted", "starts", "ends", "loss_mask"))):
                text = text.as_py()
                starts, ends, mask = (np.array(a.values.to_numpy(zero_copy_only=False)) for a in arrays)
                turns = chat.parse(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = chat.masked_text(text, starts, ends, mask)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *kinds])

    return chat.format_conversations(turns).mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                "loss_chars long, loss_sha256 string, formatted_chars long")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    return suffix_dedup.remove_repeated_strings(table(spark, folder, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word passages that occur elsewhere."""
    return substring_dedup.remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every document in a mix that lifts small sources."""
    return (mixing.mix_sources(table(spark, folder, "documents"))
            .select("doc_id", "source", "source_block", "slot", "target_weight"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: those whose id's CRC-32 is a multiple of five."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a classifier fitted without the held-out labels."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels").where(~held_out()))
    return (quality.score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def balanced_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens and similar cost."""
    return balanced_packing.balanced_sequences(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of 64 components in eight clusters."""
    return clustering.cluster_vectors(table(spark, folder, "embeddings"))
