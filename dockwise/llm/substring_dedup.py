"""Removing word passages that the corpus holds more than once, by seed and extend.

Winnowed word n-grams are the seeds. Where a seed occurs in several places, the
text around it is extended to both sides, up to every window of the threshold
length that the seed anchors, and windows found elsewhere are matches. The words
under them are the maximal repeats over the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from dockwise.llm.repeats import compare_windows, covered, find_repeats, keyed_texts, with_runs

WINDOW_WORDS = 35
SEED_WORDS = 8


def word_symbols(text: str) -> np.ndarray:
    """Hashes of the words between ASCII white space."""
    words = text.encode().split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in a run of ``window`` words that also starts elsewhere.

    All occurrences go, the first one too, within a document or across several;
    runs are judged on the input. Returns ``doc_id``, ``kept_text`` (words joined
    by one space), ``n_words``, ``n_removed`` and ``kept_sha256``, one row per
    input row. Null texts have no words. Repeated rows repeat each other's
    passages. Other columns of ``docs`` are not read.
    """
    docs = keyed_texts(docs, id_col, text_col)
    found = find_repeats(docs, word_symbols, window, seed)
    matches = compare_windows(found, word_symbols, window)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                gone = covered(len(words), runs)
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone)] if gone.any() else words)
                rows.append((kept.decode(), len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([row[i] for row in rows], t)
                       for i, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "kept_text", "n_words", "n_removed", "kept_sha256"])

    return with_runs(docs, found.whole.union(matches)).mapInArrow(
        keep, f"doc_id {kind}, kept_text string, n_words long, n_removed long, kept_sha256 string")
