"""Removing byte strings that the corpus holds more than once, with suffix arrays.

The suffixes to sort are first narrowed down: a repeated string has an anchor
that repeats as well, and texts around an anchor that are equal throughout need
one name, not one suffix each. The different texts around an anchor are brought
together, their suffixes sorted by the difference-cover algorithm, and the
prefixes of neighbours compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.phrases import RunHashes, mixed
from dockwise.llm.repeats import (Repeats, by_document, compare_windows, covered, find_repeats, keyed_texts,
                                  with_runs)
from dockwise.llm.suffix_array import suffix_array

WINDOW_BYTES = 400
CHUNK_BYTES = 1_000_000
MOST_VARIANTS = 1000
_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_symbols(text: str) -> np.ndarray:
    """A random-looking number for each UTF-8 byte."""
    return _CODES[np.frombuffer(text.encode(), np.uint8)]


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Drop every byte that lies in a string of ``window`` bytes that also starts elsewhere.

    All occurrences go, the first one too, within a document or across several;
    strings are judged on the input. Returns ``doc_id``, ``kept`` (the remaining
    bytes; a character may be cut), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``, one row per input row. Null texts
    are empty. Repeated rows repeat each other. Other columns are not read.

    An anchor with more than ``MOST_VARIANTS`` different texts around it is too
    much for one suffix array; its windows are counted by digest instead.
    """
    docs = keyed_texts(docs, id_col, text_col)
    found = find_repeats(docs, byte_symbols, window, window // 2)
    matches = sorted_suffixes(found, window).union(compare_windows(found, byte_symbols, window, MOST_VARIANTS))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                gone = covered(len(data), runs)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((kept, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([row[i] for row in rows], t) for i, t in enumerate(kinds)]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_runs(docs, found.whole.union(matches)).mapInArrow(
        keep, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def sorted_suffixes(found: Repeats, window: int) -> DataFrame:
    """Runs (doc_id, key, start, end) whose windows equal a neighbour's prefix in a suffix array."""
    kind = found.docs.schema["doc_id"].dataType.simpleString()
    few = F.filter("wanted", lambda w: w["variants"] <= MOST_VARIANTS)
    data = F.encode("text", "utf-8")
    parts = (by_document(found.docs, found.unclear)
             .select("doc_id", "key", F.inline(F.transform(few, lambda w: F.struct(
                 *[w[c].alias(c) for c in ("anchor", "first", "windows", "once")],
                 F.substring(data, w["first"] + 1, w["windows"] + (window - 1)).alias("part"))))))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            anchors = held["anchor"].to_numpy()
            sizes = np.cumsum(held["windows"].to_numpy() + window)
            done = 0
            while len(held) and sizes[-1] - (sizes[done - 1] if done else 0) > CHUNK_BYTES:
                end = int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + CHUNK_BYTES))
                cut = int(np.searchsorted(anchors, anchors[end]))  # whole anchors only
                cut = cut if cut > done else int(np.searchsorted(anchors, anchors[end], "right"))
                if cut >= len(held):  # the last anchor may go on
                    break
                yield repeated_runs(held.slice(done, cut - done), window)
                done = cut
            held = held.slice(done)
        if held is not None and len(held):
            yield repeated_runs(held, window)

    return (parts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(match, f"doc_id {kind}, key long, start int, end int"))


def repeated_runs(parts: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of the texts that occur ``once`` where a window also starts in another text."""
    data = [np.frombuffer(x, np.uint8).astype(np.int64) + 2 for x in parts["part"].to_pylist()]
    symbols = np.concatenate([y for x in data for y in (x, [1])])
    windows = parts["windows"].to_numpy()
    begins = np.cumsum([0] + [len(x) + 1 for x in data[:-1]])
    owner = np.full(len(symbols), -1)
    for i, (at, n) in enumerate(zip(begins.tolist(), windows.tolist())):
        owner[at:at + n] = i  # only these suffixes begin with a whole window
    order = suffix_array(symbols)
    order = order[owner[order] >= 0]
    codes = _CODES[np.maximum(symbols - 2, 0)]
    same = np.ones(max(len(order) - 1, 0), bool)
    for which in (0, 1):
        prefix = RunHashes(codes, which).of(order, order + window)
        same &= prefix[1:] == prefix[:-1]
    again = np.zeros(len(symbols), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    again &= np.append(parts["once"].to_numpy(zero_copy_only=False), False)[owner]
    change = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    row = owner[starts]
    shift = parts["first"].to_numpy()[row] - begins[row]
    row_ids = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [parts["doc_id"].combine_chunks().take(row_ids), parts["key"].combine_chunks().take(row_ids),
         pa.array((starts + shift).astype(np.int32)), pa.array((ends + shift + window - 1).astype(np.int32))],
        ["doc_id", "key", "start", "end"])
