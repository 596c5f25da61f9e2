"""Packing tokenized documents into training sequences with little padding.

Every partition packs its pieces best-fit decreasing. Lower bounds from dual
feasible functions tell whether a partition could need fewer sequences, and the
total length tells it for the whole corpus. While it could, groups of partitions
pool the pieces of their least filled sequences and pack those again, so a task
only ever holds one partition's pieces or a bounded number of sequences.

Partitions hold pieces at random, or consecutive stretches of them where the
documents have an order that the sequences should follow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat
from operator import is_
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwise.llm.common import not_null, small_batches, stored, texts
from dockwise.operators.positions import ordered_positions

LENGTH = 4096
END_ID = 1
PARTITION_PIECES = 4096
FAN_IN = 4
POOLED_SEQUENCES = 64


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, encoded on first use.

    The tokenizer drops white space, never joins characters across it and marks
    the token that ends a run of letters, so a text's ids are those of its words
    in a row. At most about ``limit`` words are held.
    """

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __missing__(self, word: bytes) -> bytes:
        base = _base(word)
        ids = self[word] = self._encode(word.decode()) if base == word else self[base] + self[word[-1:]]
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Encode the new words made of letters only, many in one call."""
        if len(self) >= self.limit:
            self.clear()
        new = [w for w in set(map(_base, words)).difference(self) if w.decode().isalpha()]
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            ids = self._encode(b" ".join(part).decode())
            stops = (np.flatnonzero(self.ends[np.frombuffer(ids, "<u4")]) + 1) * 4
            if len(stops) == len(part):  # else some letter is lower-cased to more than letters
                stops = stops.tolist()
                self.update(zip(part, (ids[i:j] for i, j in zip([0, *stops], stops))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts. One that may hold special tokens, whose case matters, is encoded as it is."""
        split = [None if "<|" in text else text.encode().lower().split() for text in texts]
        known = [list(map(self.get, words or ())) for words in split]
        self.learn({w for words, ids in zip(split, known) if None in ids
                    for w in compress(words, map(is_, ids, repeat(None)))})
        for text, words, ids in zip(texts, split, known):
            if words is None:
                yield self._encode(text)
            else:
                yield b"".join([self[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)


def _base(word: bytes) -> bytes:
    """The word without a full stop or comma after a letter, with which it never shares a token."""
    return word[:-1] if word[-1:] in b".," and word[-2:-1].isalpha() else word


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH,
                 end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Encode whole documents, end each with ``end_id`` and cut those over ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``; with ``keep_ids`` also ``ids``, the ids as
    little-endian 32-bit numbers.
    """
    small_batches(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, width = np.array([end_id], "<u4").tobytes(), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(path)
        for batch in batches:
            rows, parts = [], []
            for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((i, piece, at // 4, len(part) // 4, crc32(part)))
                    if keep_ids:
                        parts.append(part)
            table = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(table[0])), pa.array(table[1].astype(np.int32)),
                       *map(pa.array, table[2:])]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * keep_ids, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH,
                   end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
                   order_col: str | None = None) -> DataFrame:
    """Place every document's pieces in sequences of at most ``length`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``,
    the piece's place there; offsets of a sequence leave no gap. Null and empty
    texts are one end token. Repeated rows are packed once each. Other columns of
    ``docs`` are not read.

    With ``order_col``, documents near each other in that order share sequences,
    and reading the sequences by their id follows it.
    """
    if order_col is None:
        pieces = token_pieces(texts(docs, id_col, text_col), tokenizer_file, length, end_id)
        return pack_pieces(stored(pieces, "pieces"), length)
    turn = F.struct(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{order_col}`"].alias("turn"))
    pieces = stored(token_pieces(docs.select(turn.alias("doc_id"), not_null(docs[f"`{text_col}`"]).alias("text")),
                                 tokenizer_file, length, end_id), "pieces")
    order = ["turn", F.xxhash64("doc_id"), "doc_id", "start", "ids_crc32"]
    placed = ordered_positions(pieces.select("doc_id.*", *pieces.columns[1:]), order, "place").drop("turn")
    return pack_pieces(placed, length, "place").drop("place")


def pack_pieces(pieces: DataFrame, length: int = LENGTH, place_col: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``length``.

    ``place_col`` numbers the pieces from 0 in an order to follow. A sequence's id
    is then the place of its longest piece.
    """
    total = pieces.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("tokens")).first()
    parts, level = max(1, -(-total["n"] // PARTITION_PIECES)), 0
    least = -(-(total["tokens"] or 0) // length)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", part long, sequence_id long, offset long, pooled boolean"
    dice = [c for c in pieces.columns if c != "ids"]
    part = F.floor(F.col(place_col) / PARTITION_PIECES) if place_col else F.pmod(F.xxhash64(*dice), F.lit(parts))
    packed = stored(_packed(pieces.withColumn("part", part).withColumn("sequence_id", F.lit(None).cast("long")),
                            schema, length, 0, place_col), "packed")
    done = []
    while parts > 1 and packed.select("sequence_id").distinct().count() + sum(n for _, n in done) > least:
        level += 1
        parts = -(-parts // FAN_IN)
        settled = packed.where("not pooled")
        done.append((settled, settled.select("sequence_id").distinct().count()))
        again = (packed.where("pooled").drop("offset", "pooled")
                 .withColumn("part", F.floor(F.col("part") / FAN_IN)))
        packed = stored(_packed(again, schema, length, level, place_col), "packed")
    for settled, _ in done:
        packed = packed.union(settled)
    return packed.drop("part", "pooled")


def _packed(pieces: DataFrame, schema: str, length: int, level: int, place_col: str | None) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(", ")]

    def pack(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        part = table["part"][0].as_py()
        bins, offsets, fills = best_fit_decreasing(sizes, length)
        before = table["sequence_id"].to_numpy() if not table["sequence_id"].null_count else None
        if before is not None and len(np.unique(before)) <= len(fills):  # packing again gained nothing
            _, bins = np.unique(before, return_inverse=True)
            fills, offsets = np.bincount(bins, sizes).astype(np.int64), _offsets(bins, sizes)
        certified = len(fills) == lower_bound(sizes, length)
        spare = POOLED_SEQUENCES // 8 if certified else POOLED_SEQUENCES
        pooled = np.zeros(len(fills), bool)
        pooled[np.argsort(fills, kind="stable")[:spare]] = True
        pooled &= fills < length
        ids = (level << 56) + (part << 20) + bins
        if place_col:
            ids = _longest_places(bins, sizes, table[place_col].to_numpy())[bins]
        new = {"sequence_id": pa.array(ids.astype(np.int64)), "offset": pa.array(offsets), "pooled": pa.array(pooled[bins])}
        return pa.table({c: new.get(c, table[c] if c in table.column_names else None) for c in columns})

    return pieces.groupBy("part").applyInArrow(pack, schema)


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, its offset there, and each sequence's fill.

    ``rooms`` has a bit for each amount of free room that some sequence has, so
    the tightest fit is the lowest bit at or above the piece's size.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, fills = 0, []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, b = length, len(fills)
            fills.append(0)
        bins[i], offsets[i] = b, length - room
        fills[b] += size
        if room > size:
            free[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def lower_bound(sizes: np.ndarray, length: int) -> int:
    """Sequences that any packing needs, by dual feasible functions.

    For each threshold up to half a sequence, pieces too large to share with one
    of that size count as whole sequences and smaller pieces as nothing.
    """
    counts = np.bincount(sizes, minlength=length + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(length + 1))
    low = np.arange(0, length // 2 + 1)
    whole = number[length] - number[length - low]
    middle = tokens[length - low] - np.where(low > 0, tokens[low - 1], 0)
    return int(np.max(whole + -(-middle // length)))


def _longest_places(bins: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place of each sequence's longest piece, the first of equally long ones."""
    order = np.lexsort((places, -sizes, bins))
    return places[order[np.unique(bins[order], return_index=True)[1]]]


def _offsets(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each piece's offset in its sequence, in row order."""
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.concatenate([[True], np.diff(bins[order]) > 0])
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return offsets
