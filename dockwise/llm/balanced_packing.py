"""Packing documents into training sequences of equal length and similar cost.

Attention makes a long document dearer than several short ones of the same total
length. Each document's cost is therefore estimated with a linear and a quadratic
part, and documents, longest first, go to the cheapest sequence that has room.
Sequences that are trained side by side then take about as long as each other.

Every task packs the documents it reads, a window of sequences at a time, and
cuts documents where no sequence has room for all of one, so that no sequence in
a window has a gap. Nothing is shuffled, and no task holds more than a window.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dockwise.llm.common import stored, texts

LENGTH = 2048
END_ID = 1
WINDOW_SEQUENCES = 512
ATTENTION = 1 / 4096  # cost of a token's attention to one other, where its linear part costs 1
# The pattern that splits texts before byte-level BPE, and its special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

Piece = tuple[int, int, np.ndarray]  # document, start there, ids
Place = tuple[int, int, int, int, int]  # piece, start there, length, sequence, offset


class ByteEncoder:
    """Token ids of whole texts, by a vocabulary stored as ``<path>.tiktoken`` and ``<path>.json``.

    Both files give the same ids. The faster one can't split runs of about a
    million white-space characters, so texts that hold one are encoded by the other.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_file(self.path + ".json")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def balanced_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end_id: int = END_ID,
                       attention: float = ATTENTION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in sequences of at most ``length`` tokens.

    A document is its token ids and then ``end_id``. ``vocabulary`` is the path of the
    tokenizer's files without their endings. A task's last sequences are shorter, each
    as long as a power of two, so that none needs padding. Null and empty texts
    are one end token. Repeated rows are packed once each. An empty table gives no
    rows. Other columns of ``docs`` are not read.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``, its
    place there. The offsets of a sequence leave no gap.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    chosen = texts(docs, id_col, text_col)
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = byte_encoder(path), TaskContext.get().partitionId() << 33
        window: list[Piece] = []
        ids, sizes, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py()), end_id).astype("<u4")
                window += [(len(ids), at, tokens[at:at + length]) for at in range(0, len(tokens), length)]
                ids.append(doc_id.as_py())
                sizes.append(len(tokens))
                held += len(tokens)
                if held >= WINDOW_SEQUENCES * length:
                    rooms = [length] * (held // length)
                    placed, window = _fill(window, rooms, attention)
                    yield _rows(placed, ids, sizes, first, batch.schema.field(0).type)
                    first, held = first + len(rooms), held % length
                    window, ids, sizes = _renumbered(window, ids, sizes)
        if window:
            short = [1 << bit for bit in reversed(range(length.bit_length())) if held % length >> bit & 1]
            placed, _ = _fill(window, [length] * (held // length) + short, attention)
            yield _rows(placed, ids, sizes, first, batch.schema.field(0).type)

    return stored(chosen.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                          "sequence_id long, offset long"), "sequences")


def assign(sizes: list[int], rooms: list[int], attention: float) -> list[Place]:
    """Fill sequences that have ``rooms`` for tokens with pieces of the given ``sizes``.

    The longest piece is next and goes to the cheapest sequence that has room for
    it. If there is none, the sequence with the most room takes what fits, and the
    rest of the piece waits for its turn. Ends when all is placed or all is full.
    """
    free, costs = np.array(rooms, np.int64), np.zeros(len(rooms))
    waiting = [(-size, piece, 0) for piece, size in enumerate(sizes)]
    heapify(waiting)
    places, left = [], sum(rooms)
    while waiting and left:
        size, piece, start = heappop(waiting)
        size, roomiest = -size, int(free.argmax())
        if free[roomiest] >= size:
            target = int(np.where(free >= size, costs, np.inf).argmin())
        else:
            target = roomiest
        part = min(size, int(free[target]))
        places.append((piece, start, part, target, rooms[target] - int(free[target])))
        free[target] -= part
        costs[target] += part + attention * part * part
        left -= part
        if part < size:
            heappush(waiting, (part - size, piece, start + part))
    return places


def _fill(window: list[Piece], rooms: list[int], attention: float) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """The pieces placed in new sequences, each with its sequence and offset, and those left over."""
    def cut(piece: int, start: int, size: int) -> Piece:
        doc, at, ids = window[piece]
        return doc, at + start, ids[start:start + size]

    places = assign([len(ids) for _, _, ids in window], rooms, attention)
    ends = np.zeros(len(window), np.int64)
    for piece, start, size, _, _ in places:
        ends[piece] = max(ends[piece], start + size)
    left = [cut(piece, end, len(window[piece][2])) for piece, end in enumerate(ends.tolist()) if end < len(window[piece][2])]
    return [(cut(*place[:3]), *place[3:]) for place in places], left


def _renumbered(window: list[Piece], ids: list, sizes: list[int]) -> tuple[list[Piece], list, list[int]]:
    """The pieces left over, copied out of their documents, with only those documents held."""
    docs = sorted({doc for doc, _, _ in window})
    new = {doc: i for i, doc in enumerate(docs)}
    return [(new[d], at, part.copy()) for d, at, part in window], [ids[d] for d in docs], [sizes[d] for d in docs]


def _rows(placed: list[tuple[Piece, int, int]], ids: list, sizes: list[int], first: int, kind: pa.DataType) -> pa.RecordBatch:
    columns = {"doc_id": pa.array([ids[doc] for (doc, _, _), _, _ in placed], kind)}
    numbers = [(at, len(part), crc32(part.tobytes()), sizes[doc], first + sequence, offset)
               for (doc, at, part), sequence, offset in placed]
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    columns |= {name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*numbers))}
    return pa.RecordBatch.from_pydict(columns)
