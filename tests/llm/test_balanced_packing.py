"""Balanced sequences: every token in its place, no gaps, and costs near each other."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from dockwise.llm import balanced_packing as packing


def _check(docs, found, length):
    """Each piece is what the tokenizer gives there, and together they are all tokens once."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) for doc_id, text in docs]
    expected, pieces, sequences = defaultdict(int), defaultdict(int), defaultdict(list)
    for doc_id, ids in tokens:
        expected[doc_id] += len(ids)
    for r in found:
        assert any(doc_id == r.doc_id and len(ids) == r.doc_tokens
                   and crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
                   for doc_id, ids in tokens)
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == expected
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at and size > 0
            at += size
        assert at == length or at & (at - 1) == 0 and at < length
    return sequences


def test_every_token_has_one_place(spark, odd_documents, no_documents):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    _check(docs, packing.balanced_sequences(odd_documents).collect(), 2048)
    assert packing.balanced_sequences(no_documents).count() == 0


def test_many_windows(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_SEQUENCES", 3)
    pick = random.Random(2)
    docs = [(i, " ".join(pick.choice(["dock", "naïve", "12", "<|endoftext|>", "\n"]) for _ in range(pick.choice([0, 3, 40, 700]))))
            for i in range(300)]
    found = packing.balanced_sequences(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), length=100)
    sequences = _check(docs, found.collect(), 100)
    assert sum(sum(size for _, size in s) < 100 for s in sequences.values()) <= 7


def test_long_runs_of_white_space(spark):
    docs = [("a", "x" + " " * 1_200_000 + "y")]
    _check(docs, packing.balanced_sequences(spark.createDataFrame(docs, "doc_id string, text string")).collect(), 2048)


def test_costs_are_balanced():
    pick = random.Random(3)
    sizes = [int(min(600, pick.lognormvariate(5, 1)) + 1) for _ in range(4000)]
    rooms = [2048] * (sum(sizes) // 2048)
    places = packing.assign(sizes, rooms, packing.ATTENTION)
    costs, in_turn = np.zeros(len(rooms)), np.zeros(len(rooms) + 1)
    for _, _, size, sequence, _ in places:
        costs[sequence] += size + packing.ATTENTION * size * size
    at = 0
    for size in sizes:  # documents cut and laid end to end in their own order, for comparison
        while size:
            part = min(size, 2048 - at % 2048)
            in_turn[at // 2048] += part + packing.ATTENTION * part * part
            size, at = size - part, at + part
    assert costs.std() < in_turn[:-1].std() / 2
    assert sum(size for _, _, size, _, _ in places) == sum(rooms)
