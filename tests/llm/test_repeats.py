"""Removal of repeated passages against brute-force versions, and the suffix array."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from dockwise.llm import suffix_dedup
from dockwise.llm.phrases import leftmost_least
from dockwise.llm.substring_dedup import remove_repeated_passages
from dockwise.llm.suffix_array import suffix_array


def _gone(sequences, window):
    """Per sequence, which places a window covers that also starts elsewhere."""
    seen = Counter(s[i:i + window] for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[s[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        yield gone


@pytest.mark.parametrize("window, seed", [(35, 8), (5, 2)])
def test_repeated_passages(odd_documents, no_documents, window, seed):
    rows = [(r.doc_id, tuple((r.text or "").encode().split())) for r in odd_documents.collect()]
    expected = Counter()
    for (doc_id, words), gone in zip(rows, _gone([w for _, w in rows], window)):
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id, kept.decode(), len(words), sum(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, remove_repeated_passages(odd_documents, window, seed).collect())) == expected
    assert remove_repeated_passages(no_documents).count() == 0


@pytest.mark.parametrize("window, variants", [(400, 1000), (400, 2), (24, 1000), (24, 3)])
def test_repeated_strings(odd_documents, no_documents, monkeypatch, window, variants):
    monkeypatch.setattr(suffix_dedup, "MOST_VARIANTS", variants)  # few: some anchors are counted by digest
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    expected = Counter()
    for (doc_id, data), gone in zip(rows, _gone([d for _, d in rows], window)):
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    found = suffix_dedup.remove_repeated_strings(odd_documents, window)
    assert Counter(map(tuple, found.drop("kept").collect())) == expected
    assert suffix_dedup.remove_repeated_strings(no_documents).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_suffix_array(letters):
    draw = np.random.default_rng(letters)
    for n in [0, 1, 2, 3, 4, 5, 7, 50, 333]:
        symbols = draw.integers(1, letters + 1, n)
        assert suffix_array(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())


def test_leftmost_least():
    values = np.random.default_rng(0).integers(0, 4, 60)
    for width in (1, 2, 5, 24):
        assert leftmost_least(values, width).tolist() == [
            i + int(np.argmin(values[i:i + width])) for i in range(61 - width)]
