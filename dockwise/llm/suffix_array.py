"""Suffix arrays by the difference-cover algorithm, on whole arrays."""

from __future__ import annotations

import numpy as np

MOST_SYMBOLS = (1 << 21) - 8  # three names fit in one 64-bit sort key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (small positive integers) in their sorted order.

    Suffixes at positions not divisible by three are sorted by their first three
    symbols; equal ones are told apart by sorting the sequence of these triples'
    names in the same way. The remaining suffixes are sorted by their first
    symbol and the rank of what follows it, then merged in by counting the
    sampled suffixes before each.
    """
    n = len(symbols)
    if n > MOST_SYMBOLS:
        raise ValueError(f"more than {MOST_SYMBOLS} symbols")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, np.zeros(4, np.int64)]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names = np.unique(_key(s[sampled], s[sampled + 1], s[sampled + 2]), return_inverse=True)[1] + 1
    order = np.argsort(names) if names.max() == len(names) else suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_key(0, s[rest], rank[rest + 1]))]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = (np.searchsorted(_key(0, s[one], rank[one + 1]), _key(0, s[rest], rank[rest + 1]))
              + np.searchsorted(_key(s[two], s[two + 1], rank[two + 2]), _key(s[rest], s[rest + 1], rank[rest + 2])))
    out, taken = np.empty(n, np.int64), np.zeros(n, bool)
    at = before + np.arange(len(rest))
    out[at], taken[at] = rest, True
    out[~taken] = sampled
    return out


def _key(a: np.ndarray | int, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (a << 42) | (b << 21) | c
