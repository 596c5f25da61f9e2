"""Cutting sequences into phrases that meet wherever a long window repeats.

Among the grams (short runs of symbols) of every window, the one with the
smallest hash is the window's anchor; winnowing picks it by content alone, so
equal windows have equal anchors in the same place. Consecutive windows with the
same anchor form a phrase. A window can therefore only repeat where its anchor
does, and two phrases with equal content repeat each other window by window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # odd multipliers
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of a multiplier and of its inverse, modulo 2**64."""
    held = _powers.get(which)
    if held is None or len(held[0]) < n:
        size = max(1 << 16, 1 << n.bit_length())
        step = int(_STEPS[which])
        held = _powers[which] = tuple(_geometric(x, size) for x in (step, pow(step, -1, 1 << 64)))
    return held[0][:n], held[1][:n]


def _geometric(step: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done:2 * done] = out[:min(done, n - done)] * np.uint64(pow(step, done, 1 << 64))
        done *= 2
    return out


class RunHashes:
    """64-bit hashes of any run of symbols, from prefix sums of a polynomial."""

    def __init__(self, symbols: np.ndarray, which: int = 0) -> None:
        up, self.down = powers(which, len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` symbols."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Phrases:
    """Per phrase: its ``anchor`` hash, a 128-bit digest of its content in two
    halves, its first window and its number of windows."""

    anchor: np.ndarray
    digest: np.ndarray
    check: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def phrases(symbols: np.ndarray, window: int, gram: int) -> Phrases:
    """Phrases of a sequence of random-looking 64-bit symbols; none if it is shorter than ``window``."""
    if len(symbols) < window:
        none = np.empty(0, np.uint64)
        return Phrases(none, none, none, none.astype(np.int64), none.astype(np.int64))
    hashes, others = RunHashes(symbols, 0), RunHashes(symbols, 1)
    grams = hashes.all(gram)
    anchors = leftmost_least(grams, window - gram + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    windows = np.diff(np.append(first, len(anchors)))
    ends = first + windows + window - 1
    place = ((anchors[first] - first) << 20).astype(np.uint64) + windows.astype(np.uint64)
    return Phrases(grams[anchors[first]], mixed(hashes.of(first, ends) + place), others.of(first, ends), first, windows)


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the position of its leftmost smallest one."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        span += step
    return best
