"""Vectorised 64-bit hashes of the words and shingles of one text.

Words are runs of characters other than ASCII white space.  Hashes are equal
on every machine and in every run, so they can be shuffled and compared.  Two
different words share a hash with probability about 2**-64.
"""

from __future__ import annotations

import re

import numpy as np

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")

_BLOCK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _BLOCK // 8), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of which two give the hash of any byte range; see ``range_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` up to ``ends``."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in order.  Long texts are read in blocks cut at white space."""
    found, start = [], 0
    while start < len(data):
        cut = WHITE_SPACE.search(data, start + _BLOCK)
        end = cut.start() if cut else len(data)
        block = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.concatenate(([False], ~_SPACE[block], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(range_hashes(prefix_sums(block), edges[::2], edges[1::2]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * np.uint64(_MULTIPLIER) + words[k:k + n]
    return mix(run)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    found, span = values, 1
    while 2 * span <= width:
        found, span = best(found[:-span], found[span:]), 2 * span
    return best(found[:len(values) - width + 1], found[width - span:])
