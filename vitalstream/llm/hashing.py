"""Word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than the ASCII white space (blank, tab, line feed,
vertical tab, form feed, carriage return), with A-Z lower-cased.  All texts of a
batch are hashed together over their byte buffer, so no Python object exists per
word.  A null text counts as an empty one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed in one go; bounds the temporary arrays, which take eight bytes a byte.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of the splitmix64 generator: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


class Words(NamedTuple):
    """Words of a batch in order: byte starts and ends, hashes, and each text's first word (n + 1 entries)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start in them (n + 1 entries)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of every text, none reaching over the end of its text."""
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], finishes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        size = ends[b - 1] - low
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[low:ends[b - 1]]] * up[:size], out=sums[1:])
        s, e = starts[a:b] - low, ends[a:b] - low
        hashes[a:b] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        a = b
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the last ``width - 1`` entries lack words and mean nothing."""
    n = len(hashes)
    if width > 8:  # as differences of running sums, which cost the same for any width
        up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * up[:n], out=sums[1:])
        return mix((sums[np.minimum(np.arange(n) + width, n)] - sums[:-1]) * down[:n])
    out = hashes * _PLACE[0]
    for j in range(1, width):
        out[:max(n - j, 0)] += hashes[j:] * _PLACE[j]
    return mix(out)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and each text's first one (n + 1 entries).

    A text of fewer words gives its whole sequence as one shingle; a text without
    words gives none.
    """
    first, counts = found.first, np.diff(found.first)
    values = windows(found.hashes, width)
    keep = np.ones(len(values), dtype=bool)
    for j in range(1, width):
        keep[(first[1:] - j)[counts >= j]] = False
        short = first[:-1][counts == j]
        whole = np.full(len(short), j, np.uint64)
        for i in range(j):
            whole += found.hashes[short + i] * _PLACE[i]
        values[short] = mix(whole)
    for j in range(1, width):
        keep[first[:-1][counts == j]] = True
    sizes = np.where(counts >= width, counts - width + 1, counts > 0)
    return values[keep], np.concatenate([[0], np.cumsum(sizes)])
