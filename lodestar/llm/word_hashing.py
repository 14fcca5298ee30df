"""Hash the words of many texts at once, straight from an Arrow string column's bytes.

A word is a run of bytes other than the ASCII white space ``\\x20`` and ``\\x09``-``\\x0D``.  Its
hash is a polynomial over its bytes, read off a running sum, so a batch costs a fixed number of
array operations however many words it holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Bytes hashed at a time: the working arrays then stay in the processor's cache.
_SLICE_BYTES = 1 << 17


class Words(NamedTuple):
    """Word hashes of a batch; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; a null has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(column: pa.Array) -> Words:
    """Hash every word of every text of a string column."""
    data, offsets = column_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word ends with its text, though the next text's bytes follow at once.
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = np.empty(len(begins), np.uint64)
    up = down = np.zeros(0, np.uint64)
    first = 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + _SLICE_BYTES)))
        low, high = begins[first], ends[last - 1]
        if high - low > len(up):
            size = max(high - low, 2 * _SLICE_BYTES)
            up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        begin, end = begins[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        first = last
    return Words(hashes, np.searchsorted(begins, offsets))


def window_hashes(words: np.ndarray, width: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Rabin-Karp hashes of the windows of ``width`` consecutive words, one per start position.

    Windows run on over text borders; callers keep those that lie within one text.
    """
    if len(words) < width:
        return np.zeros(0, np.uint64)
    n = len(words) - width + 1
    total = words[:n].copy()
    for k in range(1, width):
        total *= np.uint64(base)
        total += words[k:k + n]
    return mix(total)


def within_text(bounds: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Start positions of the windows of ``width`` words that lie within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return starts + np.arange(counts.sum())
