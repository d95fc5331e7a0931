"""Vectorised 64-bit hashes over the UTF-8 bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offsets of its rows; a null is empty."""
    wide = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset: wide.offset + len(wide) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    out = left * _M1
    out ^= out >> np.uint64(29)
    out += right
    out *= _M2
    out ^= out >> np.uint64(32)
    return out


_FIELDS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in texts that lie end to end, and each text's bounds.

    A to Z count as lower case. A text with fewer words gives one hash of them all, one without
    words none. The memory used is a small multiple of ``data``.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text starts, a word may start too
    edge[ends] = True
    word = ~space
    starts = np.flatnonzero(word & (np.r_[True, space[:-1]] | edge[:-1]))
    stops = np.flatnonzero(word & (np.r_[space[1:], True] | edge[1:])) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    # A polynomial of each word's bytes, as the sum of the terms from its start.
    length = stops - starts
    inner = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    powers = np.full(int(length.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    terms = _FIELDS[_LOWER[data[word]]] * powers[inner]
    hashes = np.add.reduceat(terms, np.cumsum(length) - length)
    hashes = combine(hashes, length.astype(np.uint64))
    bounds = np.searchsorted(starts, ends)
    count = np.diff(bounds)
    runs = hashes
    for shift in range(1, size):
        runs = combine(runs[:-1], hashes[shift:]) if len(runs) > 1 else runs[:0]
    first, kept = bounds[:-1], np.maximum(count - size + 1, 0)
    out_bounds = np.r_[0, np.cumsum(np.where(count >= size, kept, count > 0))]
    out = np.empty(int(out_bounds[-1]), np.uint64)
    long_ones = count >= size
    take = np.repeat(first[long_ones] - np.cumsum(kept[long_ones]) + kept[long_ones], kept[long_ones]) + np.arange(int(kept.sum()))
    full = np.repeat(long_ones, np.diff(out_bounds))
    out[full] = runs[take]
    short = np.flatnonzero((count > 0) & ~long_ones)
    own = hashes[first[short]]
    for i in range(1, size - 1):
        more = count[short] > i
        own[more] = combine(own[more], hashes[first[short][more] + i])
    out[out_bounds[short]] = own
    return out, out_bounds


def text_parts(column: pa.Array, step: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and bounds, about ``step`` bytes at a time, whole texts only."""
    data, ends = text_bytes(column)
    row = 0
    while row < len(ends) - 1:
        stop = max(int(np.searchsorted(ends, ends[row] + step, side="right")) - 1, row + 1)
        yield data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, ends in text_parts(column):
        hashes, bounds = shingles(data, ends, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])
