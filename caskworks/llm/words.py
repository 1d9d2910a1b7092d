"""Vectorised hashing of the words of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Whole texts are hashed straight from the Arrow buffers, a few megabytes
at a time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A random odd 64-bit number; odd numbers have an inverse modulo 2**64.
BASE = 0x9E6C63D0876A9A4B
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others; a one-to-one map."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes.

    Yields first row, row after the last, the bytes of these texts and the offset at which
    each starts, with the end as one more offset. A null text has no bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text's first."""
    inside = ~WHITE[data]
    starts, ends = inside.copy(), inside.copy()
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word; equal words have equal codes wherever they stand.

    Some ``SLICE_BYTES`` of text are hashed at once, since each byte takes several numbers.
    """
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(ends, begin + SLICE_BYTES, "right")), first + 1)
        size = int(ends[last - 1] - begin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[begin : begin + size].astype(np.uint64) + np.uint64(1)) * _power(BASE, size), out=sums[1:])
        low, high = starts[first:last] - begin, ends[first:last] - begin
        codes[first:last] = (sums[high] - sums[low]) * _power(INVERSE, size + 1)[low]
        first = last
    return mix(codes)


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code of each run of ``length`` codes, from runs of half the length."""
    if length == 1:
        return codes
    half = length // 2
    left = run_codes(codes, half)
    runs = left[: len(left) - half] * np.uint64(pow(BASE, half, 1 << 64)) + left[half:]
    if length % 2:
        runs = runs[:-1] * np.uint64(BASE) + codes[length - 1 :]
    return runs
