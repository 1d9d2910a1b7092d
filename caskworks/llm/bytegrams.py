"""Byte n-grams of Arrow text columns, and vectorised lookup of them."""

from __future__ import annotations

import numpy as np


def ending_grams(data: np.ndarray, offsets: np.ndarray, longest: int) -> np.ndarray:
    """For each byte, the code of the ``longest`` bytes that end there, the last one lowest.

    Grams do not cross from one text into the next; bytes before a text's start count as 0.
    """
    codes = data.astype(np.uint64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    earlier = data
    for back in range(1, longest):
        earlier = np.concatenate([[0], earlier[:-1]]).astype(np.uint8)
        earlier[starts] = 0
        codes |= earlier.astype(np.uint64) << np.uint64(8 * back)
    return codes


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values``, one for each byte, over each text."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    full = np.diff(offsets) > 0
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return sums


class Lookup:
    """Row numbers of 64-bit keys, by open addressing over whole arrays of queries."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.rows = np.full(1 << self.bits, len(keys), np.int32)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        waiting = np.arange(len(keys), dtype=np.int32)
        at = self._home(keys)
        while len(waiting):
            free = self.rows[at] == len(keys)
            self.rows[at[free]] = waiting[free]
            placed = self.rows[at] == waiting
            self.keys[at[placed]] = keys[waiting[placed]]
            waiting, at = waiting[~placed], (at[~placed] + 1) & (len(self.rows) - 1)
        self.missing = len(keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; ``missing`` where there is none."""
        at = self._home(keys)
        rows = self.rows[at]
        wrong = np.flatnonzero((self.keys[at] != keys) & (rows != self.missing))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & (len(self.rows) - 1)
            rows[wrong] = self.rows[at[wrong]]
            wrong = wrong[(self.keys[at[wrong]] != keys[wrong]) & (rows[wrong] != self.missing)]
        return rows
