"""Pack arrays of numbers into rows by group, so that a shuffle moves few, dense rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses runs of similar numbers well."""
    if not numbers.size:
        return b""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def numbers(packed: bytes, kind: type) -> np.ndarray:
    """The array that :func:`planes` packed."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).ravel()


def grouped_rows(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row of packed columns for each group that occurs."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    cuts = [*starts.tolist(), len(group)]
    packed = [pa.array([planes(column[order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for column in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(group[starts].astype(np.int32)), *packed], ["group", *columns])
