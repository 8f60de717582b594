"""Arrow batches as numpy arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that a task works on at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one array of UTF-8 bytes, and where each begins (nulls are empty)."""
    flat = column.cast(pa.large_binary()).fill_null(b"")
    if not len(flat):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        _, offsets = byte_view(batch.column(column))
        start = 0
        while start < len(offsets) - 1:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def texts(column: pa.Array) -> list[str]:
    """The column's texts as Python strings (nulls are empty)."""
    return [value or "" for value in column.to_pylist()]
