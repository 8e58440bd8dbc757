"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.add.reduceat(values, offsets[non_empty])
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    totals[non_empty] = reduced
    return totals


def batch_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with at most ``limit`` elements in total.

    A segment longer than ``limit`` gets its own batch.
    """
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of an Arrow string or binary array."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
