"""Helpers for ragged data stored as flat NumPy arrays. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class KeyGroups:
    """Sort-based group-by over an array of keys, with groups in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._starts = find_run_starts(keys[self._order])

    def members(self) -> np.ndarray:
        """Return the index of one representative element per group."""
        return self._order[self._starts]

    def total(
        self,
        values: np.ndarray,
        reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Aggregate ``values`` per group using a ``reduceat``-style function."""
        return reducer(values[self._order], self._starts)

    def hand_out(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to the original positions of its elements."""
        result = np.empty(len(self._order), group_values.dtype)
        result[self._order] = np.repeat(
            group_values, np.diff(self._starts, append=len(self._order))
        )
        return result


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Split sorted spans over a flat array into one list per row, with positions relative to the row start."""
    row_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def flatten_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row spans to flat positions (inverse of ``split_spans_by_row``). Null lists are treated as empty."""
    row_starts = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return row_starts + starts.to_numpy(), row_starts + ends.to_numpy()


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark can move without per-element processing."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into flat values and offsets (inverse of ``to_binary_array``)."""
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    joined = pc.binary_join(
        to_list_array(blobs, np.array([0, len(blobs)])), pa.scalar(b"", blobs.type)
    )[0]
    values = np.frombuffer(joined.as_buffer(), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(blobs).to_numpy()) // values.itemsize,
    )
