"""Array helpers for the work inside tasks. A ragged array is flat values plus the offsets of its rows."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any interval ``[start, end)``."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixing bijection on unsigned 64-bit integers; the constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(history: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes of sequences that continue ``history`` with one more element."""
    return mix64(history * 0x9E3779B97F4A7C15 + hashes)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_lists(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """An Arrow column of ``n_rows`` lists, given the ascending row number of every value."""
    return to_lists(values, lengths_to_offsets(np.bincount(rows, minlength=n_rows)))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of lists of numbers. A null list is empty."""
    lists = whole(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """An Arrow column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
