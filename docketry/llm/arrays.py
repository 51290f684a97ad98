"""NumPy views of Arrow batches. As in Arrow, variable-length rows are stored as one flat array plus ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened rows."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    data_start = np.frombuffer(offsets_buffer, np.int64, texts.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], data_start), offsets


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and code point offsets of a string array without nulls."""
    joined = str(get_byte_buffers(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def elements(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(rows).fill_null(0)
    return np.asarray(pc.list_flatten(rows)), lengths_to_offsets(np.asarray(lengths))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into balanced, contiguous chunks whose total size is at most ``limit`` plus one row."""
    offsets = lengths_to_offsets(sizes)
    n_chunks = max(1, -(-offsets[-1] // limit))
    chunk_ids = offsets[:-1] * n_chunks // max(1, offsets[-1])
    return (
        slice(start, stop) for start, stop in pairwise(run_offsets(chunk_ids).tolist())
    )


def text_chunk_slices(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 1
) -> Iterator[slice]:
    """Split a batch of texts into chunks small enough to allocate several temporary arrays of one value per byte."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + bytes_per_row, max_bytes)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack small records into one row of lists per ``bucket``, which Spark shuffles much faster than separate rows.

    Record order is preserved within each bucket.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    offsets = run_offsets(buckets)
    list_columns = {
        name: make_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return {"bucket": pa.array(buckets[offsets[:-1]].astype(np.int64)), **list_columns}


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging the sets of ``a[i]`` and ``b[i]``. A set's root is its minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
