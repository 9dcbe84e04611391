"""Executor-side NumPy helpers for ragged arrays, represented as flat values and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing step to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a list column. The column must not contain nulls."""
    list_array = _combine_chunks(list_array)
    return (
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack numeric rows into binary values, which Spark transfers much faster than arrays."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_binary`` back into offsets and values."""
    rows = packed.to_pylist()
    return lengths_to_offsets([len(row) for row in rows]) // np.dtype(
        dtype
    ).itemsize, np.frombuffer(b"".join(rows), dtype)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each table with its group offsets."""
    buffered = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*buffered, batch])
        keys = table[key].to_numpy()
        group_starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        if len(group_starts) > 1:
            yield table.slice(0, group_starts[-1]), group_starts
        buffered = table.slice(group_starts[-1]).to_batches()
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, np.array([0, table.num_rows])


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
