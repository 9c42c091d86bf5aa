"""Conversions between Spark columns, Arrow batches and flat NumPy arrays.

A list or string column is represented as a flat array of values plus ``offsets``: row ``i`` holds
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import typing
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate number of text bytes or list elements per kernel call, which bounds memory usage.
SLICE_SIZE = 1_500_000


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], axis=0)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    filled = pc.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating nulls as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), offsets_from_lengths(
        _row_sizes(lists)
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def fixed_width_column(matrix: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each matrix row."""
    width = matrix.shape[1] * matrix.itemsize
    return binary_column(
        matrix.ravel().view(np.uint8), width * np.arange(len(matrix) + 1)
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def concatenate_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists into one row per group defined by ``offsets``."""
    values, inner_offsets = flatten_lists(lists)
    return list_column(values, inner_offsets[offsets])


def _row_sizes(column: pa.Array) -> np.ndarray:
    size_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return pc.fill_null(size_fn(column), 0).to_numpy()


def _release_memory() -> None:
    """Release unused Arrow memory so that workers do not retain each kernel's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list column at row boundaries into slices of about ``SLICE_SIZE``.

    Every kernel calls this at the start of a batch, so it also frees the previous batch's memory.
    """
    slice_ids = offsets_from_lengths(_row_sizes(column))[:-1] // SLICE_SIZE
    _release_memory()
    return (
        slice(start, end) for start, end in pairwise(run_offsets(slice_ids).tolist())
    )


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a kernel as an Arrow UDF, chunking its inputs by ``iter_slices`` of the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns] for rows in iter_slices(columns[0])
        )
        return pa.concat_arrays([kernel(*chunk) for chunk in chunks])

    return arrow_udf(apply, return_type)


def make_arrow_iterator_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a single-column kernel as an Arrow iterator UDF.

    Unlike ``make_arrow_udf``, it yields each slice's result immediately, which suits large outputs.
    """

    # Spark only recognises an iterator UDF if its type hints come from the typing module.
    def apply(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        return (kernel(batch[rows]) for batch in batches for rows in iter_slices(batch))

    return arrow_udf(apply, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until their total ``size_fn`` reaches ``size`` or input ends."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no key spans two batches."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = int(run_offsets(rows[key].to_numpy())[-2])
        if last_group_start:
            yield rows[:last_group_start]
        remainder = rows[last_group_start:]
    if remainder is not None:
        yield remainder
