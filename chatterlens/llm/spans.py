"""Utilities for text spans, represented as half-open byte ranges ``[start, end)``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlens.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    offsets_from_lengths,
    struct_column,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def build_span_column(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> pa.Array:
    """Build a column of ``size`` span lists from spans sorted by row index."""
    spans = struct_column(start=starts.astype(np.int64), end=ends.astype(np.int64))
    return list_column(spans, np.searchsorted(row_indices, np.arange(size + 1)))


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, starts and ends, inverting ``build_span_column``. Nulls have no spans."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    starts, ends = (field.to_numpy() for field in column.flatten().flatten())
    return np.repeat(np.arange(len(column)), counts), starts, ends


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping ranges."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's sorted, non-overlapping spans and return the remaining bytes."""
    data, offsets = flatten_bytes(texts)
    row_indices, starts, ends = flatten_spans(spans)
    in_span = coverage_mask(
        offsets[row_indices] + starts, offsets[row_indices] + ends, len(data)
    )
    removed_lengths = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return binary_column(
        data[~in_span], offsets - offsets_from_lengths(removed_lengths)
    )
