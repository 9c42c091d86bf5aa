"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Suffixes are sorted to that depth by
bucket-pointer refinement (Schürmann and Stoye, 2007), and a window is a duplicate if and only if
its final bucket contains another window. So that tasks can sort independently, the suffix array is
partitioned by *anchor*: a window's minimum n-gram hash (its minimizer), which equal windows share.

Consecutive windows usually share an anchor and are shuffled together as one *segment* of text. A
segment with a unique anchor contains only unique windows, so it is never shuffled. Identical
segments are aggregated with a copy count before the shuffle and sorted once. A skewed anchor, with
too many distinct segments for one task, is repartitioned by longer n-grams and finally by whole
windows. Hashes are only used for partitioning; equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from chatterlens.functions.columns import exprs
from chatterlens.llm.arrays import (
    make_arrow_udf,
    flatten_bytes,
    concatenate_ranges,
    run_offsets,
    iter_slices,
    struct_column,
    true_runs,
    rebatch_by_key,
)
from chatterlens.llm.corpus import deduplicate_by_key
from chatterlens.llm.spans import SPANS_SCHEMA, cut_out, build_span_column
from chatterlens.operators.joins import even_lookup, lookup, shuffle_join, union_all
from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import materialize, materialize_with_row_id

Q = 8

_WINDOWS_PER_SCAN = 65_536
_WINDOWS_PER_SEGMENT = 2_048
_SEGMENTS_PER_BATCH = 10_000
_BYTES_PER_SORT = 250_000
_MULTIPLIER = 0x9E3779B97F4A7C15


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based start position of each suffix's bucket in the suffix array.

    A bucket holds the suffixes that share their first ``depth`` bytes. Suffixes are initially
    bucketed by ``Q``-gram. Each round sorts the non-singleton buckets by the pointers of the
    suffixes at a fixed offset. The previous round refined those pointers, so the sorted depth
    doubles each time (prefix doubling). The data is treated as zero-padded.
    """
    padded = np.append(data, np.zeros(Q, np.uint8))
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    pointers = np.append(np.ones(len(data), np.int64), np.zeros(depth, np.int64))
    unresolved, sorted_depth = np.argsort(keys), Q
    keys = keys[unresolved]
    while True:
        old = run_offsets(pointers[unresolved])
        new = run_offsets(keys)
        pointers[unresolved] += np.repeat(new[:-1], np.diff(new)) - np.repeat(
            old[:-1], np.diff(old)
        )
        unresolved = unresolved[np.repeat(np.diff(new) > 1, np.diff(new))]
        if sorted_depth >= depth or not len(unresolved):
            return pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[unresolved] << 32 | pointers[unresolved + offset]
        order = np.argsort(keys, kind="stable")
        unresolved = unresolved[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def _scramble(values: np.ndarray) -> np.ndarray:
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> 29
    mixed *= _MULTIPLIER
    return mixed


def _anchor_runs(
    data: bytes, range_start: int, range_end: int, length: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split a window range into runs by anchor; yield edges, anchors and possible-repeat flags.

    Each window in a run contains the anchor at a different offset, so the windows are all distinct
    unless another n-gram with the same hash enters or leaves the window during the run.
    """
    n_ngrams = length - ngram_size + 1
    for start in range(range_start, range_end, _WINDOWS_PER_SCAN):
        count = min(_WINDOWS_PER_SCAN, range_end - start)
        hashes = np.ndarray(count + length - Q, "<u8", data, start, (1,)).copy()
        size = Q
        while step := min(size, ngram_size - size):
            hashes = _scramble(hashes[:-step]) + hashes[step:]
            size = size + step
        anchors = hashes = _scramble(hashes)
        size = 1
        while step := min(size, n_ngrams - size):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            size = size + step
        edges = run_offsets(anchors)
        anchor_repeats = (hashes[n_ngrams:] == anchors[:-1]) | (
            hashes[: count - 1] == anchors[1:]
        )
        may_repeat = np.zeros(len(edges) - 1, bool)
        may_repeat[edges.searchsorted(anchor_repeats.nonzero()[0], "right") - 1] = True
        yield start + edges, anchors[edges[:-1]].view(np.int64), may_repeat


def _gaps(edges: Sequence[int] | None, n_windows: int) -> list[tuple[int, int]]:
    """Return the window ranges not covered by ``edges``, a list of alternating starts and ends."""
    bounds = [0, *(edges or ()), n_windows]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _materialize_range_edges(ranges: DataFrame) -> DataFrame:
    """Materialize disjoint ``[first, beyond)`` ranges as a sorted ``edges`` array per ``piece``.

    Adjacent ranges are merged.
    """
    aggs = exprs("collect_list(first) AS firsts", "collect_list(beyond) AS beyonds")
    edges = "sort_array(array_except(firsts, beyonds) || array_except(beyonds, firsts)) AS edges"
    return materialize(ranges.groupBy("piece").agg(*aggs).selectExpr("piece", edges))


def _row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        yield from (
            batch[row_slice].to_pylist() for row_slice in iter_slices(batch["data"])
        )


def _unique_anchor_runs(pieces: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Return the ranges of windows known to be unique from their anchor alone."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _row_slices(batches):
            runs = []
            for row in rows:
                n_windows = len(row["data"]) - length + 1
                for edges, anchors, may_repeat in _anchor_runs(
                    row["data"], 0, n_windows, length, ngram_size
                ):
                    piece_ids = np.full(len(anchors), row["piece"])
                    weights = row["copies"] + may_repeat
                    runs.append((anchors, piece_ids, edges[:-1], edges[1:], weights))
            names = ["anchor", "piece", "first", "beyond", "weight"]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*runs)], names
            )

    schema = "anchor bigint, piece bigint, first bigint, beyond bigint, weight bigint"
    range_aggs = exprs(
        *(f"min({name}) AS {name}" for name in ("piece", "first", "beyond"))
    )
    by_anchor = pieces.mapInArrow(extract_runs, schema).groupBy("anchor")
    return by_anchor.agg(F.sum("weight").alias("weight"), *range_aggs).filter(
        "weight = 1"
    )


def _shared_segments(
    pieces: DataFrame, unique_runs: DataFrame, length: int, ngram_size: int
) -> DataFrame:
    """Materialize the distinct segments outside ``unique_runs``, with ``anchor`` and ``copies``.

    ``piece`` and ``start`` locate a segment and are only meaningful when ``copies`` is 1.
    """

    def split_row(row: dict) -> Iterator[tuple]:
        for gap in _gaps(row["edges"], len(row["data"]) - length + 1):
            for edges, anchors, _ in _anchor_runs(
                row["data"], *gap, length, ngram_size
            ):
                for anchor, (run_start, run_end) in zip(
                    anchors.tolist(), pairwise(edges.tolist())
                ):
                    for start in range(run_start, run_end, _WINDOWS_PER_SEGMENT):
                        end = min(run_end, start + _WINDOWS_PER_SEGMENT) + length - 1
                        yield anchor, row["data"][start:end], row["copies"], row[
                            "piece"
                        ], start

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment
            for rows in _row_slices(batches)
            for row in rows
            for segment in split_row(row)
        )
        while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
            names = ["anchor", "data", "copies", "piece", "start"]
            yield pa.record_batch([pa.array(column) for column in zip(*chunk)], names)

    all_unique = f"edges <=> array(0L, octet_length(data) - {length - 1})"
    candidates = even_lookup(pieces, unique_runs, "piece", "left").filter(
        f"NOT ({all_unique})"
    )
    schema = "anchor bigint, data binary, copies bigint, piece bigint, start bigint"
    aggs = exprs("sum(copies) AS copies", "min(piece) AS piece", "min(start) AS start")
    distinct = (
        candidates.mapInArrow(extract_segments, schema)
        .groupBy("anchor", "data")
        .agg(*aggs)
    )
    return materialize_with_row_id(
        distinct.withColumn("size", octet_length("data")), "segment"
    )


def _unique_in_segments(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Suffix-sort a batch of segments and return the ranges of windows that occur exactly once."""
    data, offsets = flatten_bytes(batch["data"])
    counts = np.diff(offsets) - length + 1
    # Suffixes that cross a segment boundary are needed for sorting but do not count as windows.
    windows = concatenate_ranges(offsets[:-1], counts)
    buckets = bucket_pointers(data, length)[windows]
    occurrences = np.bincount(buckets, np.repeat(batch["copies"].to_numpy(), counts))
    is_unique = np.zeros(len(data), bool)
    is_unique[windows] = occurrences[buckets] == 1
    starts, ends = true_runs(is_unique)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    columns = [batch["piece"].take(row_indices), starts + shift, ends + shift]
    return pa.record_batch(columns, ["piece", "first", "beyond"])


def _sort_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows that occur once across all segments with the same anchor."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            group_offsets = run_offsets(batch["anchor"].to_numpy())
            chunk_ids = (
                flatten_bytes(batch["data"])[1][group_offsets[:-1]] // _BYTES_PER_SORT
            )
            for start, end in pairwise(group_offsets[run_offsets(chunk_ids)].tolist()):
                yield _unique_in_segments(batch[start:end], length)

    projected = segments.select("anchor", "data", "copies", "piece", "start")
    partitioned = projected.repartition(
        shuffle_partitions(segments.sparkSession), "anchor"
    )
    schema = "piece bigint, first bigint, beyond bigint"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(sort_partition, schema)


def _unique_windows(
    pieces: DataFrame, length: int, ngram_sizes: Sequence[int], max_bytes: int
) -> DataFrame:
    """Return the ranges of windows that occur once in rows of ``piece``, ``data`` and ``copies``.

    Finding unique windows instead of duplicates avoids joining results back to every copy of a
    frequent passage.
    """
    ngram_size, *larger_sizes = ngram_sizes
    unique_runs = _materialize_range_edges(
        _unique_anchor_runs(pieces, length, ngram_size)
    )
    segments = _shared_segments(pieces, unique_runs, length, ngram_size)
    pairs = "transform(sequence(0, size(edges) - 2, 2), i -> struct(edges[i], edges[i + 1]))"
    results = [unique_runs.selectExpr("piece", f"inline({pairs}) AS (first, beyond)")]
    if larger_sizes:
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = materialize(
            anchor_sizes.filter(col("size") > max_bytes).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            skewed_segments = materialize(
                lookup(segments, skewed_anchors, "anchor", "semi")
            )
            segments = lookup(segments, skewed_anchors, "anchor", "anti")
            skewed_pieces = skewed_segments.selectExpr(
                "segment AS piece", "data", "copies"
            )
            ranges = _unique_windows(skewed_pieces, length, larger_sizes, max_bytes)
            origins = skewed_segments.select("segment", "piece", "start")
            joined = shuffle_join(
                ranges.withColumnRenamed("piece", "segment"), origins, "segment"
            )
            shifted = (f"start + {edge} AS {edge}" for edge in ("first", "beyond"))
            results.append(joined.selectExpr("piece", *shifted))
    return union_all([*results, _sort_segments(segments, length)])


def _remove_repeated_spans(
    texts: pa.Array, unique_edges: pa.Array, length: int
) -> pa.Array:
    spans: list[list[int]] = []
    sizes = np.diff(flatten_bytes(texts)[1]).tolist()
    for row, (size, edges) in enumerate(zip(sizes, unique_edges.to_pylist())):
        for start, end in _gaps(edges, size - length + 1):
            if spans and spans[-1][0] == row and start <= spans[-1][2]:
                spans[-1][2] = end + length - 1
            else:
                spans.append([row, start, end + length - 1])
    removed_spans = build_span_column(
        *np.array(spans, np.int64).reshape(-1, 3).T, len(texts)
    )
    return struct_column(spans=removed_spans, kept=cut_out(texts, removed_spans))


def remove_repeats(
    documents: DataFrame, length: int = 400, max_anchor_bytes: int = 2_000_000
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` lists the removed byte ranges and ``kept`` holds the remaining bytes. A UTF-8 byte is
    removed if it lies in a substring of ``length`` bytes that also occurs at another position in
    any document, including the same one. Overlapping occurrences count. Every occurrence is
    removed, so no tie-breaking is needed. Matches are computed on the original input and never
    cross documents. Spans are maximal and may split a multi-byte character. ``max_anchor_bytes``
    limits how much a task sorts at once and does not affect the result.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged, and there is no
    maximum length. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
    the greatest text. Other columns are ignored, and an empty input gives an empty result.
    """
    if length < Q:
        raise ValueError(f"length must be at least {Q}")
    texts = deduplicate_by_key(documents.select("doc_id", "text"))
    pieces = texts.selectExpr(
        "bigint(doc_id) AS piece", "binary(nvl(text, '')) AS data"
    )
    eligible = pieces.filter(octet_length("data") >= length).selectExpr(
        "*", "1L AS copies"
    )
    ngram_sizes = sorted({max(Q, length // 4), length - length // 12, length})
    unique_edges = _materialize_range_edges(
        _unique_windows(eligible, length, ngram_sizes, max_anchor_bytes)
    )

    schema = f"struct<spans: {SPANS_SCHEMA}, kept: binary>"
    remove_udf = make_arrow_udf(partial(_remove_repeated_spans, length=length), schema)
    cleaned = even_lookup(pieces, unique_edges, "piece", "left").withColumn(
        "cut", remove_udf("data", "edges")
    )
    return cleaned.selectExpr(
        "piece AS doc_id", "bigint(octet_length(data)) AS n_bytes", "cut.*"
    )
