"""Cluster similar items that share a bucket, without materializing all pairs of any bucket.

Two items are linked if they share a bucket, their bit sketches are within a Hamming distance, and
their full contents pass verification. Only the connected components are needed, so most pairs are
never verified:

1. ``materialize_candidates`` sorts all buckets and keeps the members that may have a link, with
   their neighbours. ``find_packed_candidates`` does the same for members packed many to a row.
2. ``connect`` verifies each item's best neighbours, which connects even a very large cluster of
   duplicates with a linear number of comparisons.
3. A bucket that still contains several components is then resolved exactly. Members outside its
   largest component are compared with all its members, in tiles of bounded size, and each tile
   returns only a spanning forest. Two items that share several such buckets are compared in the
   first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from chatterlens.functions.columns import exprs
from chatterlens.llm.arrays import (
    binary_column,
    fixed_width_column,
    flatten_bytes,
    flatten_lists,
    coalesce_batches,
    mix64,
    offsets_from_lengths,
    concatenate_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    rebatch_by_key,
)
from chatterlens.operators.graphs import connected_components
from chatterlens.operators.joins import even_lookup, lookup, shuffle_join
from chatterlens.operators.ordering import top_rows
from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import materialize

SCREEN_ROWS = 400_000
TILE_SIDE = 1_000
PACKED_MEMBERS = "part int, parts int, count int, words binary"

# Neighbours verified per item before its buckets are resolved. Affects cost only, not results.
_FIRST_NEIGHBOURS = 2
_PAIRS_AT_ONCE = 250_000
_PAIRS_SCREENED_AT_ONCE = 32_000
_BYTES_AT_ONCE = 16_000_000
# With fewer of a bucket's members than this in one batch, its total size cannot be estimated.
_FEWEST_DIVIDED = 8
_EDGES = "node bigint, other bigint"
_ORDER = ["bucket", "path", "sketch", "node"]
_PACKED_NUMBERS = ["bucket", "path", "node"]
_SUSPECTS = (
    "bucket bigint, path bigint, sketch binary, node bigint"
    ", other bigint, other_path bigint, distance int"
)

# Takes rows of ``node``, ``component`` and ``content``, and returns each ``node`` that provably
# has no match in another component.
CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PruningBound:
    """A necessary condition for similarity, on paths and the last 64-bit ``words`` of sketches.

    ``allows`` takes two rows of each and returns a mask of the pairs that may be similar.
    """

    words: int
    allows: Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilaritySpec:
    """The criteria for two items to be similar.

    Their sketches must differ in at most ``max_distance`` bits, and ``confirm`` must accept their
    contents after ``prepare`` is applied to each. If ``batched``, ``prepare`` takes a whole column
    of contents, and ``confirm`` verifies many pairs at once, given the prepared contents and two
    rows of indices into them. If similar items must have close paths, ``admits`` takes two arrays
    of paths and returns a mask of the pairs that may match. It must be monotonic: once it rejects
    a path, it rejects all more distant ones. The words used by ``bound`` are excluded from the
    sketch distance.
    """

    max_distance: int
    prepare: Callable[[Any], Any]
    confirm: Callable[[Any, Any], Any]
    batched: bool = False
    admits: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    bound: PruningBound | None = None

    def gathered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Coalesce batches if verification is batched, as larger batches are faster."""
        return (
            coalesce_batches(batches, _BYTES_AT_ONCE, attrgetter("nbytes"))
            if self.batched
            else batches
        )

    def holds(self, contents: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """Verify each column of ``pairs``, whose two rows are indices into ``contents``."""
        if self.batched:
            unique_indices, inverse = np.unique(pairs.ravel(), return_inverse=True)
            return self.confirm(
                self.prepare(contents.take(unique_indices)), inverse.reshape(2, -1)
            )
        get_prepared = lru_cache(2 * TILE_SIDE)(
            lambda row: self.prepare(contents[row].as_py())
        )
        return np.array(
            [
                self.confirm(get_prepared(a), get_prepared(b))
                for a, b in pairs.T.tolist()
            ],
            bool,
        )


class _Sketches:
    """The sketches of a batch of rows, used to prefilter pairs before verification."""

    def __init__(self, batch: pa.RecordBatch, likeness: SimilaritySpec) -> None:
        words = (
            flatten_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        self._max_distance = likeness.max_distance
        self._bound = likeness.bound
        if self._bound:
            words, tails = np.hsplit(words, [-self._bound.words])
            self._paths = batch["path"].to_numpy()
            self._tails = np.ascontiguousarray(tails)
        self._columns = np.ascontiguousarray(words.T)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each pair of rows."""
        bit_counts = (
            np.bitwise_count(column[left] ^ column[right]) for column in self._columns
        )
        return sum(bit_counts, np.zeros(len(left), np.int32))

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs within the maximum distance and the pruning bound."""
        is_near = self.distances(left, right) <= self._max_distance
        if self._bound and len(near_indices := np.flatnonzero(is_near)):
            pairs = np.stack([left[near_indices], right[near_indices]])
            is_near[near_indices] = self._bound.allows(
                self._paths[pairs], self._tails.take(pairs, axis=0)
            )
        return is_near


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
    )


def _pair_slices(pair_counts: np.ndarray) -> Iterator[slice]:
    """Split rows into slices of about ``_PAIRS_SCREENED_AT_ONCE`` pairs, given per-row counts."""
    offsets = run_offsets(
        offsets_from_lengths(pair_counts)[:-1] // _PAIRS_SCREENED_AT_ONCE
    )
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def _candidate_range_ends(
    paths: np.ndarray, ends: np.ndarray, likeness: SimilaritySpec
) -> np.ndarray:
    """For each sorted row, find the first later row with a rejected path, or the bucket's end."""
    if likeness.admits:
        active = np.arange(len(paths))
        last_admitted = np.arange(len(paths))
        ends = ends.copy()
        while len(active := active[last_admitted[active] + 1 < ends[active]]):
            mid = (last_admitted[active] + ends[active]) // 2
            admitted = likeness.admits(paths[active], paths[mid])
            last_admitted[active[admitted]], ends[active[~admitted]] = (
                mid[admitted],
                mid[~admitted],
            )
    return ends


def _candidate_indices(
    batch: pa.RecordBatch,
    likeness: SimilaritySpec,
    max_bucket_size: int,
    split_buckets: np.ndarray,
) -> np.ndarray:
    """Return the indices of sorted rows that may have a link, including all of ``split_buckets``."""
    buckets = batch["bucket"].to_numpy()
    paths = batch["path"].to_numpy()
    sketches = _Sketches(batch, likeness)
    offsets = run_offsets(buckets)
    bucket_indices = row_numbers(offsets)
    is_candidate = (
        (np.diff(offsets) > max_bucket_size)
        | np.isin(buckets[offsets[:-1]], split_buckets)
    )[bucket_indices]
    indices = np.arange(len(batch))
    range_ends = _candidate_range_ends(paths, offsets[bucket_indices + 1], likeness)

    def mark_near_pairs(
        probes: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Mark near pairs. Each probe row scans its range in growing windows until it is marked."""
        window_size = 1
        while len(active := np.flatnonzero((starts < ends) & ~is_candidate[probes])):
            probes = probes[active]
            starts = starts[active]
            ends = ends[active]
            counts = np.minimum(ends - starts, window_size)
            for chunk in _pair_slices(counts):
                left = np.repeat(probes[chunk], counts[chunk])
                right = targets[concatenate_ranges(starts[chunk], counts[chunk])]
                is_near = sketches.near(left, right)
                is_candidate[left[is_near]] = is_candidate[right[is_near]] = True
            starts = starts + counts
            window_size = 4 * window_size

    mark_near_pairs(indices, indices, indices + 1, range_ends)
    # An unmarked row has been compared with all others, except earlier rows that stopped scanning.
    marked = np.flatnonzero(is_candidate)
    unmarked = np.flatnonzero(~is_candidate)
    range_starts = np.searchsorted(range_ends[marked], unmarked, "right")
    mark_near_pairs(unmarked, marked, range_starts, np.searchsorted(marked, unmarked))
    return np.flatnonzero(is_candidate)


def _with_neighbours(
    batch: pa.RecordBatch, kept: np.ndarray, likeness: SimilaritySpec
) -> pa.RecordBatch:
    """Return the sorted rows at indices ``kept``, each with its preceding row if they may match."""
    sketches = _Sketches(batch, likeness)
    buckets = batch["bucket"].to_numpy()
    paths = batch["path"].to_numpy()
    distance = sketches.distances(kept, kept - 1)
    no_neighbour = (kept == 0) | (buckets[kept] != buckets[kept - 1])
    no_neighbour |= ~sketches.near(kept, kept - 1)
    if likeness.admits:
        no_neighbour |= ~likeness.admits(paths[kept], paths[kept - 1])
    return (
        batch.take(kept)
        .append_column(
            "other", pa.array(batch["node"].to_numpy()[kept - 1], mask=no_neighbour)
        )
        .append_column("other_path", pa.array(paths[kept - 1]))
        .append_column("distance", pa.array(distance))
    )


def _filter_chunk_candidates(
    batch: pa.RecordBatch, likeness: SimilaritySpec, max_bucket_size: int
) -> pa.RecordBatch:
    # The first and last buckets may continue in another chunk, so they cannot be filtered here.
    split_buckets = batch["bucket"].to_numpy()[[0, -1]]
    return _with_neighbours(
        batch,
        _candidate_indices(batch, likeness, max_bucket_size, split_buckets),
        likeness,
    )


def find_candidates(
    members: DataFrame, likeness: SimilaritySpec, max_bucket_size: int
) -> DataFrame:
    """Return the rows of ``bucket``, ``path``, ``sketch`` and ``node`` that may have a link.

    A row is a candidate if its bucket has another row with a near sketch and an admitted path, or
    has more than ``max_bucket_size`` rows. Rows are range-partitioned on all four columns, so a
    skewed bucket is spread across tasks. If the preceding row is in the same bucket and near,
    ``other``, ``other_path`` and ``distance`` describe it. Sketches must be binary and all of the
    same length, a multiple of eight bytes.
    """
    sorted_members = (
        members.select(*_ORDER)
        .repartitionByRange(*_ORDER)
        .sortWithinPartitions(*_ORDER)
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, SCREEN_ROWS):
            yield _filter_chunk_candidates(batch, likeness, max_bucket_size)

    return sorted_members.mapInArrow(filter_candidates, _SUSPECTS)


def _to_uint64_rows(members: pa.Table) -> np.ndarray:
    """Encode each member as a row of 64-bit words: its ``_PACKED_NUMBERS``, then its sketch."""
    data, offsets = flatten_bytes(members["sketch"].combine_chunks())
    sketches = data.view(np.int64).reshape(len(members), offsets[:2].max() // 8)
    numeric_columns = [members[name].to_numpy() for name in _PACKED_NUMBERS]
    return np.column_stack([*numeric_columns, sketches]).view(np.uint64)


def _pack_partitions(
    words: np.ndarray, marks: np.ndarray, partition_keys: np.ndarray, parts: int
) -> pa.Table:
    """Pack members and their ``marks`` into ``parts`` partitions by key, preserving order."""
    partition_ids = (partition_keys % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    offsets = run_offsets(partition_ids[order])
    marked_rows = np.column_stack([marks, words]).take(order, axis=0)
    columns = {
        "part": partition_ids[order[offsets[:-1]]].astype(np.int32),
        "parts": np.full(len(offsets) - 1, parts, np.int32),
        "count": np.diff(offsets).astype(np.int32),
        "words": binary_column(
            marked_rows.ravel().view(np.uint8), 8 * marked_rows.shape[1] * offsets
        ),
    }
    return pa.table(columns)


def _unpack_partition(part: pa.Table) -> pa.RecordBatch:
    """Unpack one partition into a row per member, each with its ``mark``."""
    words = flatten_bytes(part["words"].combine_chunks())[0].view(np.int64)
    words = words.reshape(part["count"].to_numpy().sum(), -1)
    columns = dict(zip(["mark", *_PACKED_NUMBERS], words.T))
    return pa.record_batch(
        columns | {"sketch": fixed_width_column(words[:, len(columns) :])}
    )


def pack_members(members: pa.Table, parts: int, split_threshold: float) -> pa.Table:
    """Hash a batch of members by bucket into ``parts`` partitions, one ``PACKED_MEMBERS`` row each.

    ``split_threshold`` is this batch's share of the largest bucket that should stay unsplit. A
    bucket with more members in this batch is salted across partitions, and is marked as split in
    each of them and in its unsalted partition.
    """
    words = _to_uint64_rows(members)
    buckets, nodes = words[:, 0], words[:, 2]
    _, first_indices, inverse, counts = np.unique_all(buckets)
    n_splits = np.where(
        counts < _FEWEST_DIVIDED, 1, np.ceil(counts / split_threshold)
    ).astype(np.uint64)[inverse]
    # Salt each bucket differently, so that neighbour links still connect a whole cluster.
    salts = mix64(buckets + mix64(nodes)) % n_splits
    salts[first_indices] = 0
    return _pack_partitions(words, n_splits > 1, mix64(buckets) + salts, parts)


def _filter_partition_candidates(
    part: pa.Table, likeness: SimilaritySpec, max_bucket_size: int
) -> pa.Table:
    """Repack a partition's candidates, each marked with a fingerprint of its bucket's candidates."""
    batch = _unpack_partition(part).sort_by([(name, "ascending") for name in _ORDER])
    split_buckets = np.unique(batch["bucket"].to_numpy()[batch["mark"].to_numpy() > 0])
    words = _to_uint64_rows(
        pa.table(
            batch.take(
                _candidate_indices(batch, likeness, max_bucket_size, split_buckets)
            )
        )
    )
    buckets = words[:, 0]
    offsets = run_offsets(words[:, 0])
    # Splits of a bucket must be compared with each other, so hash in the bucket id to keep them
    # from being deduplicated against another bucket.
    hashes = np.where(np.isin(buckets.view(np.int64), split_buckets), mix64(buckets), 1)
    for column in words.T[1:]:
        hashes = mix64(hashes + column)
    fingerprints = np.repeat(row_sums(hashes, offsets), np.diff(offsets))
    return _pack_partitions(words, fingerprints, fingerprints, part["parts"][0].as_py())


def _deduplicate_buckets(part: pa.Table, likeness: SimilaritySpec) -> pa.Table:
    """Return the candidates of the lowest bucket id per fingerprint, with their neighbours."""
    batch = _unpack_partition(part)
    buckets, (fingerprints, inverse) = batch["bucket"].to_numpy(), np.unique_inverse(
        batch["mark"].to_numpy()
    )
    min_buckets = np.full(len(fingerprints), buckets.max())
    np.minimum.at(min_buckets, inverse, buckets)
    kept_indices = np.flatnonzero(buckets == min_buckets[inverse])
    return pa.table(_with_neighbours(batch.select(_ORDER), kept_indices, likeness))


def find_packed_candidates(
    packed: DataFrame, likeness: SimilaritySpec, max_bucket_size: int
) -> DataFrame:
    """Find candidates as ``find_candidates`` does, but in the output of ``pack_members``.

    All members of a split bucket are candidates. Near-duplicates share most of their buckets, so
    among unsplit buckets with identical candidates and sketches, only the one with the lowest id
    is returned. The others cannot add a link.
    """
    candidates = packed.groupBy("part").applyInArrow(
        lambda part: _filter_partition_candidates(part, likeness, max_bucket_size),
        PACKED_MEMBERS,
    )
    return candidates.groupBy("part").applyInArrow(
        lambda part: _deduplicate_buckets(part, likeness), _SUSPECTS
    )


def materialize_candidates(
    members: DataFrame, likeness: SimilaritySpec, max_bucket_size: int
) -> DataFrame:
    """Materialize the result of ``find_candidates``."""
    return materialize(find_candidates(members, likeness, max_bucket_size))


def _link_similar_neighbours(
    suspects: DataFrame, contents: DataFrame, likeness: SimilaritySpec
) -> DataFrame:
    grouped_pairs = suspects.filter("other IS NOT NULL").groupBy("node", "other")
    scored_pairs = grouped_pairs.agg(
        *exprs("max(closeness) AS closeness", "min(distance) AS distance")
    )
    top_pairs = top_rows(
        scored_pairs,
        [desc("closeness"), "distance", "other"],
        _FIRST_NEIGHBOURS,
        ["node"],
    )
    # Use the same join key for both endpoints, so that Spark shuffles the contents only once.
    with_other_content = shuffle_join(
        top_pairs.selectExpr("other AS node", "node AS own"), contents, "node"
    )
    swapped = with_other_content.selectExpr(
        "own AS node", "node AS other", "content AS other_content"
    )
    with_both_contents = shuffle_join(swapped, contents, "node")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, likeness.gathered(batches)):
            pair_contents = pa.concat_arrays([batch["content"], batch["other_content"]])
            is_similar = likeness.holds(
                pair_contents, np.arange(len(pair_contents)).reshape(2, -1)
            )
            yield batch.select(["node", "other"]).filter(is_similar)

    return with_both_contents.mapInArrow(verify_pairs, _EDGES)


def _unresolved_buckets(members: DataFrame, likeness: SimilaritySpec) -> DataFrame:
    """Return the buckets that contain several components, deduplicated by membership.

    ``main`` is the largest component, and ``across`` and ``down`` are the tile grid's dimensions.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        *exprs("count(*) AS size", "bit_xor(xxhash64(node)) AS roster")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        *exprs(
            "sum(size) AS size",
            "sum(size) - max(size) AS outsiders",
            "max_by(component, size) AS main",
            "bit_xor(roster) AS roster",
        )
    )
    by_membership = bucket_stats.filter("outsiders > 0").groupBy(
        "roster", "size", "outsiders"
    )
    # Small tiles balance the tasks, while large tiles limit the replication of a skewed bucket.
    tile_side = f"least(greatest({20 if likeness.batched else 3} * sqrt(size), 50), {TILE_SIDE})"
    return by_membership.agg(
        *exprs("min(bucket) AS bucket", "max(main) AS main")
    ).selectExpr(
        "bucket",
        "main",
        f"ceil(size / {tile_side}) AS across",
        f"ceil(outsiders / {tile_side}) AS down",
    )


def _prune_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    contents: DataFrame,
    sieve: CandidateFilter,
) -> DataFrame:
    """Drop unmatchable nodes from buckets with many members outside the main component.

    The number of tiles would otherwise grow quadratically with those members.
    """
    skewed_members = materialize(lookup(members, skewed_buckets, "bucket", "semi"))
    node_contents = shuffle_join(
        skewed_members.select("node", "component").distinct(), contents, "node"
    )
    remaining_members = even_lookup(
        skewed_members, materialize(sieve(node_contents)), "node", "anti"
    )
    return lookup(members, skewed_buckets, "bucket", "anti").unionByName(
        remaining_members
    )


def _assign_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Replicate the members of each unresolved bucket across its tile grid.

    Every member is a ``host`` (target) in one column of tiles. Members outside the main component
    are also a ``guest`` (probe) in one row.
    """
    with_coordinates = lookup(members, unresolved, "bucket").withColumns(
        {
            "x": expr("pmod(xxhash64(node), across)"),
            "y": expr("if(component = main, NULL, pmod(xxhash64(node), down))"),
        }
    )
    column_cells = "transform(sequence(0, down - 1), j -> j * across + x)"
    row_cells = "if(y IS NULL, array(), sequence(y * across, y * across + across - 1))"
    return with_coordinates.withColumn(
        "cell", expr(f"explode(array_union({column_cells}, {row_cells}))")
    ).selectExpr(
        "xxhash64(bucket, cell) AS tile",
        "cell % across = x AS host",
        "cell div across <=> y AS guest",
        "component = main AS insider",
        *members.columns,
    )


def _earlier_bucket_masks(
    batch: pa.RecordBatch, tile_indices: np.ndarray
) -> np.ndarray:
    """Return each row's membership bitmask over its tile's 64 most frequent ``earlier`` buckets."""
    buckets, offsets = flatten_lists(batch["earlier"])
    tiles = tile_indices[row_numbers(offsets)]
    bucket_codes = np.unique(buckets, return_inverse=True)[1]
    keys, inverse, counts = np.unique(
        tiles << 32 | bucket_codes, return_inverse=True, return_counts=True
    )
    ranks = np.argsort(np.lexsort([-counts, keys >> 32])) - np.searchsorted(
        keys >> 32, keys >> 32
    )
    bits = (ranks < 64).astype(np.uint64) << (ranks % 64).astype(np.uint64)
    return row_sums(bits[inverse], offsets)


def _candidate_pairs(
    batch: pa.RecordBatch, likeness: SimilaritySpec
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of probe and target indices for near pairs not covered elsewhere.

    Pairs are sorted by probe and then by sketch distance.
    """
    sketches = _Sketches(batch, likeness)
    components = batch["component"].to_numpy()
    is_target, is_probe, in_main_component = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("host", "guest", "insider")
    )
    offsets = run_offsets(batch["tile"].to_numpy())
    tile_indices = row_numbers(offsets)
    targets = np.flatnonzero(is_target)
    probes = np.flatnonzero(is_probe)
    earlier_masks = _earlier_bucket_masks(batch, tile_indices)
    target_offsets = np.searchsorted(targets, offsets)
    starts = target_offsets[tile_indices[probes]]
    counts = np.diff(target_offsets)[tile_indices[probes]]
    for chunk in _pair_slices(counts):
        probe = np.repeat(probes[chunk], counts[chunk])
        target = targets[concatenate_ranges(starts[chunk], counts[chunk])]
        # Pairs outside the main component occur in both directions. Tiles are sorted by node, so
        # comparing row indices keeps only one direction.
        is_new = (in_main_component[target] | (target < probe)) & (
            earlier_masks[probe] & earlier_masks[target] == 0
        )
        pairs = np.stack([probe[is_new], target[is_new]])
        pairs = pairs.compress(components[pairs[0]] != components[pairs[1]], axis=1)
        pairs = pairs.compress(sketches.near(*pairs), axis=1)
        yield pairs[:, np.lexsort([sketches.distances(*pairs), pairs[0]])]


def _coalesce_pairs(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays of pairs, as large batches are faster to verify."""
    buffer = np.empty((2, 0), np.int64)
    for pairs in candidates:
        buffer = np.hstack([buffer, pairs])
        if buffer.size >= _PAIRS_AT_ONCE:
            yield buffer
            buffer = buffer[:, :0]
    yield buffer


def _link_tile_components(
    batch: pa.RecordBatch, likeness: SimilaritySpec
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the components that the tiles' matches connect.

    Each probe verifies its targets in growing windows, skipping components it has merged with.
    """
    components = batch["component"].to_numpy()
    labels = np.unique(components, return_inverse=True)[1].astype(np.int32)
    for pairs in _coalesce_pairs(_candidate_pairs(batch, likeness)):
        window_size = 1
        while (pairs := pairs[:, labels[pairs[0]] != labels[pairs[1]]]).size:
            selected = (
                np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
                < window_size
            )
            # Verify all remaining pairs if further small batches would cost more than they save.
            selected |= (
                likeness.batched
                and window_size > 1
                and len(selected) <= 8 * np.count_nonzero(selected)
            )
            to_verify = pairs[:, selected]
            pairs = pairs[:, ~selected]
            window_size = 8 * window_size
            for probe, target in to_verify[
                :, likeness.holds(batch["content"], to_verify)
            ].T.tolist():
                if labels[probe] != labels[target]:
                    labels[labels == labels[target]] = labels[probe]
                    yield components[probe], components[target]


def connect(
    suspects: DataFrame,
    contents: DataFrame,
    likeness: SimilaritySpec,
    sieve: CandidateFilter | None = None,
) -> DataFrame:
    """Return a materialized table of each linked ``node`` and its ``component``.

    A component is identified by an arbitrary one of its nodes. ``suspects`` is the output of
    ``materialize_candidates``, with an added ``closeness`` score for each row's neighbour. Its
    buckets may have been subdivided since. ``contents`` has the ``content`` of each ``node``.
    """
    initial_components = connected_components(
        _link_similar_neighbours(suspects, contents, likeness)
    )
    prefilter_columns = ["sketch", "path"] if likeness.bound else ["sketch"]
    labelled = even_lookup(
        suspects.select("bucket", "node", *prefilter_columns),
        initial_components,
        "node",
        "left",
    )
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    unresolved = materialize(_unresolved_buckets(members, likeness))
    if sieve and not (skewed_buckets := unresolved.filter("down > 1")).isEmpty():
        members = materialize(
            _prune_skewed_buckets(members, skewed_buckets, contents, sieve)
        )
        unresolved = materialize(_unresolved_buckets(members, likeness))
    if unresolved.isEmpty():
        return initial_components

    def resolve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(likeness.gathered(batches), "tile"):
            yield _edge_batch(list(_link_tile_components(batch, likeness)))

    node_buckets_sql = "collect_set(bucket) OVER (PARTITION BY node, sketch) AS earlier"
    with_buckets = (
        _assign_tiles(members, unresolved)
        .repartition("node")
        .selectExpr("*", node_buckets_sql)
    )
    with_earlier_buckets = with_buckets.withColumn(
        "earlier", expr("filter(earlier, other -> other < bucket)")
    )
    with_contents = shuffle_join(with_earlier_buckets.drop("bucket"), contents, "node")
    # Without an explicit count, Spark may coalesce small partitions, giving fuller batches of pairs.
    partition_args = (
        [] if likeness.batched else [shuffle_partitions(with_contents.sparkSession)]
    )
    tiles = with_contents.repartition(*partition_args, "tile")
    component_edges = (
        tiles.sortWithinPartitions("tile", "node")
        .mapInArrow(resolve_tiles, _EDGES)
        .distinct()
    )
    return connected_components(
        initial_components.toDF("node", "other").unionByName(component_edges)
    )
