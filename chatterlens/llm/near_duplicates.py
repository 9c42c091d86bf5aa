"""Near-duplicate detection with an LSH forest of MinHash signatures (Bawa et al., 2005).

Each tree sorts the documents by its own ``MAX_DEPTH`` MinHash values. A document's first candidates
are the neighbours with which it shares the longest prefix in any tree. The remaining candidates are
the other members of its *region* in each tree: the documents that share its shortest prefix, of at
least ``MIN_DEPTH`` values, that is not oversized. Sparse parts of a tree thus stay shallow for
recall, while documents that only share boilerplate are separated at deeper levels. Regions are
never truncated.

Two documents of similarity s share no region with probability (1 - s^4)^32, which is 6e-11 for
0.85. If both lie in oversized regions at every depth of every tree, it is (1 - s^8)^32, or 4e-5.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from chatterlens.llm.arrays import (
    binary_column,
    make_arrow_udf,
    fixed_width_column,
    flatten_bytes,
    list_column,
    mix64,
    offsets_from_lengths,
    concatenate_ranges,
    row_sums,
    struct_column,
)
from chatterlens.llm.corpus import join_lookup, deduplicate_by_key
from chatterlens.llm.linking import SimilaritySpec, connect, materialize_candidates
from chatterlens.llm.words import WHITE_SPACE, find_words
from chatterlens.operators.joins import even_lookup, lookup, shuffle_join
from chatterlens.sources.scratch import materialize

TREES = 32
MIN_DEPTH = 4
MAX_DEPTH = 8

_HASHES = TREES * MAX_DEPTH
# Levels deeper than MIN_DEPTH are packed into one 64-bit ``path``, shallowest in the highest bits.
_LEVELS = MAX_DEPTH - MIN_DEPTH
_LEVEL_BITS = 64 // _LEVELS
# False negative rate of the one-bit sketch filter for two documents at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-7
_SHINGLE_BASE = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, and their offsets."""
    words = find_words(texts, WHITE_SPACE)
    # Zero-pad each text, so that one with fewer than ``size`` words still yields a single shingle.
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], size), 0)
    rolling_hashes = np.zeros(len(hashes) - size, np.uint64)
    for position in range(size):
        rolling_hashes *= _SHINGLE_BASE
        rolling_hashes += hashes[position : position - size]
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    shingles = mix64(
        rolling_hashes[
            concatenate_ranges(
                words.offsets[:-1] + size * np.arange(len(texts)), counts
            )
        ]
    )
    offsets = offsets_from_lengths(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of rehashed MinHash values for each shingle set."""
    seeds = mix64(np.arange(1, _HASHES + 1, dtype=np.uint64))
    values = shingles.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, _HASHES), np.uint64)
    permuted = np.empty_like(values)
    for column, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[non_empty, column] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
    return mix64(min_hashes + seeds)


def _summarise(texts: pa.Array, size: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, size)
    signatures = _minhash_signatures(shingles, offsets)
    levels = signatures.reshape(-1, MAX_DEPTH)
    shifts = np.arange(_LEVELS, dtype=np.uint64)[::-1] * _LEVEL_BITS
    tree_keys = struct_column(
        bucket=levels[:, :MIN_DEPTH].sum(axis=1).view(np.int64),
        path=(levels[:, MIN_DEPTH:] >> (64 - _LEVEL_BITS) << shifts)
        .sum(axis=1)
        .view(np.int64),
    )
    checksums = [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    return struct_column(
        n_shingles=np.diff(offsets),
        digest=fixed_width_column(np.column_stack(checksums)),
        sketch=fixed_width_column(np.packbits(signatures.astype(np.uint8) & 1, axis=1)),
        places=list_column(tree_keys, TREES * np.arange(len(offsets))),
    )


def _serialize_shingle_sets(texts: pa.Array, size: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, size)
    return binary_column(shingles.view(np.uint8), 8 * offsets)


def _find_low_overlap_nodes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes that share too few shingles with all other components combined to match any.

    These are the documents that share a region only because of common boilerplate.
    """

    def deserialize_shingles(contents: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(contents)
        return list_column(data.view(np.int64), offsets // 8)

    shingles_column = make_arrow_udf(deserialize_shingles, "array<bigint>")(
        "content"
    ).alias("shingles")
    sets = materialize(sets.select("node", "component", shingles_column))
    node_shingles = sets.selectExpr("node", "component", "explode(shingles) AS shingle")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS several")
    )
    shared_shingles = lookup(
        node_shingles, materialize(shingle_stats.filter("several")), "shingle", "semi"
    )
    set_sizes = sets.select("node", F.size("shingles").cast("bigint").alias("size"))
    overlap_counts = shuffle_join(
        set_sizes, shared_shingles.groupBy("node").count(), "node", "left"
    )
    below_threshold = (
        f"{threshold.denominator} * nvl(count, 0) < {threshold.numerator} * size"
    )
    return overlap_counts.filter(below_threshold).select("node")


def _jaccard_similarity_spec(threshold: Fraction) -> SimilaritySpec:
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        if denominator * min(len(left), len(right)) < numerator * max(
            len(left), len(right)
        ):
            return False
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return denominator * intersection_size >= numerator * (
            len(merged) - intersection_size
        )

    # Each sketch bit differs with half the probability that its MinHash value does.
    p_flip = float(1 - threshold) / 2
    distance = -1
    p_miss = 1.0
    while p_miss > _SKETCH_MISS_PROBABILITY:
        distance += 1
        p_miss -= (
            math.comb(_HASHES, distance)
            * p_flip**distance
            * (1 - p_flip) ** (_HASHES - distance)
        )
    return SimilaritySpec(
        distance, partial(np.frombuffer, dtype=np.uint64), meets_threshold
    )


def _prefixes(path_column: str) -> str:
    """Build SQL for an array of a row's prefix ids, one per depth starting at ``MIN_DEPTH``."""
    shifts = (_LEVEL_BITS * level for level in reversed(range(_LEVELS)))
    deeper_prefixes = ", ".join(
        f"xxhash64(bucket, {bits}, shiftright({path_column}, {bits}))"
        for bits in shifts
    )
    return f"array(bucket, {deeper_prefixes})"


def _assign_regions(candidates: DataFrame, region_size: int) -> DataFrame:
    """Assign each row to its region, and score its neighbour by common prefix length."""
    prefixes = _prefixes("path")
    leaf_counts = candidates.groupBy("bucket", "path").count()
    ancestors = leaf_counts.selectExpr(
        f"{prefixes}[{_LEVELS}] AS leaf", "count", f"explode({prefixes})"
    )
    ancestors = materialize(
        ancestors.toDF("leaf", "count", "prefix").filter("prefix <> leaf")
    )
    prefix_sizes = ancestors.groupBy("prefix").agg(F.sum("count").alias("size"))
    oversized = materialize(
        prefix_sizes.filter(col("size") > region_size).select("prefix")
    )
    # All ancestors of an oversized prefix are oversized, so their count gives the region's depth.
    region_depths = materialize(
        lookup(ancestors, oversized, "prefix", "semi").groupBy("leaf").count()
    )
    with_leaf = candidates.withColumn("leaf", expr(f"{prefixes}[{_LEVELS}]"))
    return lookup(with_leaf, region_depths, "leaf", "left").selectExpr(
        f"{prefixes}[int(nvl(count, 0))] AS bucket",
        f"size(array_intersect({prefixes}, {_prefixes('other_path')})) AS closeness",
        "node",
        "sketch",
        "other",
        "distance",
    )


def _components(
    texts: DataFrame, threshold: float, size: int, region_size: int
) -> DataFrame:
    if not 0 < threshold <= 1 or size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    tree_keys_type = "array<struct<bucket: bigint, path: bigint>>"
    summary_schema = f"struct<n_shingles: bigint, digest: binary, sketch: binary, places: {tree_keys_type}>"
    summary = make_arrow_udf(partial(_summarise, size=size), summary_schema)(
        "text"
    ).alias("summary")
    texts = texts.selectExpr("bigint(doc_id) AS node", "text")
    summaries = materialize(texts.select("node", summary).select("node", "summary.*"))

    # Deduplicate identical shingle sets before indexing, keeping the document with the smallest id.
    non_empty = summaries.filter("n_shingles > 0")
    distinct_sets = materialize(
        non_empty.groupBy("digest").agg(F.min("node").alias("node"))
    )
    representatives = even_lookup(
        non_empty, distinct_sets.select("node"), "node", "semi"
    )
    exact_threshold = Fraction(threshold).limit_denominator()
    spec = _jaccard_similarity_spec(exact_threshold)
    candidate_filter = partial(_find_low_overlap_nodes, threshold=exact_threshold)
    candidates = materialize_candidates(
        representatives.select("node", "sketch", inline("places")), spec, region_size
    )

    candidate_texts = even_lookup(
        texts, materialize(candidates.select("node").distinct()), "node", "semi"
    )
    content = make_arrow_udf(partial(_serialize_shingle_sets, size=size), "binary")(
        "text"
    ).alias("content")
    contents = materialize(candidate_texts.select("node", content))
    components = connect(
        _assign_regions(candidates, region_size), contents, spec, candidate_filter
    )

    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    node_labels = materialize(
        lookup(components, min_nodes, "component").select("node", "smallest")
    )
    labelled_sets = even_lookup(distinct_sets, node_labels, "node", "left")
    digest_labels = materialize(
        labelled_sets.selectExpr("digest", "nvl(smallest, node) AS smallest")
    )
    labelled_documents = lookup(
        summaries.select("node", "n_shingles", "digest"),
        digest_labels,
        "digest",
        "left",
    )
    result = labelled_documents.selectExpr(
        "node AS doc_id", "n_shingles", "nvl(smallest, node) AS component_id"
    )
    return result.withColumn("kept", expr("doc_id = component_id"))


def near_duplicate_components(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    region_size: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII white space, with A-Z lower-cased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, as verified on the full sets of
    64-bit shingle hashes. ``component_id`` is the smallest id in the connected component, and only
    that document is ``kept``. A prefix is oversized if more than ``region_size`` distinct sets
    share it.

    A text with fewer than ``shingle_words`` words yields one shingle. A null, empty or blank text
    yields none and is never linked. Texts may have any length. Rows with a null id are dropped, and
    rows that share an id are deduplicated, keeping the greatest text. Other columns are ignored,
    and an empty table gives an empty result.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"))
    return _components(texts, threshold, shingle_words, region_size)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    region_size: int = 256,
) -> DataFrame:
    """Return the documents that ``near_duplicate_components`` keeps, with all their columns."""
    unique_documents = deduplicate_by_key(documents)
    duplicates = _components(
        unique_documents, threshold, shingle_words, region_size
    ).filter("NOT kept")
    return join_lookup(
        unique_documents,
        materialize(duplicates.select("doc_id")),
        "doc_id",
        "anti",
        even_lookup,
    )
