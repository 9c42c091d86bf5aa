"""Word embeddings from co-occurrence counts, and approximate nearest neighbour search over them.

The vectors are a truncated SVD of the positive pointwise mutual information (PPMI) matrix (Levy
and Goldberg, 2014), computed by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).
The matrix and the vectors stay distributed, so the vocabulary need not fit on any one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64

from chatterlens.functions.columns import exprs
from chatterlens.operators.graphs import symmetrize_edges
from chatterlens.operators.joins import KeyedRows, lookup
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.tokens import (
    pair_occurrences,
    tokenize_without_links_or_mentions,
)
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

SHARD_WORDS = 2000
REGION_WORDS = 150_000
MIN_CELL_WORDS = 500
TRIAL_WORDS = 500


def association_matrix(posts: DataFrame, stopwords: StopWords) -> DataFrame:
    """Return the ``ppmi`` of each (``node``, ``other``) pair over deduplicated token sequences.

    Every word that co-occurs with another has a row, since at least one of its PMIs is positive.
    """
    distinct_texts = (
        tokenize_without_links_or_mentions(posts.select("text"), stopwords)
        .select("tokens")
        .distinct()
    )
    pair_keys = (
        "least(first_word, second_word) AS node",
        "greatest(first_word, second_word) AS other",
    )
    pairs = pair_occurrences(distinct_texts).where("first_word <> second_word")
    pair_counts = materialize(pairs.groupBy(*exprs(*pair_keys)).count())
    totals = (
        symmetrize_edges(pair_counts).groupBy("node").agg(expr("sum(count) AS total"))
    )
    totals = materialize(totals)
    grand_total = pair_counts.selectExpr("2 * nvl(sum(count), 0)").first()[0]
    joined = lookup(
        lookup(pair_counts, totals, "node"),
        totals.toDF("other", "other_total"),
        "other",
    )
    ppmi = f"ln(double(count) * {grand_total} / total / other_total) AS ppmi"
    return symmetrize_edges(
        materialize(joined.selectExpr("node", "other", ppmi).where("ppmi > 0"))
    )


def _whiten(vectors: DataFrame, dimensions: int, power: float) -> DataFrame:
    """Project vectors onto their principal axes, dividing each axis by singular value ** power."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            block = np.stack(batch["vector"]).astype(float)
            gram += block.T @ block
        yield pd.DataFrame({"cell": np.arange(gram.size), "value": gram.ravel()})

    gram_entries = vectors.select("vector").mapInPandas(
        compute_partial_gram, "cell int, value double"
    )
    gram = np.zeros(dimensions * dimensions)
    for index, value in gram_entries.groupBy("cell").sum("value").collect():
        gram[index] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    nonzero_mask = eigenvalues > 1e-10 * eigenvalues.max()
    transform = (
        eigenvectors
        * nonzero_mask
        / np.where(nonzero_mask, eigenvalues, 1) ** (power / 2)
    )

    def apply_transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                vector=list(np.float32(np.stack(batch["vector"]) @ transform))
            )

    return vectors.mapInPandas(apply_transform, vectors.schema)


def word_vectors(
    posts: DataFrame, stopwords: StopWords, dimensions: int = 48, iterations: int = 3
) -> DataFrame:
    """Return a ``vector`` for each ``word`` that co-occurs with another, with no minimum count."""

    def compute_weighted_sums(entries: DataFrame, component_template: str) -> DataFrame:
        sums = (
            f"float(sum(ppmi * {component_template.format(i)}))"
            for i in range(dimensions)
        )
        vector = expr(f"array({', '.join(sums)}) AS vector")
        return materialize(
            entries.groupBy("node").agg(vector).withColumnRenamed("node", "other")
        )

    matrix = association_matrix(posts, stopwords)
    vectors = compute_weighted_sums(
        matrix, "(bit_get(xxhash64(other, {0} div 64), {0} % 64) - 0.5D)"
    )
    with KeyedRows(matrix, "other") as keyed_matrix:
        for _ in range(iterations - 1):
            vectors = compute_weighted_sums(
                keyed_matrix.join(_whiten(vectors, dimensions, 1.0)), "vector[{}]"
            )
    return _whiten(vectors, dimensions, 0.5).toDF("word", "vector")


def _l2_normalize(vectors: Iterable[np.ndarray]) -> np.ndarray:
    block = np.stack(vectors).astype(float)
    return np.float32(block / np.linalg.norm(block, axis=1, keepdims=True))


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    sample = vectors.orderBy(xxhash64("word", lit(seed))).take(count)
    return _l2_normalize([row.vector for row in sample])


def _estimate_num_probes(
    vectors: DataFrame, pivots: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using exact k-NN on sample queries."""
    queries = _sample_vectors(vectors, TRIAL_WORDS, seed=1)

    def find_partition_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, cell_ids = np.empty((len(queries), 0), np.float32), np.empty(
            (len(queries), 0), int
        )
        for batch in batches:
            block = _l2_normalize(batch["vector"])
            batch_cell_ids = np.tile(
                (block @ pivots.T).argmax(axis=1), (len(queries), 1)
            )
            scores, cell_ids = np.hstack([scores, queries @ block.T]), np.hstack(
                [cell_ids, batch_cell_ids]
            )
            top_indices = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[
                :, : k + 1
            ]
            scores, cell_ids = (
                np.take_along_axis(values, top_indices, axis=1)
                for values in (scores, cell_ids)
            )
        query_ids = np.arange(len(queries)).repeat(scores.shape[1])
        yield pd.DataFrame(
            {"trial": query_ids, "score": scores.ravel(), "home": cell_ids.ravel()}
        )

    candidates = vectors.mapInPandas(
        find_partition_top_k, "trial int, score float, home int"
    )
    # Skip rank 1, which is the query word itself.
    exact_neighbours = (
        top_rows(candidates, [desc("score")], k + 1, per=["trial"])
        .where("rank > 1")
        .toArrow()
    )
    cell_ranks = np.argsort(np.argsort(-queries @ pivots.T, axis=1), axis=1)
    probe_ranks = cell_ranks[
        exact_neighbours["trial"].to_numpy(), exact_neighbours["home"].to_numpy()
    ]
    return int(np.quantile(np.append(probe_ranks, 0), recall, method="higher")) + 1


def _assign_cells(vectors: DataFrame, pivots: np.ndarray, probes: int) -> DataFrame:
    """Normalize the vectors and add the ``cells`` of their nearest pivots, nearest first."""

    def assign_nearest_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SHARD_WORDS):
                chunk = batch.iloc[start : start + SHARD_WORDS]
                block = _l2_normalize(chunk["vector"])
                nearest_cells = np.argsort(-block @ pivots.T, axis=1)[:, :probes]
                yield chunk.assign(
                    vector=list(block), cells=list(np.int32(nearest_cells))
                )

    return vectors.mapInPandas(
        assign_nearest_cells, "word string, vector array<float>, cells array<int>"
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _partition_by_region(
    assigned: DataFrame, cells: int, regions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query and candidate DataFrames, each with a ``region`` partition key.

    A word is a query in every region holding a cell it probes, and a candidate in exactly one.
    Cell shards are assigned to regions round-robin to keep the regions roughly balanced.
    """
    primary_cells = assigned.selectExpr("word", "vector", "cells[0] AS cell")
    # Safe to collect: one row per cell, at most about the square root of the vocabulary size.
    shard_counts = primary_cells.groupBy("cell").agg(
        expr(f"count(*) div {SHARD_WORDS} + 1 AS shards")
    )
    region_has_cell = np.zeros((regions, cells), bool)
    for cell, count in shard_counts.collect():
        region_has_cell[(cell + np.arange(count)) % regions, cell] = True

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probed_cells = _to_matrix(batch["cells"])
            for region, has_cell in enumerate(region_has_cell):
                in_region = has_cell[probed_cells]
                offsets = np.int32(np.append(0, in_region.sum(axis=1).cumsum()))
                region_cells = pa.ListArray.from_arrays(
                    offsets, probed_cells[in_region]
                )
                columns = [
                    batch["word"],
                    batch["vector"],
                    region_cells,
                    np.full(len(batch), region),
                ]
                queries = pa.record_batch(
                    columns, ["word", "vector", "cells", "region"]
                )
                yield queries.filter(in_region.any(axis=1))

    schema = "word string, vector array<float>, cells array<int>, region bigint"
    region = expr(f"(cell + pmod(xxhash64(word), shards)) % {regions}")
    candidates = primary_cells.join(broadcast(shard_counts), "cell").withColumn(
        "region", region
    )
    return assigned.mapInArrow(route_queries, schema), candidates.select(
        "word", "vector", "cell", "region"
    )


def _shards_by_cell(
    cells: np.ndarray, row_indices: np.ndarray
) -> dict[int, list[np.ndarray]]:
    """Group ``row_indices`` by cell and split each group into shards of at most ``SHARD_WORDS``."""
    groups = pd.Series(cells).groupby(cells).indices.items()
    return {
        cell: np.array_split(row_indices[group], len(group) // SHARD_WORDS + 1)
        for cell, group in groups
    }


def _search_region(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return each query's ``count`` most similar candidates across the ``cells`` it probes."""
    if not len(queries) or not len(candidates):
        return pa.table({})
    candidates, probed_cells = (
        candidates.sort_by("word"),
        queries["cells"].combine_chunks(),
    )
    query_vectors, candidate_vectors = (
        _to_matrix(table["vector"].combine_chunks()) for table in (queries, candidates)
    )
    candidate_shards = _shards_by_cell(
        candidates["cell"].to_numpy(), np.arange(len(candidate_vectors))
    )
    query_shards = _shards_by_cell(
        probed_cells.flatten().to_numpy(),
        probed_cells.value_parent_indices().to_numpy(),
    )
    # Complex numbers sort by real part (negated similarity), then imaginary part (candidate index).
    top_matches = np.full((len(query_vectors), count), np.inf, np.complex64)
    for cell in query_shards.keys() & candidate_shards.keys():
        for query_ids, candidate_ids in product(
            query_shards[cell], candidate_shards[cell]
        ):
            neg_scores = -query_vectors[query_ids] @ candidate_vectors[candidate_ids].T
            top_indices = np.argpartition(
                neg_scores, min(count, len(candidate_ids)) - 1, axis=1
            )[:, :count]
            matches = (
                np.take_along_axis(neg_scores, top_indices, axis=1).clip(-1, 1)
                + 1j * candidate_ids[top_indices]
            )
            top_matches[query_ids] = np.partition(
                np.hstack([top_matches[query_ids], matches]), count - 1
            )[:, :count]
    valid_mask = np.isfinite(top_matches)
    return pa.table(
        {
            "word": queries["word"].take(valid_mask.nonzero()[0]),
            "neighbour": candidates["word"].take(
                top_matches[valid_mask].imag.astype(int)
            ),
            "similarity": -top_matches[valid_mask].real.astype(float),
        }
    )


def nearest_words(vectors: DataFrame, k: int = 10, recall: float = 0.95) -> DataFrame:
    """Find each ``word``'s approximate ``k`` nearest ``neighbour`` words by cosine ``similarity``.

    The vector space is partitioned into cells around pivot words. Each word is indexed in its
    nearest cell and probes the nearest few: enough to reach ``recall`` against an exact search for
    sample queries. Cells are grouped into regions of bounded size, with large cells split across
    several. A query is shuffled once to each region it probes, which emits only its top matches.
    """
    nonzero_vectors = materialize(vectors.where("exists(vector, x -> x <> 0)"))
    if not (vocab_size := nonzero_vectors.count()):
        placeholder_columns = ("1 AS rank", "word AS neighbour", "0D AS similarity")
        return nonzero_vectors.selectExpr("word", *placeholder_columns)
    pivots = _sample_vectors(
        nonzero_vectors,
        vocab_size // max(MIN_CELL_WORDS, math.isqrt(vocab_size)) + 1,
        seed=0,
    )
    num_probes = _estimate_num_probes(nonzero_vectors, pivots, k, recall)
    num_regions = vocab_size // REGION_WORDS + 1
    assigned = materialize(_assign_cells(nonzero_vectors, pivots, num_probes))
    queries, candidates = _partition_by_region(assigned, len(pivots), num_regions)
    # Salt each region's queries into enough groups to bound group size and use all cores.
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_salts = max(
        num_regions, min(vocab_size // SHARD_WORDS + 1, 2 * parallelism // num_regions)
    )
    queries = queries.selectExpr("*", f"pmod(xxhash64(word), {num_salts}) AS party")
    candidates = candidates.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS party"
    )

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_region(query_table, candidate_table, k + 1)

    matches = (
        queries.groupBy("region", "party")
        .cogroup(candidates.groupBy("region", "party"))
        .applyInArrow(search_group, "word string, neighbour string, similarity double")
        .where("word <> neighbour")
    )
    nearest = top_rows(matches, [desc("similarity"), "neighbour"], k, per=["word"])
    return nearest.select("word", "rank", "neighbour", "similarity")
