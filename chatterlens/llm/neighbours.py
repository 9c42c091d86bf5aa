"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are first projected onto a unit sphere, where a higher inner product means a shorter
distance: data vectors are scaled uniformly and augmented with one extra dimension, and queries are
normalised. Each point is then assigned to the cell of its nearest pivot. Per-cell statistics bound
the distance to any query's k-th neighbour, and the triangle inequality prunes the data outside that
bound for each group of cells. The remaining candidates are shuffled to the group and scored using
the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64
from pyspark.sql.types import IntegralType

from chatterlens.functions.columns import exprs
from chatterlens.llm.arrays import make_arrow_udf, flatten_lists, struct_column
from chatterlens.llm.corpus import deduplicate_by_key
from chatterlens.operators.ordering import top_rows
from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import materialize

# Tolerance well above the rounding error of distances on the sphere, so ties are never pruned.
_SLACK = 1e-5
_SCORES_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class _SphereProjection:
    """Unit-sphere projection; ``width`` is the max dimension and ``reach`` the max data norm."""

    width: int
    reach: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1, np.float64) / (self.reach or 1)
        points[:, -1] = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))
        return points

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        """Normalise queries. Zero vectors stay at the origin, equidistant from all data points."""
        points = _to_matrix(vectors, self.width + 1, np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points / np.where(norms > 0, norms, 1)


def _to_matrix(vectors: pa.Array, dim: int, dtype: type) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    return deduplicated.filter(is_finite).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    return vectors.selectExpr(
        "count(*)", "max(size(embedding))", f"max({norm})"
    ).first()


def _assign_cells(
    vectors: DataFrame, place: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Materialize the vectors with their nearest pivot's ``cell`` and the ``distance`` to it."""

    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        distances = _distances(place(embeddings), pivots)
        return struct_column(
            cell=distances.argmin(axis=1), distance=distances.min(axis=1)
        )

    nearest = make_arrow_udf(
        find_nearest_pivot, "struct<cell: bigint, distance: double>"
    )("embedding")
    return materialize(
        vectors.withColumn("home", nearest).select("vec_id", "embedding", "home.*")
    )


def _cell_stats(cells: DataFrame) -> tuple[np.ndarray, ...]:
    """Return the ids, sizes and radii of the non-empty cells."""
    stats = cells.groupBy("cell").agg(*exprs("count(*)", "max(distance)")).toArrow()
    return tuple(column.to_numpy() for column in stats.sort_by("cell").columns)


def _group_cells(distances: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily group each unassigned cell with its nearest unassigned cells; return group ids."""
    groups = np.full(len(sizes), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = max(1, np.searchsorted(np.cumsum(sizes[nearest]), capacity, "right"))
        groups[nearest[:n_cells]] = groups.max() + 1
    return groups


def _build_routing_tables(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    query_block: int,
    data_block: int,
) -> tuple[pa.Table, pa.Table]:
    """Map each query ``cell`` to its group, and each data ``cell`` to the groups that search it.

    ``team`` identifies a group of query cells. A group only searches data points at least ``floor``
    from their own pivot, and its work is split into tiles: ``across`` query blocks by ``down`` data
    blocks. Array sizes on the driver are bounded by the square of the number of pivots, or k + 1
    entries per pivot.
    """
    query_cells, query_sizes, query_radii = _cell_stats(queries)
    data_cells, data_sizes, data_radii = _cell_stats(data)
    pivot_distances = _distances(pivots[query_cells], pivots)

    # Take k + 1 points per cell, since one of them may be the query itself.
    nearest = top_rows(
        data.select("cell", "distance"), ["distance"], k + 1, ["cell"]
    ).toArrow()
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    kth_bounds = [
        np.sort(row[cells] + distances)[: k + 1][-1] for row in pivot_distances
    ]
    search_radii = query_radii + kth_bounds
    lower_bounds = (
        pivot_distances[:, data_cells] - (query_radii + search_radii)[:, None] - _SLACK
    )

    groups = _group_cells(pivot_distances[:, query_cells], query_sizes, query_block)
    lower_bounds = np.array(
        [lower_bounds[groups == group].min(axis=0) for group in range(groups.max() + 1)]
    )
    is_candidate = lower_bounds <= data_radii
    n_query_blocks = -(
        -np.bincount(groups, query_sizes).astype(np.int64) // query_block
    )
    n_data_blocks = -(-(is_candidate @ data_sizes) // data_block)

    def build_routes(
        cell: np.ndarray, group: np.ndarray, lower_bound: np.ndarray
    ) -> pa.Table:
        tiling = dict(across=n_query_blocks[group], down=n_data_blocks[group])
        return pa.table(dict(cell=cell, team=group, floor=lower_bound, **tiling))

    group_ids, cell_indices = np.nonzero(is_candidate)
    query_routes = build_routes(query_cells, groups, np.zeros(len(groups)))
    return query_routes, build_routes(
        data_cells[cell_indices], group_ids, lower_bounds[is_candidate]
    )


def _to_tiles(cells: DataFrame, routes: pa.Table, x: str, y: str) -> DataFrame:
    spark = cells.sparkSession
    routed = cells.join(broadcast(spark.createDataFrame(routes)), "cell")
    candidates = routed.filter("distance >= floor")
    tiled = candidates.selectExpr(
        "team", f"{x} AS x", f"{y} AS y", "vec_id", "embedding"
    )
    return tiled.repartition(shuffle_partitions(spark), "team", "x", "y")


def _tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, dim: int, dtype: type, score_type: type
) -> pa.Table:
    """Return each query's top-k candidates within one data block, excluding self-matches."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"].combine_chunks(), dim, dtype)
    data_matrix = _to_matrix(data["embedding"].combine_chunks(), dim, dtype)
    results = [(query_ids[:0], data_ids[:0], np.empty(0, dtype))]
    top_n = min(k + 1, len(data))
    batch_size = max(1, _SCORES_AT_ONCE // max(1, len(data)))
    for start in range(0, len(queries) if top_n else 0, batch_size):
        scores = query_matrix[start : start + batch_size] @ data_matrix.T
        cutoff = np.partition(scores, -top_n, axis=1)[:, -top_n, None]
        top_mask = scores >= cutoff
        for row in np.flatnonzero(top_mask.sum(axis=1) > top_n):
            top_mask[row, np.flatnonzero(scores[row] == cutoff[row])[top_n:]] = False
        rows, columns = np.nonzero(top_mask)
        results.append(
            (query_ids[start + rows], data_ids[columns], scores[rows, columns])
        )
    query_id, vec_id, score = map(np.concatenate, zip(*results))
    candidates = pa.table(
        dict(query_id=query_id, vec_id=vec_id, score=score.astype(score_type))
    )
    return candidates.filter(query_id != vec_id)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    max_pivots: int = 512,
    query_block: int = 4_096,
    data_block: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    Scores are exact integers if both inputs hold integers, and doubles otherwise. Ties are broken
    by ascending id. Each task holds about ``query_block`` queries and ``data_block`` vectors,
    regardless of cell skew.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors, including empty ones, are
    zero-padded. Other columns are ignored. If there are fewer than ``k`` candidates, all are
    returned, so an empty input gives an empty result. Raises ``ValueError`` if integer scores could
    overflow.
    """
    spark, queries, vectors = (
        vectors.sparkSession,
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
    )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_field = f"score {'bigint' if is_integral else 'double'}"
    n_queries, query_dim, max_query_norm = _vector_stats(queries)
    n_vectors, data_dim, max_data_norm = _vector_stats(vectors)
    if not n_queries or not n_vectors or k < 1:
        return spark.createDataFrame(
            [], f"query_id bigint, rank int, vec_id bigint, {score_field}"
        )
    if is_integral and max_query_norm * max_data_norm >= 2**62:
        raise ValueError("the inner products may not fit in 64 bits")

    projection = _SphereProjection(max(query_dim, data_dim), max_data_norm)
    sample = vectors.orderBy(xxhash64("vec_id")).limit(
        min(max_pivots, math.isqrt(n_vectors))
    )
    pivots = np.unique(
        projection.data_points(sample.toArrow()["embedding"].combine_chunks()), axis=0
    )
    queries = _assign_cells(queries, projection.query_points, pivots)
    vectors = _assign_cells(vectors, projection.data_points, pivots)
    query_routes, data_routes = _build_routing_tables(
        queries, vectors, pivots, k, query_block, data_block
    )
    hash_block = "pmod(xxhash64(vec_id, team), {})".format
    all_blocks = "explode(sequence(0, {} - 1))".format
    query_tiles = _to_tiles(
        queries, query_routes, hash_block("across"), all_blocks("down")
    )
    data_tiles = _to_tiles(
        vectors, data_routes, all_blocks("across"), hash_block("down")
    )

    # Prefer float64: it multiplies much faster and represents every integer below 2**53 exactly.
    dtype = (
        np.int64
        if is_integral and max_query_norm * max_data_norm >= 2**52
        else np.float64
    )

    def score_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        score_type = np.int64 if is_integral else np.float64
        return _tile_top_k(
            tile_queries, tile_data, k, projection.width, dtype, score_type
        )

    tiles = query_tiles.groupBy("team", "x", "y").cogroup(
        data_tiles.groupBy("team", "x", "y")
    )
    candidates = tiles.applyInArrow(
        score_tile, f"query_id bigint, vec_id bigint, {score_field}"
    )
    ranked = top_rows(candidates, [desc("score"), "vec_id"], k, ["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")
