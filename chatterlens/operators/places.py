"""Post geolocation and geographic hotspot detection."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif, substring_index, translate

from chatterlens.functions.columns import exprs
from chatterlens.functions.text import trim_whitespace
from chatterlens.operators.graphs import connected_components
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.ordering import RunningAggregate, running_overall
from chatterlens.operators.posts import USER_ID
from chatterlens.sources.scratch import materialize

# Cell ids are encoded as x * _GRID_COLUMN_STRIDE + y, so they sort by x and then by y.
_GRID_COLUMN_STRIDE = 2**32


def _with_coordinates(posts: DataFrame) -> DataFrame:
    """Add ``longitude``, ``latitude`` and a ``usable`` flag; (0, 0) is treated as invalid."""
    return posts.selectExpr(
        "*",
        "get(coordinates.coordinates, 0) AS longitude",
        "get(coordinates.coordinates, 1) AS latitude",
        """size(coordinates.coordinates) = 2 AND abs(longitude) <= 180 AND abs(latitude) <= 90
            AND (longitude <> 0 OR latitude <> 0) AS usable""",
    )


def filter_geotagged(posts: DataFrame) -> DataFrame:
    """Return the posts with a valid ``longitude`` and ``latitude``."""
    return _with_coordinates(posts).filter("usable").drop("usable")


def _place_centres(geotags: DataFrame, min_authors: int) -> DataFrame:
    """Compute the exact median ``x`` and ``y`` of each ``place`` geotagged by enough authors.

    Uses a range-partitioned global sort, so no task has to hold all the values for a place.
    """
    unpivot_axes = "stack(2, 'x', longitude, 'y', latitude) AS (axis, value)"
    sort_keys = ["place", "axis", "value"]
    counts = materialize(
        geotags.selectExpr("place", unpivot_axes).groupBy(*sort_keys).count()
    )
    cumulative = running_overall(
        counts, sort_keys, below=RunningAggregate("sum", "count")
    )
    cumulative = materialize(cumulative.selectExpr("*", "axis || place AS series"))
    median_positions = cumulative.groupBy("series").agg(
        *exprs(*(f"min(below) + (sum(count) - {i}) div 2 AS middle{i}" for i in (0, 1)))
    )
    median_rows = lookup(cumulative, materialize(median_positions), "series").filter(
        "below <= middle0 AND below + count > middle1"
    )
    centres = median_rows.groupBy("place").pivot("axis", ["x", "y"]).avg("value")
    author_counts = geotags.groupBy("place").agg(
        expr("count(DISTINCT user_id) AS authors")
    )
    return shuffle_join(
        centres, author_counts.filter(f"authors >= {min_authors}"), "place", "left_semi"
    )


def geolocate(posts: DataFrame, min_authors: int = 3) -> DataFrame:
    """Resolve each row's coordinates from its geotag, falling back to its profile's ``place``.

    ``basis`` records the source: ``point``, ``profile`` or ``none``. ``place`` is the profile
    location up to the first comma, trimmed, with A-Z lower-cased. Its coordinates are the median
    of its authors' distinct geotags, provided at least ``min_authors`` authors have one.
    """
    location = trim_whitespace(substring_index("user.location", ",", 1))
    place = translate(location, string.ascii_uppercase, string.ascii_lowercase)
    with_place = _with_coordinates(posts).withColumn("place", nullif(place, lit("")))
    geotags = (
        with_place.filter("usable")
        .selectExpr("place", USER_ID, "longitude", "latitude")
        .dropna()
    )
    centres = materialize(_place_centres(materialize(geotags.distinct()), min_authors))
    projected = with_place.select("id_str", "place", "usable", "longitude", "latitude")
    return lookup(projected, centres, "place", "left").selectExpr(
        "id_str",
        "place",
        "CASE WHEN usable THEN 'point' WHEN x IS NOT NULL THEN 'profile' ELSE 'none' END AS basis",
        "IF(usable, longitude, x) AS longitude",
        "IF(usable, latitude, y) AS latitude",
    )


def hotspots(
    posts: DataFrame, cells_per_degree: int = 8, min_posts: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_posts`` posts.

    Each cluster is identified by the cell with the lowest id.
    """
    x, y = (f"floor({cells_per_degree} * {axis})" for axis in ("longitude", "latitude"))
    cell_author_stats = materialize(
        filter_geotagged(posts)
        .groupBy(*exprs(f"{x} AS x", f"{y} AS y", USER_ID))
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(longitude) AS longitudes",
                "sum(latitude) AS latitudes",
            )
        )
        .selectExpr("*", f"x * {_GRID_COLUMN_STRIDE} + y AS node")
    )
    cell_counts = cell_author_stats.groupBy("node").agg(expr("sum(n) AS n"))
    dense_cells = materialize(cell_counts.filter(f"n >= {min_posts}").select("node"))
    # Offsets to the cell itself and the four of its eight neighbours with a higher id.
    offsets = f"explode(array(0, 1, {_GRID_COLUMN_STRIDE - 1}, {_GRID_COLUMN_STRIDE}, {_GRID_COLUMN_STRIDE + 1})) AS step"
    candidate_edges = dense_cells.selectExpr("node AS other", offsets).selectExpr(
        "other", "other + step AS node"
    )
    components = connected_components(
        lookup(candidate_edges, dense_cells, "node", "left_semi")
    )
    cluster_stats = (
        lookup(cell_author_stats, components, "node")
        .groupBy("component")
        .agg(
            *exprs(
                "int(min_by(x, node)) AS cell_x",
                "int(min_by(y, node)) AS cell_y",
                "sum(n) AS n_posts",
                "count(DISTINCT user_id) AS n_authors",
                "sum(longitudes) / sum(n) AS longitude",
                "sum(latitudes) / sum(n) AS latitude",
            )
        )
    )
    cluster_sizes = components.groupBy("component").agg(expr("count(*) AS n_cells"))
    return shuffle_join(cluster_stats, cluster_sizes, "component").select(
        "cell_x", "cell_y", "n_cells", "n_posts", "n_authors", "longitude", "latitude"
    )
