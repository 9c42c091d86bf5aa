"""Audience segments: authors clustered by the size and activity of their accounts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, log1p

from chatterlens.functions.columns import exprs
from chatterlens.operators.posts import USER_ID
from chatterlens.sources.scratch import materialize

MEASURES = ("followers_count", "friends_count", "statuses_count", "favourites_count")


def segment_authors(
    posts: DataFrame, num_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each author's maximum account metrics and their ``segment``.

    Segments are k-means clusters of the log-transformed metrics, numbered from 1 by ascending
    follower count. The lowest-cost model from ``restarts`` seeded runs is used.
    """
    authors = materialize(
        posts.filter("user.id_str IS NOT NULL")
        .groupBy(expr(USER_ID))
        .agg(*exprs(*(f"greatest(max(user.{name}), 0) AS {name}" for name in MEASURES)))
    )
    if len(authors.select(*MEASURES).distinct().take(2)) < 2:
        return authors.withColumn("segment", lit(1))
    points = authors.withColumn(
        "features", array_to_vector(array(*map(log1p, MEASURES)))
    )
    models = (
        KMeans(k=num_segments, seed=seed, tol=1e-2).fit(points)
        for seed in range(restarts)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    means = clustered.groupBy("prediction").agg(avg(log1p(MEASURES[0])).alias("size"))
    sorted_ids = [
        row.prediction for row in means.orderBy("size", "prediction").take(num_segments)
    ]
    segment = array_position(lit(sorted_ids), col("prediction")).cast("int")
    return clustered.select(*authors.columns, segment.alias("segment"))
