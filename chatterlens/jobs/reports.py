"""Spark SQL reports on the archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Post, author and reaction counts by author profile language and time zone. Posts archived more
# than once are deduplicated by taking the maximum of each field.
AUDIENCE_BY_LOCALE = """
WITH distinct_posts AS (
    SELECT
        max(post.user.id_str) AS author,
        coalesce(max(post.user.lang), 'unknown') AS lang,
        coalesce(max(post.user.time_zone), 'unknown') AS time_zone,
        max(post.user.verified) AS verified,
        max(in_reply_to_user_id_str) AS addressee,
        max(retweeted_status.id_str) AS original,
        coalesce(max(quote_count), 0L) + coalesce(max(reply_count), 0L)
            + coalesce(max(retweet_count), 0L) + coalesce(max(favorite_count), 0L) AS reactions
    FROM IDENTIFIER(:table) AS post
    WHERE id_str IS NOT NULL
    GROUP BY id_str
)
SELECT lang, time_zone,
    count(*) AS n_posts,
    count(DISTINCT author) AS n_authors,
    count_if(verified) AS n_verified,
    count(addressee) AS n_addressed,
    count(original) AS n_reposts,
    sum(reactions) AS reactions
FROM distinct_posts
GROUP BY lang, time_zone
"""


def audience_by_locale(spark: SparkSession, table: str) -> DataFrame:
    """Run ``AUDIENCE_BY_LOCALE`` on a table registered with ``register_post_table``."""
    return spark.sql(AUDIENCE_BY_LOCALE, {"table": table})
