"""Story detection: track clusters of words that many authors use together over time.

Time is bucketed into numbered periods. A cluster of co-occurring words within one period is an
*episode*, identified by ``<period>:<minimum word>``. Successive episodes that share words, with at
most a short gap between them, form a *story*, identified by its first episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from chatterlens.functions.columns import exprs
from chatterlens.operators.graphs import connected_components, find_roots
from chatterlens.operators.joins import even_lookup, lookup, shuffle_join
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.tokens import MAX_DISTANCE
from chatterlens.sources.scratch import materialize

MIN_AUTHORS = 3
MIN_DICE = 0.5
MIN_EPISODE_WORDS = 3
MIN_SHARED_WORDS = 2
KEYWORDS = 8


def episode_words(posts: DataFrame) -> DataFrame:
    """Cluster each period's words into episodes, given ``period``, ``author`` and ``tokens``.

    Two words are connected if enough authors use them near each other, relative to the authors
    who use each word (the Dice coefficient). Counting distinct authors prevents a single
    high-volume account from creating a story.
    """
    # Also pair each word with itself to get its own author count from the same aggregation.
    cooccurrences = (
        posts.selectExpr("*", "posexplode(tokens) AS (place, word)")
        .selectExpr(
            "*", f"explode(slice(tokens, place + 1, {MAX_DISTANCE + 1})) AS near"
        )
        .groupBy(
            "period",
            *exprs("least(word, near) AS word", "greatest(word, near) AS near"),
        )
        .agg(expr("count(DISTINCT author) AS authors"))
        .filter(f"authors >= {MIN_AUTHORS}")
    )
    counts = materialize(
        cooccurrences.selectExpr(
            "*", "period || ':' || word AS node", "period || ':' || near AS other"
        )
    )
    words = counts.filter("word = near").select("node", "period", "word", "authors")
    edges = lookup(
        counts.filter("word <> near"), words.selectExpr("node", "authors AS a"), "node"
    )
    edges = lookup(edges, words.selectExpr("node AS other", "authors AS b"), "other")
    components = connected_components(
        edges.filter(f"2 * authors >= {MIN_DICE} * (a + b)")
    )
    episode_ids = (
        components.groupBy("component")
        .agg(*exprs("min(node) AS episode", "count(*) AS size"))
        .filter(f"size >= {MIN_EPISODE_WORDS}")
    )
    clustered_words = even_lookup(
        lookup(components, episode_ids, "component"), words, "node"
    )
    return clustered_words.select("period", "word", "episode", "authors")


def assign_posts(posts: DataFrame, words: DataFrame) -> DataFrame:
    """Assign each post to the ``episode`` in its period with the largest word overlap, if any."""
    keys = ("msg_offset", "id_str", "author", "period")
    post_words = posts.selectExpr(*keys, "explode(array_distinct(tokens)) AS word")
    join_key = "period || ':' || word AS node"
    matches = lookup(
        post_words.selectExpr(*keys, join_key),
        words.selectExpr(join_key, "episode"),
        "node",
    )
    overlaps = (
        matches.groupBy(*keys, "episode").count().filter(f"count >= {MIN_SHARED_WORDS}")
    )
    return overlaps.groupBy(*keys).agg(
        expr("min_by(episode, (-count, episode)) AS episode")
    )


def describe_episodes(words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each episode's ``period``, top ``keywords``, ``n_posts`` and ``n_authors``."""
    top_words = top_rows(words, [desc("authors"), "word"], KEYWORDS, per=["episode"])
    keywords = top_words.groupBy("episode", "period").agg(
        expr(
            "array_join(sort_array(collect_list(struct(rank, word))).word, ' ') AS keywords"
        )
    )
    counts = assignments.groupBy("episode").agg(
        *exprs(
            "count(DISTINCT id_str) AS n_posts", "count(DISTINCT author) AS n_authors"
        )
    )
    return even_lookup(keywords, counts, "episode", "left").fillna(
        0, ["n_posts", "n_authors"]
    )


def _link_closest_episodes(words: DataFrame, max_gap: int) -> DataFrame:
    """Find each episode's predecessor (``source``) and successor (``heir``).

    Candidates that share enough words are ranked by smallest time gap, then largest word overlap.
    """
    with_gaps = words.selectExpr("*", f"explode(sequence(0, {max_gap})) AS gap")
    successors = with_gaps.selectExpr(
        "period - gap - 1 AS period", "gap", "word", "episode AS later"
    )
    bidirectional_links = "stack(2, episode, NULL, later, later, episode, NULL) AS (episode, source, heir)"
    overlaps = (
        shuffle_join(words, successors, ["period", "word"])
        .groupBy("episode", "later", "gap")
        .count()
        .filter(f"count >= {MIN_SHARED_WORDS}")
        .selectExpr("gap", "count", bidirectional_links)
    )
    closest = "min_by({0}, (gap, -count, {0})) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    return overlaps.groupBy("episode").agg(
        *exprs(closest.format("source"), closest.format("heir"))
    )


def _with_story_ids(episodes: DataFrame) -> DataFrame:
    """Propagate ``story_id`` along chains of episodes that are mutual best matches."""
    predecessors = episodes.selectExpr(
        "episode AS source", "heir AS chosen", "nvl(story_id, episode) AS parent"
    )
    mutual_links = lookup(episodes, predecessors, "source").filter(
        "is_fresh AND chosen = episode"
    )
    node_roots = materialize(
        find_roots(mutual_links.selectExpr("episode AS node", "parent"))
    )
    episode_roots = node_roots.selectExpr("node AS episode", "root")
    with_roots = even_lookup(episodes, episode_roots, "episode", "left")
    return with_roots.withColumn("story_id", coalesce("story_id", "root", "episode"))


def _with_linked_episode(episodes: DataFrame, link_col: str) -> DataFrame:
    """Add the story id, post count and period of each episode's ``source`` or ``heir``."""
    linked = episodes.select("episode", "story_id", "n_posts", "period")
    return lookup(
        episodes,
        linked.toDF(link_col, "linked", "linked_posts", "linked_at"),
        link_col,
        "left",
    )


def continue_stories(
    words: DataFrame,
    episodes: DataFrame,
    previous: DataFrame,
    periods: range,
    max_gap: int,
) -> DataFrame:
    """Return story lifecycle events for the ``periods`` covered by ``episodes``.

    ``previous`` has the ``episode``, ``story_id``, ``period``, ``keywords`` and ``n_posts`` of the
    preceding ``max_gap + 1`` periods, and ``words`` covers both ranges. An episode continues a
    story if it and the story's last episode are mutual best matches. The ``event`` is one of:

    - ``emerged``: a new story with no predecessor;
    - ``split``: a new story that branched from ``related_story``;
    - ``grew``, ``held`` or ``shrank``: a story continued with a higher, equal or lower post count;
    - ``merged``: a story ended by merging into ``related_story``;
    - ``faded``: a story ended with no successor; emitted only once ``max_gap`` is exceeded.
    """
    new_episodes = episodes.withColumn("is_fresh", lit(True))
    all_episodes = new_episodes.unionByName(previous, allowMissingColumns=True)
    linked = even_lookup(
        all_episodes,
        materialize(_link_closest_episodes(words, max_gap)),
        "episode",
        "left",
    )
    story_episodes = materialize(_with_story_ids(materialize(linked)))

    with_predecessor = _with_linked_episode(story_episodes, "source").filter("is_fresh")
    active_events = with_predecessor.selectExpr(
        "story_id",
        "period",
        """CASE WHEN linked IS NULL THEN 'emerged' WHEN linked <> story_id THEN 'split'
            WHEN n_posts > linked_posts THEN 'grew' WHEN n_posts < linked_posts THEN 'shrank'
            ELSE 'held' END AS event""",
        "nullif(linked, story_id) AS related_story",
        "n_posts",
        "n_authors",
        "keywords",
        "episode",
    )
    emit_period = expr(f"nvl(linked_at, period + {max_gap + 1})")
    with_successor = _with_linked_episode(story_episodes, "heir").filter(
        emit_period.between(periods.start, periods.stop - 1)
    )
    end_events = with_successor.filter("linked IS DISTINCT FROM story_id").selectExpr(
        "story_id",
        "nvl(linked_at, period + 1) AS period",
        "IF(linked IS NULL, 'faded', 'merged') AS event",
        "linked AS related_story",
        "0L AS n_posts",
        "0L AS n_authors",
        "keywords",
    )
    return active_events.unionByName(end_events, allowMissingColumns=True)
