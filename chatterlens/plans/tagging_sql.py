"""DuckDB SQL equivalents of the ``tagging`` queries."""

from chatterlens.plans.common_sql import (
    POSTS,
    TIMED_POSTS,
    highlights,
    pairs,
    statistics,
    substring_matches,
    tagged,
    top_phrases,
)

_TAGGED_POSTS = tagged(POSTS, top_phrases(POSTS))

TAG_POSTS = f"SELECT id_str, rank, phrases, text FROM ({_TAGGED_POSTS})"

PHRASE_HIGHLIGHTS = highlights(POSTS)

HIGHLIGHTS_BY_REACH = f"""
WITH authors AS (
    SELECT phrases, text, user_id, max("user".followers_count) AS followers
    FROM ({_TAGGED_POSTS})
    GROUP BY ALL
),
texts AS (
    SELECT phrases, text, count(user_id) AS n_authors,
        CAST(coalesce(sum(followers) FILTER (user_id IS NOT NULL), 0) AS BIGINT) AS reach
    FROM authors
    GROUP BY ALL
)
SELECT phrases,
    CAST(row_number() OVER (PARTITION BY phrases ORDER BY reach DESC, text) AS INTEGER) AS position,
    text, n_authors, reach
FROM texts
QUALIFY position <= 3"""

SAMPLE_TAGGED_POSTS = f"""
SELECT phrases,
    CAST(row_number() OVER (PARTITION BY phrases ORDER BY sha256(id_str)) AS INTEGER) AS position,
    id_str, min(text) AS text,
    count(*) OVER (PARTITION BY phrases) / least(count(*) OVER (PARTITION BY phrases), 20) AS weight
FROM ({_TAGGED_POSTS})
WHERE id_str IS NOT NULL
GROUP BY phrases, id_str
QUALIFY position <= 20"""

PHRASE_HOURLY_VOLUME = f"""
WITH hours AS (SELECT ms // 3600000 AS hour, count(*) AS n_all FROM ({TIMED_POSTS}) GROUP BY 1),
volumes AS (
    SELECT phrases, ms // 3600000 AS hour, count(*) AS n_posts FROM ({_TAGGED_POSTS}) GROUP BY 1, 2
)
SELECT phrases, epoch_ms(hour * 3600000) AS hour_start, n_posts, n_posts / n_all AS share,
    CAST(sum(n_posts) OVER (PARTITION BY phrases ORDER BY hour) AS BIGINT) AS running_posts
FROM volumes JOIN hours USING (hour)"""

TAG_MATCH_AUDIT = f"""
WITH numbered AS MATERIALIZED (SELECT row_no, text FROM ({POSTS})),
top AS MATERIALIZED ({top_phrases("FROM numbered")}),
held AS (SELECT DISTINCT row_no, phrases, true AS with_pair FROM ({pairs("FROM numbered")})),
matched AS (
    SELECT row_no, phrases, rank = min(rank) OVER (PARTITION BY row_no) AS is_best
    FROM ({substring_matches("FROM numbered", "FROM top")})
)
SELECT rank, phrases, count(with_pair) AS n_with_pair, count(is_best) AS n_matched,
    count(is_best) FILTER (with_pair) AS n_both, count(*) FILTER (is_best) AS n_tagged
FROM top JOIN (FROM held FULL JOIN matched USING (row_no, phrases)) USING (phrases)
GROUP BY ALL"""

PHRASE_CONCORDANCE = f"""
SELECT id_str, phrases, position,
    coalesce(array_to_string(tokens[greatest(position - 3, 1):position - 1], ' '), '')
        AS left_context,
    array_to_string(tokens[position:position + distance], ' ') AS span,
    coalesce(array_to_string(tokens[position + distance + 1:position + distance + 3], ' '), '')
        AS right_context
FROM ({pairs(POSTS)})
WHERE phrases IN (SELECT phrases FROM ({top_phrases(POSTS)}))"""

TAG_POSTS_ALL_PHRASES = f"""
WITH pairs AS MATERIALIZED (SELECT row_no, id_str, phrases, distance FROM ({pairs(POSTS)})),
dictionary AS (
    SELECT phrases, row_number() OVER (ORDER BY variance, count DESC, phrases) AS place
    FROM ({statistics("FROM pairs")})
    WHERE count >= 5 AND variance > 0
)
SELECT id_str, min(place) AS rank, arg_min(phrases, place) AS phrases,
    CAST(count(DISTINCT place) AS INTEGER) AS n_phrases
FROM pairs JOIN dictionary USING (phrases)
GROUP BY row_no, id_str"""
