"""DuckDB reference SQL for the ``batch_jobs`` queries."""

from chatterlens.plans.common_sql import (
    COUNT_POINTS,
    FINISHED_LINES,
    LINES,
    POSTS,
    WHITESPACE,
    cleaned,
    documents,
    highlights,
    json_bool,
    json_int,
    pairs,
    tagged,
    top_phrases,
    words,
)
from chatterlens.plans.stream_jobs_sql import LANDED_LINES, MENTION_COUNT_JOB

ARCHIVE_COLLOCATION_JOB = f"""
SELECT phrases, CAST(mean AS FLOAT) AS mean, CAST(sd AS FLOAT) AS sd,
    CAST(count AS INTEGER) AS count, CAST(cov AS FLOAT) AS cov
FROM ({top_phrases(FINISHED_LINES)})"""

ARCHIVE_TAGGING_JOB = f"""
SELECT phrases, text FROM ({tagged(FINISHED_LINES, top_phrases(FINISHED_LINES))})"""

HIGHLIGHTS_JOB = f"""
SELECT *, CAST(json_object('phrases', phrases, 'count', count, 'text', text) AS VARCHAR) AS payload
FROM ({highlights(FINISHED_LINES)})
ORDER BY rank
LIMIT 10"""

KEYWORD_FEED_JOB = f"""
SELECT CAST(NULL AS VARCHAR) AS msg_key, id_str, user_id, reposted_id, timestamp_ms, text
FROM ({POSTS})
WHERE list_contains({words(cleaned("text"))}, 'target')"""

ARCHIVE_TABLE_JOB = f"""
SELECT id_str, doc ->> 'created_at' AS created_at, text, doc ->> 'timestamp_ms' AS timestamp_ms,
    doc ->> 'in_reply_to_status_id_str' AS in_reply_to_status_id_str,
    {json_int("$.favorite_count")} AS favorite_count, user_id,
    doc ->> '$.user.screen_name' AS screen_name, {json_bool("$.user.verified")} AS verified,
    {json_int("$.user.followers_count")} AS followers_count, reposted_id,
    TRY_CAST(doc ->> '$.coordinates.coordinates[0]' AS DOUBLE) AS longitude,
    TRY_CAST(doc ->> '$.coordinates.coordinates[1]' AS DOUBLE) AS latitude
FROM ({LINES})
WHERE regexp_matches(line, '[^{WHITESPACE}]')"""

ARCHIVE_COMPACTION = f"""
SELECT id_str, CAST(epoch_ms(ms) AS DATE) AS day, user_id, text,
    doc ->> 'timestamp_ms' AS timestamp_ms, {json_int("$.favorite_count")} AS favorite_count
FROM ({FINISHED_LINES})
WHERE id_str IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY file_name DESC, line_no DESC) = 1"""

_MINUTE_OF_DAY = (
    "CAST(60 * hour(window_end) + minute(window_end) AS INTEGER) AS minute_of_day"
)

CHART_SERIES_JOB = f"""
SELECT CAST(row_number() OVER (ORDER BY msg_offset) AS INTEGER) AS position, msg_offset,
    window_end, {_MINUTE_OF_DAY}, count
FROM (SELECT * FROM ({COUNT_POINTS}) ORDER BY msg_offset DESC LIMIT 20)"""

_LANDED_POSTS = documents(f"({LANDED_LINES})", "line")

TOPIC_TO_DASHBOARD_JOB = f"""
SELECT 'chart' AS panel, CAST(row_number() OVER (ORDER BY window_end) AS INTEGER) AS position,
    {_MINUTE_OF_DAY}, CAST(NULL AS VARCHAR) AS phrases, count, CAST(NULL AS VARCHAR) AS text
FROM (SELECT * FROM ({MENTION_COUNT_JOB}) ORDER BY window_end DESC LIMIT 20)
UNION ALL
SELECT 'highlights', CAST(row_number() OVER (ORDER BY rank) AS INTEGER), NULL, phrases, count, text
FROM (SELECT * FROM ({highlights(_LANDED_POSTS)}) ORDER BY rank LIMIT 10)"""

_REACTIONS = " + ".join(
    f"coalesce(CAST(max({json_int(f'$.{kind}_count')}) AS BIGINT), 0)"
    for kind in ("quote", "reply", "retweet", "favorite")
)

ARCHIVE_SQL_REPORT = f"""
SELECT lang, time_zone, count(*) AS n_posts, count(DISTINCT author) AS n_authors,
    count(*) FILTER (verified) AS n_verified, count(addressee) AS n_addressed,
    count(original) AS n_reposts, CAST(sum(reactions) AS BIGINT) AS reactions
FROM (
    SELECT coalesce(max(doc ->> '$.user.lang'), 'unknown') AS lang,
        coalesce(max(doc ->> '$.user.time_zone'), 'unknown') AS time_zone, max(user_id) AS author,
        max({json_bool("$.user.verified")}) AS verified, max(reposted_id) AS original,
        max(doc ->> 'in_reply_to_user_id_str') AS addressee, {_REACTIONS} AS reactions
    FROM ({LINES})
    WHERE id_str IS NOT NULL
    GROUP BY id_str
)
GROUP BY ALL"""

_COMBINED_LINES = f"""(
    SELECT line, finished FROM ({LINES}) UNION ALL SELECT line, true FROM ({LANDED_LINES})
)"""
_COMBINED_FINISHED_LINES = (
    f"SELECT * FROM ({documents(_COMBINED_LINES, 'line')}) WHERE finished"
)

SHARED_ARCHIVE_JOB = f"""
WITH texts AS ({_COMBINED_FINISHED_LINES}), top AS ({top_phrases("FROM texts")}),
occurrences AS ({pairs("FROM texts")})
SELECT 'table' AS output, 'rows' AS item, count(*) AS count
FROM {_COMBINED_LINES}
WHERE regexp_matches(line, '[^{WHITESPACE}]')
UNION ALL SELECT 'review_stats', phrases, count FROM top
UNION ALL SELECT 'review', phrases, count(*) FROM ({tagged("FROM texts", "FROM top")}) GROUP BY ALL
UNION ALL SELECT 'pair_stats', 'rows', count(DISTINCT phrases) FROM occurrences
UNION ALL SELECT 'pair_stats', 'occurrences', count(*) FROM occurrences
UNION ALL SELECT 'compacted', 'rows', count(DISTINCT id_str) FROM texts"""
