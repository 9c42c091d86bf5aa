"""DuckDB SQL equivalents of the ``stream_jobs`` queries."""

from chatterlens.plans.common_sql import (
    COUNT_POINTS,
    FINISHED_LINES,
    MESSAGES,
    POSTS,
    SEVEN_HOURS,
    TIMED_MESSAGES,
    count_json,
    hashtags,
    json_bool,
    json_int,
    pairs,
    rule_matches,
    tagged,
    top_phrases,
)


def _windowed(window_seconds: int) -> str:
    """Build SQL adding ``delivery``, shifted ``event_time`` and window to timestamped messages."""
    return f"""
    SELECT *, epoch_ms((ms // 1000 - {SEVEN_HOURS}) * 1000) AS event_time,
        time_bucket(INTERVAL {window_seconds} SECOND, event_time) AS window_start,
        window_start + INTERVAL {window_seconds} SECOND AS window_end
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY epoch_ms(msg_time) // 43200000) AS delivery
        FROM ({MESSAGES})
    )
    WHERE ms IS NOT NULL"""


def _on_time_events(delay_minutes: int) -> str:
    """Build SQL selecting the ``events`` that arrived before the watermark closed their window."""
    return f"""
    SELECT * FROM events
    JOIN (
        SELECT delivery, max(max(event_time)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL {delay_minutes} MINUTE AS watermark
        FROM events
        GROUP BY delivery
    ) USING (delivery)
    WHERE watermark IS NULL OR window_end > watermark"""


def _window_closed_predicate(delay_minutes: int) -> str:
    return f"window_end <= (SELECT max(event_time) FROM events) - INTERVAL {delay_minutes} MINUTE"


_COUNT_JSON_EXPR = f"{count_json('window_start', 'window_end', 'count(*)')} AS value"

MENTION_COUNT_JOB = f"""
WITH events AS ({_windowed(60)})
SELECT window_start, window_end, count(*) AS count, {_COUNT_JSON_EXPR}
FROM events
WHERE {_window_closed_predicate(1)}
GROUP BY 1, 2"""

MENTION_COUNT_RESTART = f"""
WITH events AS ({_windowed(60)})
SELECT window_start, window_end, count(*) AS count
FROM ({_on_time_events(1)})
WHERE {_window_closed_predicate(1)}
GROUP BY 1, 2"""

MENTION_COUNT_FIVE_MINUTE_FILES = f"""
WITH events AS ({_windowed(300)})
SELECT window_start, window_end, count(*) AS count FROM events WHERE {_window_closed_predicate(10)} GROUP BY 1, 2"""

MENTION_COUNT_UPDATES = f"""
WITH events AS ({_windowed(300)})
SELECT CAST(delivery AS INTEGER) AS delivery, window_start, window_end,
    CAST(sum(count(*)) OVER (PARTITION BY window_start ORDER BY delivery) AS BIGINT) AS count
FROM ({_on_time_events(10)})
GROUP BY delivery, window_start, window_end"""

MENTION_COUNT_COMPLETE = f"""
SELECT window_start, window_end, count(*) AS count, {_COUNT_JSON_EXPR} FROM ({_windowed(60)}) GROUP BY 1, 2"""

STREAM_UNIQUE_POST_COUNTS = f"""
WITH events AS (SELECT * FROM ({_windowed(60)}) WHERE id_str IS NOT NULL)
SELECT window_start, window_end, count(DISTINCT (id_str, event_time)) AS count
FROM events
WHERE {_window_closed_predicate(1)}
GROUP BY 1, 2"""

STREAM_COUNT_UPSERT = f"""
SELECT window_start, window_end, count, msg_offset
FROM ({COUNT_POINTS})
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY window_start, window_end)"""

KEYED_POST_IDS = f"""
SELECT user_id AS msg_key, doc ->> 'id' AS msg_value
FROM ({MESSAGES})
WHERE regexp_full_match(CAST(doc -> 'id' AS VARCHAR), '-?[0-9]{{1,38}}')"""

LANDED_LINES = r"""
SELECT regexp_replace(decode(msg_value), '[\r\n]', ' ', 'g') AS line
FROM post_messages
WHERE octet_length(msg_value) > 0"""

ARCHIVE_LANDING_JOB = f"""
SELECT sha256(line) AS line_sha256, strlen(line) AS n_bytes, count(*) AS copies
FROM ({LANDED_LINES})
GROUP BY line"""

MESSAGE_QUARANTINE = f"""
SELECT msg_offset,
    CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'delete') IS NOT NULL OR (doc ->> 'limit') IS NOT NULL THEN 'notice'
        WHEN id_str IS NULL OR id_str = '' THEN 'no_id'
        WHEN ms IS NULL THEN 'no_time'
        WHEN text IS NULL THEN 'no_text'
        ELSE 'ok' END AS status,
    id_str
FROM ({MESSAGES})"""

POST_TABLE_MERGE = f"""
WITH messages AS ({MESSAGES}),
versions AS (
    SELECT id_str, text, timestamp_ms, favorite_count, CAST(NULL AS BIGINT) AS msg_offset FROM posts
    UNION ALL
    SELECT id_str, text, doc ->> 'timestamp_ms', {json_int("$.favorite_count")}, msg_offset
    FROM messages
)
SELECT * FROM versions
WHERE id_str IS NOT NULL
    AND NOT EXISTS (FROM messages WHERE (doc ->> '$.delete.status.id_str') = versions.id_str)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_str
    ORDER BY msg_offset DESC NULLS LAST, favorite_count DESC NULLS LAST,
        timestamp_ms DESC NULLS LAST, text DESC NULLS LAST
)"""

INCREMENTAL_PAIR_STATS = f"""
SELECT phrases, count(*) AS count, avg(distance) AS mean, stddev_pop(distance) AS sd,
    count(DISTINCT file_name) AS n_files
FROM ({pairs(FINISHED_LINES)})
GROUP BY phrases"""

STREAM_TOP_COLLOCATIONS = top_phrases(MESSAGES)

STREAM_TAG_POSTS = f"""
SELECT msg_offset, id_str, rank, phrases, text FROM ({tagged(MESSAGES, top_phrases(POSTS))})"""

STREAM_TOP_HASHTAGS = f"""
SELECT hour_start,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, tag)
        AS INTEGER) AS rank,
    tag, count(*) AS n_posts
FROM (
    SELECT epoch_ms(ms // 3600000 * 3600000) AS hour_start, unnest({hashtags("text")}) AS tag
    FROM ({TIMED_MESSAGES})
)
GROUP BY hour_start, tag
QUALIFY rank <= 5"""

STREAM_RULE_SLIDING_COUNTS = f"""
WITH events AS (
    SELECT rule_id, epoch_ms(ms) AS event_time,
        epoch_ms((ms // 60000 - unnest(range(5))) * 60000) AS window_start
    FROM ({rule_matches(TIMED_MESSAGES)})
)
SELECT rule_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS count
FROM events
WHERE {_window_closed_predicate(10)}
GROUP BY rule_id, window_start"""

STREAM_SPIKE_ALERTS = f"""
WITH RECURSIVE events AS MATERIALIZED (SELECT rule_id, ms FROM ({rule_matches(TIMED_MESSAGES)})),
counts AS (SELECT rule_id, ms // 300000 AS slot, count(*) AS count FROM events GROUP BY 1, 2),
spikes AS MATERIALIZED (
    SELECT *, coalesce(sum(count) OVER (
        PARTITION BY rule_id ORDER BY slot RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
    ), 0) AS earlier
    FROM counts
    QUALIFY count >= 5 AND 12 * count >= 3 * earlier
),
alerts(rule_id, slot) AS (
    SELECT rule_id, min(slot) FROM spikes GROUP BY rule_id
    UNION ALL
    SELECT spikes.rule_id, min(spikes.slot)
    FROM alerts JOIN spikes ON spikes.rule_id = alerts.rule_id AND spikes.slot > alerts.slot + 5
    GROUP BY spikes.rule_id
)
SELECT rule_id, epoch_ms(slot * 300000) AS window_start, count, earlier / 12 AS baseline
FROM alerts JOIN spikes USING (rule_id, slot)
WHERE (slot + 1) * 300000 <= (SELECT max(ms) FROM events) - 600000"""

STREAM_AUTHOR_SESSIONS = f"""
WITH events AS (
    SELECT user_id, ms, reposted_id,
        coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000, true) AS opens
    FROM ({TIMED_MESSAGES})
    WHERE user_id IS NOT NULL
)
SELECT user_id, epoch_ms(min(ms)) AS first_time, epoch_ms(max(ms)) AS last_time,
    count(*) AS n_messages, count(reposted_id) AS n_reposts
FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY ms) AS session FROM events)
GROUP BY user_id, session
HAVING max(ms) <= (SELECT max(ms) FROM events) - 2400000"""

STREAM_FIRST_REPLIES = f"""
WITH messages AS (
    SELECT id_str, user_id, ms, doc ->> 'in_reply_to_user_id_str' AS addressee_id,
        doc ->> 'in_reply_to_status_id_str' AS parent
    FROM ({TIMED_MESSAGES})
)
SELECT request.id_str, request.addressee_id, epoch_ms(request.ms) AS posted_at,
    epoch_ms(min(answer.ms)) AS answered_at
FROM messages AS request
LEFT JOIN messages AS answer
    ON answer.parent = request.id_str AND answer.user_id = request.addressee_id
        AND answer.ms BETWEEN request.ms AND request.ms + 3600000
WHERE request.id_str IS NOT NULL AND request.addressee_id IS NOT NULL
GROUP BY 1, 2, 3"""

STREAM_AUTHOR_UPSERT = f"""
SELECT user_id, doc ->> '$.user.screen_name' AS screen_name, doc ->> '$.user.location' AS location,
    {json_int("$.user.followers_count")} AS followers_count,
    {json_bool("$.user.verified")} AS verified, epoch_ms(min(ms) OVER author) AS first_seen,
    epoch_ms(max(ms) OVER author) AS last_seen, count(*) OVER author AS n_messages
FROM ({TIMED_MESSAGES})
WHERE user_id IS NOT NULL
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ms DESC, msg_offset DESC) = 1"""

STREAM_CHART_SERIES = f"""
SELECT msg_offset, window_end, CAST(count(*) OVER shown AS INTEGER) AS n_points,
    CAST(to_json(list([hour(window_end) * 60 + minute(window_end), count]) OVER shown) AS VARCHAR)
        AS series,
    lag(msg_offset, 20) OVER (ORDER BY msg_offset) AS removed_offset
FROM ({COUNT_POINTS})
WINDOW shown AS (ORDER BY msg_offset ROWS 19 PRECEDING)"""
