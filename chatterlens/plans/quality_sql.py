"""DuckDB reference SQL for the queries in ``quality``."""

from chatterlens.plans.common_sql import (
    LINES,
    MESSAGES,
    SEVEN_HOURS,
    TIMED_MESSAGES,
    millis,
)

PARSE_POST_MESSAGES = f"""
SELECT msg_offset, TRY_CAST(doc ->> 'id' AS DECIMAL(38, 0)) AS id, id_str, text,
    doc ->> 'lang' AS lang, user_id, reposted_id, doc ->> 'truncated' AS truncated,
    doc ->> 'favorite_count' AS favorite_count, epoch_ms(ms // 1000 * 1000) AS event_time,
    event_time - INTERVAL 7 HOUR AS shifted_time
FROM ({MESSAGES})"""

WATERMARK_LOSS_REPORT = f"""
WITH marked AS (
    SELECT ms // 60000 * 60 + 60 AS window_end,
        max(ms // 1000) OVER (
            ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM ({TIMED_MESSAGES})
)
SELECT delay_seconds, count(window_end) AS n_messages,
    count(*) FILTER (window_end <= newest - delay_seconds) AS n_lost,
    count(DISTINCT window_end) FILTER (window_end <= newest - delay_seconds) AS n_windows_short
FROM (SELECT unnest([0, 60, 600, 3600, 21600]) AS delay_seconds) LEFT JOIN marked ON true
GROUP BY delay_seconds"""

FEED_OUTAGES = f"""
WITH gaps AS (
    SELECT lag(arrived) OVER (ORDER BY arrived) AS since, arrived AS until
    FROM (SELECT DISTINCT epoch_us(msg_time) AS arrived FROM post_messages)
    QUALIFY until - since >= 300000000
)
SELECT make_timestamp(since) AS silent_from, make_timestamp(until) AS silent_until,
    (until - since) / 1000000 AS gap_seconds, count(ms) AS n_delayed
FROM gaps
LEFT JOIN ({TIMED_MESSAGES})
    ON ms * 1000 > since AND ms * 1000 < until AND epoch_us(msg_time) >= until
GROUP BY since, until"""

ARCHIVE_FILE_AUDIT = f"""
SELECT file_name, finished, count(*) AS n_lines, count(*) - count(doc) AS n_malformed,
    count(id_str) AS n_posts, count(id_str) FILTER (copy > 1) AS n_repeats,
    epoch_ms(min(ms) FILTER (id_str IS NOT NULL)) AS first_time,
    epoch_ms(max(ms) FILTER (id_str IS NOT NULL)) AS last_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY file_name, line_no) AS copy
    FROM ({LINES})
)
GROUP BY file_name, finished"""

ARCHIVE_SCHEMA_PROFILE = f"""
WITH RECURSIVE fields(file_name, line_no, keys, value) AS (
    SELECT file_name, line_no, CAST([] AS VARCHAR[]), CAST(doc AS JSON) FROM ({LINES})
    UNION ALL
    SELECT file_name, line_no, list_append(keys, unnest(json_keys(value))),
        unnest(json_extract(value, '$.*'))
    FROM fields
    WHERE json_type(value) = 'OBJECT'
)
SELECT array_to_string(keys, '.') AS path,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(value)) END AS json_type,
    count(DISTINCT (file_name, line_no)) AS n_lines, min(file_name) AS first_file
FROM fields
WHERE len(keys) > 0
GROUP BY 1, 2"""

TOPIC_ARCHIVE_RECONCILIATION = f"""
WITH copies AS (
    SELECT id_str, 'topic' AS place FROM ({MESSAGES})
    UNION ALL SELECT id_str, IF(finished, 'finished', 'unfinished') FROM ({LINES})
)
SELECT id_str, count(*) FILTER (place = 'topic') AS n_topic,
    count(*) FILTER (place = 'finished') AS n_finished,
    count(*) FILTER (place = 'unfinished') AS n_unfinished,
    CASE WHEN n_topic = 0 THEN 'archive_only' WHEN n_topic = count(*) THEN 'topic_only'
        WHEN n_finished = 0 THEN 'unfinished_only' ELSE 'copies_differ' END AS status
FROM copies
WHERE id_str IS NOT NULL
GROUP BY id_str
HAVING n_topic <> n_finished OR n_unfinished > 0"""

ARCHIVE_PENDING_DELETIONS = f"""
SELECT file_name, count(DISTINCT id_str) AS n_posts, count(*) AS n_lines
FROM ({LINES})
WHERE id_str IN (
    SELECT doc ->> '$.delete.status.id_str'
    FROM (SELECT doc FROM ({MESSAGES}) UNION ALL SELECT doc FROM ({LINES}))
)
GROUP BY file_name"""

WITHHELD_POST_COUNTS = f"""
WITH notices AS (
    SELECT {millis("(doc ->> '$.limit.timestamp_ms')")} AS sent,
        {millis("(doc ->> '$.limit.track')")} AS total
    FROM ({MESSAGES})
),
entries AS (
    SELECT ms, 1 AS posts, 0 AS reported FROM ({TIMED_MESSAGES})
    UNION ALL SELECT sent, 0, IF(rise < 0, total, coalesce(rise, 0))
    FROM (
        SELECT *, total - lag(total) OVER (ORDER BY sent, total) AS rise
        FROM notices
        WHERE COLUMNS(*) IS NOT NULL
    )
)
SELECT epoch_ms((ms // 60000 * 60 - {SEVEN_HOURS}) * 1000) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end, CAST(sum(posts) AS BIGINT) AS delivered,
    CAST(sum(reported) AS BIGINT) AS withheld, delivered + withheld AS corrected
FROM entries
GROUP BY window_start"""
