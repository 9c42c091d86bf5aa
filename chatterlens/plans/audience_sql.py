"""DuckDB reference SQL for the ``audience`` queries."""

from chatterlens.plans.common_sql import (
    POSTS,
    SEVEN_HOURS,
    TIMED_POSTS,
    folded,
    hashtags,
    millis,
    tokenized,
)


def _deduplicated_posts(source: str) -> str:
    return f"""
    SELECT id_str, min(ms) AS ms, min(user_id) AS user_id, min(reposted_id) AS reposted_id,
        min("user".followers_count) AS followers, min(in_reply_to_status_id_str) AS parent,
        min(in_reply_to_user_id_str) AS addressee
    FROM ({source})
    WHERE id_str IS NOT NULL
    GROUP BY id_str"""


AUTHOR_PROFILE_HISTORY = f"""
WITH snapshots AS (
    SELECT user_id, ms, "user".screen_name AS screen_name, "user".location AS location
    FROM ({TIMED_POSTS})
    WHERE user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, ms ORDER BY screen_name DESC NULLS LAST, location DESC NULLS LAST
    )
),
changes AS (
    SELECT * FROM snapshots
    WINDOW history AS (PARTITION BY user_id ORDER BY ms)
    QUALIFY row_number() OVER history = 1
        OR screen_name IS DISTINCT FROM lag(screen_name) OVER history
        OR location IS DISTINCT FROM lag(location) OVER history
)
SELECT user_id, CAST(row_number() OVER history AS INTEGER) AS version, screen_name, location,
    epoch_ms(ms) AS valid_from, epoch_ms(lead(ms) OVER history) AS valid_to
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY ms)"""

AUTHOR_ACTIVITY = f"""
SELECT user_id, count(*) AS n_posts, CAST(count(DISTINCT ms // 86400000) AS INTEGER) AS n_days,
    count(reposted_id) / count(*) AS repost_share, avg(gap) AS mean_gap,
    stddev_pop(gap) AS sd_gap, sd_gap / nullif(mean_gap, 0) AS gap_cov
FROM (
    SELECT *, (ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms)) / 1000 AS gap
    FROM ({_deduplicated_posts(TIMED_POSTS)})
)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 5"""

MOST_MENTIONED_ACCOUNTS = f"""
WITH mentions AS (
    SELECT day, user_id, unnest(list_distinct(
        regexp_extract_all({folded("text")}, '(^|[^a-z0-9_])@([a-z0-9_]+)', 2)
    )) AS handle
    FROM ({TIMED_POSTS})
)
SELECT day,
    CAST(row_number() OVER (
        PARTITION BY day ORDER BY count(DISTINCT user_id) DESC, count(*) DESC, handle
    ) AS INTEGER) AS rank,
    handle, count(DISTINCT user_id) AS n_authors, count(*) AS n_posts
FROM mentions
GROUP BY day, handle
QUALIFY rank <= 10"""

CLIENT_APP_SHARE = f"""
WITH sent AS (
    SELECT *, substr(source, instr(source, '>') + 1) AS rest,
        IF(contains(source, '>') AND contains(rest, '<'), split_part(rest, '<', 1), source) AS name
    FROM ({POSTS})
    WHERE id_str IS NOT NULL
)
SELECT coalesce(nullif(name, ''), 'unknown') AS app, count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors, count(*) / sum(count(*)) OVER () AS share,
    count(reposted_id) / count(*) AS repost_share
FROM sent
GROUP BY app"""

LOCAL_HOUR_ACTIVITY = f"""
SELECT CAST(isodow(local_time) AS INTEGER) AS weekday,
    CAST(hour(local_time) AS INTEGER) AS local_hour, count(*) AS n_posts,
    count(*) - count("user".utc_offset) AS n_assumed, count(DISTINCT user_id) AS n_authors
FROM (
    SELECT *, epoch_ms(ms) + to_seconds(coalesce("user".utc_offset, -{SEVEN_HOURS})) AS local_time
    FROM ({TIMED_POSTS})
)
GROUP BY 1, 2"""

REPOST_CASCADES = f"""
WITH reposts AS (SELECT * FROM ({_deduplicated_posts(TIMED_POSTS)}) WHERE reposted_id IS NOT NULL),
authors AS (
    SELECT reposted_id, max(followers) AS followers
    FROM reposts
    WHERE user_id IS NOT NULL
    GROUP BY reposted_id, user_id
)
SELECT reposted_id AS original_id, count(*) AS n_reposts, count(DISTINCT user_id) AS n_authors,
    (SELECT CAST(coalesce(sum(followers), 0) AS BIGINT) FROM authors
        WHERE authors.reposted_id = reposts.reposted_id) AS reach,
    epoch_ms(min(ms)) AS first_time,
    epoch_ms(list(ms ORDER BY ms)[(count(*) + 1) // 2]) AS half_time,
    epoch_ms(max(ms)) AS last_time,
    EXISTS (FROM posts WHERE posts.id_str = reposted_id) AS original_seen
FROM reposts
GROUP BY reposted_id"""

REPLY_RESPONSE_TIMES = f"""
WITH merged AS ({_deduplicated_posts(TIMED_POSTS)}),
waits AS (
    SELECT answer.user_id, min(answer.ms - question.ms) / 1000 AS wait
    FROM merged AS answer JOIN merged AS question ON question.id_str = answer.parent
    WHERE question.ms <= answer.ms AND question.user_id <> answer.user_id
    GROUP BY answer.user_id, question.id_str
)
SELECT user_id, count(*) AS n_answered, avg(wait) AS mean_seconds,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY user_id"""

REPLY_THREADS = f"""
WITH RECURSIVE nodes AS MATERIALIZED ({_deduplicated_posts(POSTS)}),
placed(id_str, root_id, depth, root_seen) AS (
    SELECT id_str, coalesce(parent, id_str), IF(parent IS NULL, 0, 1), parent IS NULL
    FROM nodes
    WHERE parent IS NULL OR parent NOT IN (SELECT id_str FROM nodes)
    UNION ALL
    SELECT nodes.id_str, root_id, depth + 1, root_seen
    FROM placed JOIN nodes ON nodes.parent = placed.id_str
)
SELECT id_str, root_id, depth, root_seen, thread_size
FROM nodes
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM placed)
    USING (id_str)"""

ACCOUNT_LINKS = f"""
WITH merged AS ({_deduplicated_posts(POSTS)})
SELECT * FROM (
    SELECT user_id AS source, addressee AS destination FROM merged
    UNION
    SELECT repost.user_id, original.user_id
    FROM merged AS repost JOIN merged AS original ON original.id_str = repost.reposted_id
)
WHERE source <> destination"""

ACCOUNT_INFLUENCE = f"""
WITH RECURSIVE links AS MATERIALIZED ({ACCOUNT_LINKS}),
accounts AS MATERIALIZED (
    SELECT user_id, count(*) FILTER (user_id = destination) AS n_in,
        count(*) FILTER (user_id = source) AS n_out, count(*) OVER () AS n
    FROM (SELECT *, unnest([source, destination]) AS user_id FROM links)
    GROUP BY user_id
),
scores(step, user_id, score, n_in, n_out) AS (
    SELECT 0, user_id, 1 / n, n_in, n_out FROM accounts
    UNION ALL
    SELECT step + 1, user_id, 0.15 / n + 0.85 * (coalesce(received, 0) + unlinked / n), n_in, n_out
    FROM accounts
    LEFT JOIN (
        SELECT destination AS user_id, sum(score / n_out) AS received
        FROM scores JOIN links ON source = scores.user_id
        GROUP BY destination
    ) USING (user_id)
    JOIN (SELECT step, sum(IF(n_out = 0, score, 0)) AS unlinked FROM scores GROUP BY step)
        ON step < 20
)
SELECT user_id, score, n_in, n_out FROM scores WHERE step = 20"""

AUTHOR_RETENTION = f"""
WITH visits AS (SELECT DISTINCT user_id, day FROM ({TIMED_POSTS}) WHERE user_id IS NOT NULL),
authors AS (SELECT min(day) AS cohort_day, list(day) AS days FROM visits GROUP BY user_id)
SELECT cohort_day, day, CAST(day - cohort_day AS INTEGER) AS days_since, count(*) AS cohort_size,
    count(*) FILTER (list_contains(days, day)) AS n_active,
    count(*) FILTER (list_max(days) >= day) AS n_remaining, n_active / cohort_size AS retention
FROM authors JOIN (SELECT DISTINCT day FROM visits) ON day >= cohort_day
GROUP BY cohort_day, day"""

HASHTAG_SPREAD = f"""
WITH RECURSIVE merged AS (
    SELECT id_str, min(user_id) AS user_id, min(ms) AS ms, min(text) AS text,
        min(in_reply_to_user_id_str) AS addressee, min(reposted_id) AS reposted_id
    FROM ({TIMED_POSTS})
    WHERE id_str IS NOT NULL
    GROUP BY id_str
),
links AS (
    SELECT user_id, addressee AS other, ms FROM merged
    UNION SELECT repost.user_id, original.user_id, repost.ms
    FROM merged AS repost JOIN merged AS original ON repost.reposted_id = original.id_str
),
adoptions AS (
    SELECT tag, user_id, min(ms) AS ms
    FROM (SELECT unnest({hashtags("text")}) AS tag, user_id, ms FROM merged)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
sources AS (
    SELECT own.tag, own.user_id, first(other ORDER BY theirs.ms DESC, other) AS source_id
    FROM adoptions AS own
    JOIN links ON links.user_id = own.user_id AND links.ms <= own.ms
    JOIN adoptions AS theirs
        ON theirs.user_id = other AND theirs.tag = own.tag AND theirs.ms < own.ms
    GROUP BY ALL
),
sourced AS (FROM adoptions LEFT JOIN sources USING (tag, user_id)),
traced AS (
    SELECT *, user_id AS origin_id, 0 AS depth FROM sourced WHERE source_id IS NULL
    UNION ALL SELECT sourced.*, origin_id, depth + 1
    FROM sourced JOIN traced ON sourced.tag = traced.tag AND sourced.source_id = traced.user_id
)
SELECT tag, user_id, epoch_ms(ms) AS adopted_at, source_id, origin_id, depth,
    count(*) OVER (PARTITION BY tag, origin_id) AS origin_size
FROM traced"""

_ORIGINAL_POSTS = f"""
SELECT min("user".id_str) AS user_id, min({millis("timestamp_ms")}) AS ms, min(text) AS text
FROM (FROM posts UNION ALL BY NAME FROM searched_posts)
WHERE id_str IS NOT NULL AND {millis("timestamp_ms")} IS NOT NULL
GROUP BY id_str
HAVING user_id IS NOT NULL AND min(retweeted_status.id_str) IS NULL"""

COORDINATED_POSTING = f"""
WITH uses AS (
    SELECT user_id, ms, [t FOR t IN tokens IF t NOT LIKE 'http%' AND t NOT LIKE '@%'] AS plain,
        array_to_string(plain, ' ') AS wording
    FROM ({tokenized(_ORIGINAL_POSTS)})
    WHERE len(plain) >= 3
),
spans AS (
    SELECT wording, opener.ms AS opens
    FROM uses AS opener JOIN uses AS inside USING (wording)
    WHERE inside.ms - opener.ms BETWEEN 0 AND 600000
    GROUP BY ALL
    HAVING count(DISTINCT inside.user_id) >= 5
),
coordinated AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY wording ORDER BY ms) > 600000 AS after_gap
    FROM uses
    WHERE EXISTS (FROM spans WHERE spans.wording = uses.wording AND ms - opens BETWEEN 0 AND 600000)
)
SELECT wording, epoch_ms(min(ms)) AS first_time, epoch_ms(max(ms)) AS last_time,
    count(*) AS n_posts, count(DISTINCT user_id) AS n_authors
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY wording ORDER BY ms) AS burst
    FROM coordinated
)
GROUP BY wording, burst"""
