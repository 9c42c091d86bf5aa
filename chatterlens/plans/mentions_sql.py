"""DuckDB reference SQL for the queries in ``mentions``."""

from string import ascii_lowercase, ascii_uppercase

from chatterlens.plans.common_sql import (
    ALTERNATIVES,
    POSTS,
    SEVEN_HOURS,
    TIMED_POSTS,
    WHITESPACE,
    count_json,
    hashtags,
    pairs,
    rule_matches,
)

MENTION_COUNT_BACKFILL = f"""
SELECT *, CAST(60 * hour(window_end) + minute(window_end) AS INTEGER) AS minute_of_day,
    {count_json("window_start", "window_end", "count")} AS value
FROM (
    SELECT epoch_ms(ms // 60000 * 60000 - {SEVEN_HOURS} * 1000) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS count
    FROM ({TIMED_POSTS})
    GROUP BY 1
)"""

MENTION_SERIES_SPIKES = f"""
WITH counts AS (SELECT ms // 60000 AS minute, count(*) AS n FROM ({TIMED_POSTS}) GROUP BY 1),
minutes AS (SELECT DISTINCT minute // 1440 * 1440 + unnest(range(1440)) AS minute FROM counts),
sums AS (
    SELECT looked.minute, coalesce(max(n) FILTER (back = 0), 0) AS count,
        coalesce(sum(n) FILTER (back > 0), 0) AS total,
        60 * coalesce(sum(n * n) FILTER (back > 0), 0) - total * total AS scatter
    FROM (SELECT minute, unnest(range(61)) AS back FROM minutes) AS looked
    LEFT JOIN counts ON counts.minute = looked.minute - back
    GROUP BY looked.minute
)
SELECT epoch_ms(minute * 60000) AS minute_start, count, total / 60 AS baseline_mean,
    sqrt(scatter) / 60 AS baseline_sd,
    count >= 5 AND 60 * count > total
        AND (60 * count - total) * (60 * count - total) > 9 * scatter AS is_spike
FROM sums"""

SPIKE_PHRASES = f"""
WITH adjacent AS (
    SELECT epoch_ms(ms // 60000 * 60000) AS minute, phrases
    FROM ({pairs(TIMED_POSTS)})
    WHERE distance = 1
),
compared AS (
    SELECT minute_start, spikes.count AS n_posts, phrases,
        count(*) FILTER (minute = minute_start) AS n, count(*) - n AS earlier
    FROM ({MENTION_SERIES_SPIKES}) AS spikes
    JOIN adjacent ON minute BETWEEN minute_start - INTERVAL 60 MINUTE AND minute_start
    WHERE is_spike
    GROUP BY 1, 2, 3
)
SELECT minute_start, n_posts,
    CAST(row_number() OVER (PARTITION BY minute_start ORDER BY 60 * n - earlier DESC, phrases)
        AS INTEGER) AS rank,
    phrases, n AS count, earlier / 60 AS usual
FROM compared
WHERE n >= 2 AND 60 * n > earlier
QUALIFY rank <= 3"""

MENTION_ROLLUP = f"""
SELECT CASE grouping(day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, CAST(day AS VARCHAR), 'all') AS period, count(*) AS n_rows,
    count(reposted_id) AS n_reposts, count(in_reply_to_status_id_str) AS n_replies,
    count(DISTINCT id_str) AS n_posts, count(DISTINCT user_id) AS n_authors
FROM (SELECT *, strftime(epoch_ms(ms), '%Y-%m-%dT%H') AS hour FROM ({TIMED_POSTS}))
GROUP BY ROLLUP (day, hour)
HAVING count(*) > 0"""

TRACK_RULE_MATCHES = f"SELECT rule_id, id_str, alternative FROM ({rule_matches(POSTS)})"

SHARE_OF_VOICE = f"""
WITH matches AS MATERIALIZED ({rule_matches(TIMED_POSTS)}),
days AS (SELECT day, count(DISTINCT text_no) AS matched FROM matches GROUP BY day),
daily AS (
    SELECT day, rule_id, count(text_no) AS n_posts, count(DISTINCT user_id) AS n_authors,
        count(text_no) / matched AS share
    FROM (FROM days, track_rules) LEFT JOIN matches USING (day, rule_id)
    GROUP BY day, rule_id, matched
)
SELECT daily.*, daily.n_posts - earlier.n_posts AS post_change
FROM daily
LEFT JOIN daily AS earlier ON earlier.rule_id = daily.rule_id AND earlier.day = daily.day - 1"""

RULE_PRECISION_REPORT = f"""
WITH labelled AS (
    SELECT id_str, relevant, min(text) AS text
    FROM posts JOIN post_labels USING (id_str)
    GROUP BY ALL
)
SELECT rule_id, count(relevant) AS n_labelled, count(*) FILTER (relevant) AS n_relevant,
    n_relevant / nullif(n_labelled, 0) AS "precision",
    n_relevant / nullif((SELECT count(*) FROM labelled WHERE relevant), 0) AS recall
FROM track_rules LEFT JOIN ({rule_matches("FROM labelled")}) USING (rule_id)
GROUP BY rule_id"""

_TAG_PAIRS = f"""
tags AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT row_no, unnest({hashtags("text")}) AS tag FROM ({POSTS}))
),
tag_pairs AS MATERIALIZED (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts,
        a.uses + b.uses - count(*) AS n_either
    FROM tags AS a JOIN tags AS b ON a.row_no = b.row_no AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.uses, b.uses
    HAVING count(*) >= 2
)"""

HASHTAG_COOCCURRENCE = f"""
WITH {_TAG_PAIRS}
SELECT tag_a, tag_b, n_posts, n_posts / n_either AS jaccard FROM tag_pairs WHERE tag_a < tag_b"""

KEYWORD_EXPANSION = f"""
WITH RECURSIVE {_TAG_PAIRS},
reached(rule_id, tag, hops) USING KEY (rule_id, tag) AS (
    SELECT DISTINCT rule_id, term, 0
    FROM (SELECT rule_id, unnest(terms) AS term FROM ({ALTERNATIVES}))
    WHERE term IN (SELECT tag FROM tags)
    UNION ALL
    SELECT DISTINCT rule_id, tag_b, hops + 1
    FROM reached JOIN tag_pairs ON tag_a = tag AND 20 * n_posts >= n_either
    WHERE NOT EXISTS (
        FROM recurring.reached AS known WHERE known.rule_id = reached.rule_id AND known.tag = tag_b
    )
)
SELECT * FROM reached"""

GEO_HOTSPOTS = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT user_id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat,
        floor(8 * lon) AS x, floor(8 * lat) AS y
    FROM ({POSTS})
    WHERE len(coordinates.coordinates) = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
        AND NOT (lon = 0 AND lat = 0)
),
busy AS MATERIALIZED (SELECT x, y FROM points GROUP BY x, y HAVING count(*) >= 2),
reached(x, y, origin) AS (
    SELECT x, y, [x, y] FROM busy
    UNION
    SELECT busy.x, busy.y, origin
    FROM reached JOIN busy ON abs(busy.x - reached.x) <= 1 AND abs(busy.y - reached.y) <= 1
)
SELECT CAST(spot[1] AS INTEGER) AS cell_x, CAST(spot[2] AS INTEGER) AS cell_y,
    count(DISTINCT (x, y)) AS n_cells, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
    avg(lon) AS longitude, avg(lat) AS latitude
FROM points JOIN (SELECT x, y, min(origin) AS spot FROM reached GROUP BY x, y) USING (x, y)
GROUP BY spot"""

POST_GEOLOCATION = f"""
WITH placed AS (
    SELECT id_str, user_id, coordinates.coordinates AS point, point[1] AS x, point[2] AS y,
        len(point) = 2 AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0) AS has_point,
        nullif(translate(regexp_replace(split_part("user".location, ',', 1),
            '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g'),
            '{ascii_uppercase}', '{ascii_lowercase}'), '') AS place
    FROM ({POSTS})
),
known AS (
    SELECT place, median(x) AS centre_x, median(y) AS centre_y
    FROM (SELECT DISTINCT place, user_id, x, y FROM placed WHERE has_point AND user_id IS NOT NULL)
    GROUP BY place
    HAVING count(DISTINCT user_id) >= 3
)
SELECT id_str, place,
    CASE WHEN has_point THEN 'point' WHEN centre_x IS NULL THEN 'none' ELSE 'profile' END AS basis,
    IF(has_point, x, centre_x) AS longitude, IF(has_point, y, centre_y) AS latitude
FROM placed LEFT JOIN known USING (place)"""
