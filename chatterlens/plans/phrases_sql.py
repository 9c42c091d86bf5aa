"""DuckDB reference SQL for the queries in ``phrases``."""

from chatterlens.plans.common_sql import (
    ALTERNATIVES,
    POSTS,
    STOPWORDS,
    TIMED_POSTS,
    cleaned,
    folded,
    pairs,
    ranking,
    rule_matches,
    statistics,
    tokenized,
    top_phrases,
)

STOPWORD_SET = STOPWORDS

CLEAN_POST_TEXT = f"""
SELECT id_str, {folded("text")} AS folded, {cleaned("text")} AS cleaned FROM posts"""

TOKENIZE_POSTS = f"""
SELECT id_str, coalesce(array_to_string(tokens, ' '), '') AS tokens,
    CAST(len(tokens) AS INTEGER) AS n_tokens
FROM ({tokenized(POSTS)})"""

WORD_PAIRS = f"SELECT id_str, position, phrases, distance FROM ({pairs(POSTS)})"

PAIR_STATS = f"SELECT phrases, count, mean, sd, cov FROM ({statistics(pairs(POSTS))})"

SIGNED_PAIR_STATS = f"""
WITH forward AS (SELECT first_word, second_word, phrases, distance FROM ({pairs(POSTS)})),
signed AS (
    SELECT phrases, distance FROM forward
    UNION ALL SELECT second_word || ' ' || first_word, -distance FROM forward
)
SELECT phrases, count, mean, sd, cov FROM ({statistics("FROM signed")})"""

TOP_COLLOCATIONS = top_phrases(POSTS)

ORIGINAL_POST_COLLOCATIONS = top_phrases(
    f"SELECT DISTINCT id_str, text FROM ({POSTS}) WHERE id_str IS NOT NULL AND reposted_id IS NULL"
)

ROLLING_COLLOCATIONS = f"""
WITH dated AS (SELECT day, text FROM ({TIMED_POSTS})),
spans AS (
    SELECT days.day, text
    FROM (SELECT DISTINCT day FROM dated) AS days
    JOIN dated ON dated.day BETWEEN days.day - 2 AND days.day
),
top AS ({ranking(statistics(pairs("FROM spans"), per="day"))})
SELECT top.part AS day, top.rank, top.phrases, top.count, top.mean, top.sd,
    earlier.rank AS previous_rank
FROM top
LEFT JOIN top AS earlier ON earlier.phrases = top.phrases AND earlier.part = top.part - 1"""

COLLOCATIONS_BY_RULE = f"""
WITH rule_words AS (SELECT rule_id, flatten(list(terms)) AS own FROM ({ALTERNATIVES}) GROUP BY 1),
matched AS (SELECT rule_id, own, text FROM ({rule_matches(POSTS)}) JOIN rule_words USING (rule_id))
SELECT part AS rule_id, rank, phrases, count, mean, sd
FROM ({ranking(statistics(pairs("FROM matched", "stop || own"), per="rule_id"))})"""

FIXED_PHRASES = f"""
SELECT phrases, min(distance) AS distance, count(*) AS count, count(DISTINCT user_id) AS n_authors
FROM ({pairs(POSTS)}) AS pairs
WHERE reposted_id IS NULL
GROUP BY phrases
HAVING count(DISTINCT pairs.distance) = 1 AND n_authors >= 3"""

PAIR_DISTANCE_PROFILES = f"""
WITH counts AS (
    SELECT first_word, second_word, count(*) AS n,
        count(*) FILTER (distance = 1) AS n1, count(*) FILTER (distance = 2) AS n2,
        count(*) FILTER (distance = 3) AS n3, count(*) FILTER (distance = 4) AS n4
    FROM ({pairs(POSTS)})
    GROUP BY ALL
)
SELECT * EXCLUDE (n), list_position([n1, n2, n3, n4], greatest(n1, n2, n3, n4)) AS peak_distance,
    list_var_pop([n1, n2, n3, n4]) AS spread,
    (n - avg(n) OVER partners) / nullif(stddev_pop(n) OVER partners, 0) AS strength
FROM counts
WINDOW partners AS (PARTITION BY first_word)
QUALIFY n >= 5"""

PAIR_ASSOCIATION_SCORES = f"""
WITH counts AS (
    SELECT phrases, count(*) AS c, sum(count(*)) OVER () AS n,
        sum(count(*)) OVER (PARTITION BY first_word) AS a,
        sum(count(*)) OVER (PARTITION BY second_word) AS b
    FROM ({pairs(POSTS)})
    GROUP BY phrases, first_word, second_word
)
SELECT phrases, c AS count, a * b / n AS expected, log2(c / expected) AS pmi,
    (c - expected) / sqrt(c) AS t_score,
    2 * list_sum([
        cell[1] * ln(cell[1] / (cell[2] / n))
        FOR cell IN list_filter(
            [[c, a * b], [a - c, a * (n - b)], [b - c, (n - a) * b],
                [n - a - b + c, (n - a) * (n - b)]],
            lambda cell: cell[1] > 0
        )
    ]) AS log_likelihood
FROM counts
WHERE c >= 5 AND c * n >= 2 * a * b"""

KEYWORD_COLLOCATES = f"""
WITH pairs AS ({pairs(POSTS, "list_filter(stop, lambda entry: entry <> 'target')")}),
seen AS (
    SELECT row_no, second_word AS word, distance AS place FROM pairs WHERE first_word = 'target'
    UNION ALL SELECT row_no, first_word, -distance FROM pairs WHERE second_word = 'target'
)
SELECT word, count(*) FILTER (place < 0) AS n_before, count(*) FILTER (place > 0) AS n_after,
    avg(place) AS mean_offset, stddev_pop(place) AS sd_offset, count(DISTINCT row_no) AS n_posts
FROM seen
WHERE word <> 'target'
GROUP BY word"""

TOKEN_FREQUENCIES = f"""
SELECT token, row_number() OVER by_count AS rank, count(*) AS count,
    count(DISTINCT row_no) AS n_posts,
    sum(count(*)) OVER by_count / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT row_no, unnest(tokens) AS token FROM ({tokenized(POSTS)}))
GROUP BY token
WINDOW by_count AS (ORDER BY count(*) DESC, token)"""

TRENDING_PAIRS = f"""
WITH daily AS (
    SELECT day, phrases, count(DISTINCT user_id) AS n
    FROM ({pairs(TIMED_POSTS)})
    WHERE distance = 1
    GROUP BY ALL
),
compared AS (
    SELECT daily.day, daily.phrases, daily.n AS n_authors,
        coalesce(earlier.n, 0) AS previous_authors,
        (n_authors + 1) / (previous_authors + 1) AS growth
    FROM daily
    LEFT JOIN daily AS earlier ON earlier.phrases = daily.phrases AND earlier.day = daily.day - 1
)
SELECT day,
    CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, n_authors DESC, phrases)
        AS INTEGER) AS rank,
    phrases, n_authors, previous_authors, growth
FROM compared
WHERE n_authors >= 3 AND n_authors > previous_authors AND day - 1 IN (SELECT day FROM ({POSTS}))
QUALIFY rank <= 25"""

FREQUENT_TOKEN_RUNS = f"""
WITH starts AS (
    SELECT user_id, tokens, generate_subscripts(tokens, 1) AS start
    FROM ({tokenized(POSTS)})
    WHERE user_id IS NOT NULL AND reposted_id IS NULL
),
runs AS (
    SELECT array_to_string(tokens[start:start + n_tokens - 1], ' ') AS phrase, n_tokens,
        count(*) AS count, count(DISTINCT user_id) AS n_authors
    FROM (SELECT *, unnest([3, 4, 5, 6]) AS n_tokens FROM starts)
    WHERE start + n_tokens - 1 <= len(tokens)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT * FROM runs
WHERE n_authors >= 3 AND NOT EXISTS (
    FROM runs AS longer
    WHERE longer.count = runs.count AND longer.n_tokens > runs.n_tokens
        AND contains(' ' || longer.phrase || ' ', ' ' || runs.phrase || ' ')
)"""

PHRASE_FAMILIES = f"""
WITH RECURSIVE uses AS MATERIALIZED ({TOKEN_FREQUENCIES}),
tight AS MATERIALIZED (
    SELECT stats.*, a.token AS first_word, b.token AS second_word
    FROM ({statistics(pairs(POSTS))}) AS stats
    JOIN uses AS a ON a.token = split_part(phrases, ' ', 1)
    JOIN uses AS b ON b.token = split_part(phrases, ' ', 2)
    WHERE 4 * variance < {10**24} AND stats.count >= 5
        AND 10 * stats.count >= greatest(a.count, b.count)
),
ties(word, other) AS MATERIALIZED (
    SELECT first_word, second_word FROM tight UNION ALL SELECT second_word, first_word FROM tight
),
reached(word, origin) AS (
    SELECT word, word FROM ties
    UNION SELECT other, origin FROM reached JOIN ties USING (word) WHERE origin < other
),
components AS (SELECT word, min(origin) AS component FROM reached GROUP BY word),
sized AS (SELECT *, count(*) OVER (PARTITION BY component) AS n_words FROM components)
SELECT phrases,
    first(phrases) OVER (PARTITION BY component ORDER BY variance, count DESC, phrases) AS family,
    count(*) OVER (PARTITION BY component) AS n_pairs, n_words
FROM tight JOIN sized ON word = first_word"""
