"""Shared SQL fragments for the DuckDB reference queries.

The SQL favours simplicity over scalability, so that it shares as little logic as possible with
the Spark implementation it validates. Each fragment is a SELECT statement or an expression.
"""

WHITESPACE = r" \t\n\x0b\f\r"
PUNCTUATION = r"!-/:-@\[-`{-~"
SEVEN_HOURS = 7 * 3600


def folded(text: str) -> str:
    """Build an expression that strips non-ASCII characters and lowercases the text."""
    return rf"lower(regexp_replace({text}, '[^\x00-\x7f]', '', 'g'))"


def without_apostrophes(text: str) -> str:
    """Build an expression that removes ``'s`` and any remaining apostrophes."""
    return f"replace(replace({text}, '''s', ''), '''', '')"


def cleaned(text: str) -> str:
    """Build an expression that normalises text, drops apostrophes and maps punctuation to spaces."""
    return f"regexp_replace({without_apostrophes(folded(text))}, '[{PUNCTUATION}]', ' ', 'g')"


def words(text: str) -> str:
    """Build an expression that splits text on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE}]+')"


def hashtags(text: str) -> str:
    """Build an expression that extracts the distinct hashtags from text."""
    return f"list_distinct(regexp_extract_all({folded(text)}, '#([a-z0-9_]+)', 1))"


def millis(timestamp_ms: str) -> str:
    """Build an expression that parses epoch milliseconds as BIGINT, or NULL if invalid."""
    is_valid = f"regexp_full_match({timestamp_ms}, '[0-9]{{1,13}}')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({timestamp_ms} AS BIGINT) END"


def count_json(start: str, end: str, count: str) -> str:
    """Build an expression that serialises a window's bounds and count as a JSON message."""
    timestamp_format = "'%Y-%m-%dT%H:%M:%S.000Z'"
    return f"""printf('{{"start":"%s","end":"%s","count":%d}}',
        strftime({start}, {timestamp_format}), strftime({end}, {timestamp_format}), {count})"""


def documents(table: str, payload: str) -> str:
    """Build a query that adds ``doc`` (the payload, if a JSON object) and its main fields."""
    return f"""
    SELECT *, doc ->> 'id_str' AS id_str, doc ->> 'text' AS text,
        doc ->> '$.user.id_str' AS user_id, doc ->> '$.retweeted_status.id_str' AS reposted_id,
        {millis("(doc ->> 'timestamp_ms')")} AS ms
    FROM (
        SELECT *, CASE WHEN json_valid({payload}) THEN
            CASE WHEN json_type({payload}) = 'OBJECT' THEN {payload} END END AS doc
        FROM {table}
    )"""


def json_int(path: str, sql_type: str = "INTEGER") -> str:
    """Build an expression that extracts an unquoted integer from ``doc`` if it fits the type."""
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '{path}' AS {sql_type}) END"


def json_bool(path: str) -> str:
    """Build an expression that extracts a boolean from ``doc``, or NULL for other JSON types."""
    return f"CASE WHEN json_type(doc, '{path}') = 'BOOLEAN' THEN (doc ->> '{path}') = 'true' END"


POSTS = f"""
SELECT *, CAST(epoch_ms(ms) AS DATE) AS day
FROM (
    SELECT row_number() OVER () AS row_no, *, "user".id_str AS user_id,
        retweeted_status.id_str AS reposted_id, {millis("timestamp_ms")} AS ms
    FROM posts
)"""

TIMED_POSTS = f"SELECT * FROM ({POSTS}) WHERE ms IS NOT NULL"

MESSAGES = documents("post_messages", "decode(msg_value)")

TIMED_MESSAGES = f"SELECT * FROM ({MESSAGES}) WHERE ms IS NOT NULL"

LINES = f"""
SELECT *, file_name LIKE '%.' || repeat('_', 13) AS finished
FROM ({documents("archive_lines", "line")})"""

FINISHED_LINES = f"SELECT * FROM ({LINES}) WHERE finished"

_ISO_TIMESTAMP_PATTERN = (
    r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'"
)

COUNT_POINTS = f"""
SELECT * FROM (
    SELECT msg_offset,
        TRY_CAST(doc ->> 'start' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS window_start,
        TRY_CAST(doc ->> 'end' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS window_end,
        {json_int("$.count", "BIGINT")} AS count
    FROM ({documents("count_messages", "decode(msg_value)")})
    WHERE regexp_full_match(doc ->> 'start', {_ISO_TIMESTAMP_PATTERN})
        AND regexp_full_match(doc ->> 'end', {_ISO_TIMESTAMP_PATTERN})
)
WHERE COLUMNS(*) IS NOT NULL"""

STOPWORDS = f"""
SELECT word FROM (
    SELECT regexp_replace(entry, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g') AS word
    FROM (SELECT unnest(string_split(line, ',')) AS entry FROM stopword_lines)
    UNION SELECT unnest(['target', 'gt', 'rt', 'amp'])
)
WHERE word <> ''"""


def tokenized(source: str, stopwords_expr: str = "stop") -> str:
    """Build a query that adds ``tokens``. ``stopwords_expr`` may reference the ``stop`` list."""
    return f"""
    SELECT source.*, coalesce(flatten([
        CASE WHEN word LIKE 'http%' OR word LIKE '@%' THEN [word] ELSE [
            piece FOR piece IN regexp_split_to_array(word, '[{PUNCTUATION}]')
            IF piece <> '' AND NOT list_contains({stopwords_expr}, piece)
        ] END
        FOR word IN [{without_apostrophes("raw")} FOR raw IN {words(folded("text"))}]
    ]), []) AS tokens
    FROM ({source}) AS source, (SELECT list(word) AS stop FROM ({STOPWORDS}))"""


def pairs(source: str, stopwords_expr: str = "stop") -> str:
    """Build a query that returns one row per word pair occurrence in the source texts."""
    return f"""
    SELECT *, tokens[position] AS first_word, tokens[position + distance] AS second_word,
        first_word || ' ' || second_word AS phrases
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS distance
        FROM (
            SELECT *, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position
            FROM ({tokenized(source, stopwords_expr)})
        )
    )
    WHERE position + distance <= len(tokens)"""


def statistics(occurrences: str, per: str = "0") -> str:
    """Build a query for pair statistics per ``part``. ``variance`` is a fixed-point integer."""
    return f"""
    SELECT {per} AS part, phrases, count(*) AS count, avg(distance) AS mean,
        IF(min(distance) = max(distance), 0, stddev_pop(distance)) AS sd,
        IF(sum(distance) = 0, NULL, sd / mean) AS cov,
        (count(*) * sum(distance * distance) - sum(distance) * sum(distance))
            * {10**24} // (count(*) * count(*)) AS variance
    FROM ({occurrences})
    GROUP BY part, phrases"""


def ranking(stats: str, k: int = 25) -> str:
    """Build a query for the ``k`` pairs per ``part`` with the lowest non-zero distance variance."""
    return f"""
    SELECT CAST(row_number() OVER (PARTITION BY part ORDER BY variance, count DESC, phrases)
        AS INTEGER) AS rank, *
    FROM ({stats})
    WHERE variance > 0
    QUALIFY rank <= {k}"""


def top_phrases(source: str) -> str:
    """Build a query for the top collocations in the source texts."""
    return f"SELECT rank, phrases, count, mean, sd, cov FROM ({ranking(statistics(pairs(source)))})"


def substring_matches(source: str, ranked_phrases: str) -> str:
    """Build a query that normalises each row's text and joins it to phrases by substring match."""
    first_pos, second_pos = (
        f"instr(text, split_part(phrases, ' ', {i}) || ' ')" for i in (1, 2)
    )
    return f"""
    SELECT texts.*, top.rank, top.phrases, top.count
    FROM (SELECT row_number() OVER () AS text_no, * REPLACE ({folded("text")} AS text)
        FROM ({source})) AS texts
    JOIN ({ranked_phrases}) AS top ON {first_pos} > 0 AND {second_pos} > {first_pos}"""


def tagged(source: str, ranked_phrases: str) -> str:
    """Build a query that returns each matching row with its highest-ranked phrase."""
    return f"""
    SELECT * FROM ({substring_matches(source, ranked_phrases)})
    QUALIFY rank = min(rank) OVER (PARTITION BY text_no)"""


def highlights(source: str) -> str:
    """Build a query that aggregates tagged rows by top phrase, with counts and ``min(text)``."""
    return f"""
    SELECT rank, phrases, count, count(*) AS n_posts, min(text) AS text
    FROM ({tagged(source, top_phrases(source))})
    GROUP BY ALL"""


ALTERNATIVES = f"""
SELECT rule_id, alternative, {words(cleaned("entry"))} AS terms
FROM (
    SELECT rule_id, unnest(string_split(track, ',')) AS entry,
        CAST(generate_subscripts(string_split(track, ','), 1) AS INTEGER) AS alternative
    FROM track_rules
)"""


def rule_matches(source: str) -> str:
    """Build a query that joins rows to rules, keeping the first matching ``alternative`` of each."""
    return f"""
    SELECT texts.*, rule_id, alternative
    FROM (SELECT row_number() OVER () AS text_no, *, {words(cleaned("text"))} AS text_words
        FROM ({source})) AS texts
    JOIN ({ALTERNATIVES}) ON len(terms) > 0 AND list_has_all(text_words, terms)
    QUALIFY alternative = min(alternative) OVER (PARTITION BY text_no, rule_id)"""
