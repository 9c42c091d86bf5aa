"""Simple DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_RUNS = "[array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
),
windows AS (SELECT item_id, size, unnest({_RUNS}) AS run FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest({_RUNS}) AS run, unnest(range(len(words) - size + 1)) AS start
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS found
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(found), ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER by_score)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, IF(size = 0, [], list_distinct({_RUNS})) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words, least(len(words), 5) AS size FROM documents)
),
members AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles"""
