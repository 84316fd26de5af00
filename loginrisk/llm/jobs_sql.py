"""DuckDB reference queries for testing the corpus jobs whose output can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), {_WORD_PATTERN}) AS w FROM documents),
sets AS (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(1, greatest(len(w) - 4, least(len(w), 1)) + 1), lambda i: array_to_string(w[i:i + 4], ' ')))) AS s
    FROM words
),
shingles AS (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(s) AS n_shingles, component_id,
       CASE WHEN len(s) = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY s) END AS class_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS w FROM documents),
words AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word,
           unnest(list_transform(range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], ' '))) AS phrase
    FROM texts
),
judged AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated FROM words),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
