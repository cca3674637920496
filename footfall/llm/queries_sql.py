"""DuckDB SQL reference implementations of two corpus queries, favoring clarity over scalability."""

from string import ascii_lowercase, ascii_uppercase


def _extract_words_sql(pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_WHITESPACE_WORDS_SQL = _extract_words_sql(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS_SQL = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(target) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, unnest([
        words[place:place + 9] FOR place IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, unnest(range(len(words))) AS skipped,
           unnest([words[place + 1:place + width] FOR place IN range(len(words))]) AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS width FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(skipped, skipped + len(phrase))) AS word
    FROM stretches JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
