"""DuckDB SQL equivalents of queries in :mod:`spanledger.llm.queries` that need no fitted model."""

import string

_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_SPACE_DELIMITED_WORD = r"'[^\x20\x09-\x0D]+'"
_SYMBOL_DELIMITED_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_positions_sql(table: str, key: str, text_expr: str, word_pattern: str) -> str:
    """Build SQL returning each ``word`` with its 1-based ``place`` and its text's ``n_words``."""
    return f"""
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT {key}, regexp_extract_all({text_expr}, {word_pattern}) AS words FROM {table})"""


def _ngram_sql(partition_key: str, length: int | str) -> str:
    """Build SQL for the ``length``-word n-gram at each position, truncated at the end of the text."""
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {partition_key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING)"""


WORDS_KEPT_AFTER_SUBSTRING_DEDUP = f"""
WITH words AS ({_word_positions_sql("documents", "doc_id", "text", _SPACE_DELIMITED_WORD)}),
windows AS (
    SELECT *, place + 19 <= n_words
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM (SELECT *, {_ngram_sql("doc_id", 20)} AS phrase FROM words)
),
judged AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS is_removed
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
WITH words AS ({_word_positions_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _SYMBOL_DELIMITED_WORD)}),
wanted AS (
    SELECT item_id, least(n_words, 13) AS size, {_ngram_sql("item_id", 13)} AS phrase
    FROM ({_word_positions_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _SYMBOL_DELIMITED_WORD)})
    QUALIFY place + size - 1 <= n_words
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, {_ngram_sql("doc_id, size", "size")} AS phrase
          FROM words JOIN (SELECT DISTINCT size FROM wanted) ON size <= n_words)
    JOIN wanted USING (size, phrase)
)
SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= any_value(n_words) AS contaminated
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM words) USING (doc_id)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql("doc_id", 5)} AS phrase
    FROM ({_word_positions_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _SPACE_DELIMITED_WORD)})
    QUALIFY place = 1 OR place + 4 <= n_words
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sets a JOIN sets b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT target, origin FROM reached JOIN links ON source = doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id
"""
