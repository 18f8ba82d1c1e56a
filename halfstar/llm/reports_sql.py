"""Reference implementations of selected reports in plain DuckDB SQL, not optimised for performance."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key_col: str, words_expr: str, n: int) -> str:
    """Build a subquery of each `word`, its position (`place`) and the n-gram (`run`) of `size` <= `n` it starts."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size
        FROM (SELECT {key_col}, number, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT {key_col}, row_number() OVER () AS number, {words_expr} AS words FROM {table}))
        WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING))"""


REPEATED_PASSAGES_SQL = f"""
WITH words AS MATERIALIZED {_ngrams_sql("documents", "doc_id", _WORDS_SQL, 20)},
repeats AS (FROM words WHERE size = 20 QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

CONTAMINATION_SQL = f"""
WITH words AS MATERIALIZED {_ngrams_sql("documents", "doc_id", _NORMALISED_WORDS_SQL, 13)},
windows AS MATERIALIZED (FROM {_ngrams_sql("benchmark", "item_id", _NORMALISED_WORDS_SQL, 13)} WHERE size = 13 OR place = 1),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(w.place, w.place + b.size)) AS place
    FROM words w JOIN windows b ON w.word = b.word AND starts_with(w.run || ' ', b.run || ' ')),
counts AS (
    SELECT doc_id, count(DISTINCT words.place) AS n_words, count(DISTINCT hits.place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN hits USING (doc_id, place) GROUP BY doc_id)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counts
"""
