"""Reference SQL for the ingestion and upsert jobs."""

from halfstar.plans.common_sql import enriched_ratings_sql, rated_rows_sql

IS_RATING_LINE_SQL = r"regexp_full_match(raw_line, '[0-9]{1,18}::[0-9]{1,18}::([0-4](\.[05])?|5(\.0)?)::[0-9]{1,10}')"

LOADED_RATINGS_SQL = f"""
SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_at
FROM (SELECT string_split(raw_line, '::') AS f FROM rating_lines WHERE {IS_RATING_LINE_SQL})
"""

LOADED_MOVIES_SQL = """
SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
FROM (SELECT raw_line, string_split(raw_line, '::') AS f FROM movie_lines)
WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY raw_line) = 1
"""

CAST_RATING_FIELDS_SQL = r"""
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
       TRY_CAST(regexp_extract(f[1], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(f[2], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS movie_id,
       TRY_CAST(regexp_extract(f[3], '^ *(-?[0-9]{1,18}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS rating,
       TRY_CAST(regexp_extract(f[4], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS rated_at
FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM rating_lines)
"""

REJECTED_RATING_LINES_SQL = r"""
SELECT line_id, file_name, raw_line,
       CASE WHEN regexp_full_match(raw_line, ' *') THEN 'blank'
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
            WHEN NOT regexp_full_match(f[3], '[0-4](\.[05])?|5(\.0)?') THEN 'rating'
            WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'rated_at' END AS reason
FROM (SELECT *, string_split(raw_line, '::') AS f FROM rating_lines)
WHERE reason IS NOT NULL
"""

SNAPSHOT_ROWS_SQL = f"""
SELECT 'ratings' AS dataset, * FROM {enriched_ratings_sql("ratings")}
UNION ALL SELECT 'holdout_ratings', * FROM {enriched_ratings_sql("holdout_ratings")}
"""

MERGED_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(event_id IS NOT NULL) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM ({rated_rows_sql()} UNION ALL BY NAME {rated_rows_sql("rating_events")})
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""

MERGED_MOVIES_SQL = f"""
WITH delivered AS ({LOADED_MOVIES_SQL})
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

_TYPED_LINES_SQL = f"""(
    SELECT file_name, user_id, movie_id, rating, rated_at AS as_delivered, reason,
           CASE WHEN rated_at BETWEEN 0 AND 2147483647 THEN rated_at END AS rated_at
    FROM rating_lines JOIN ({CAST_RATING_FIELDS_SQL}) USING (line_id)
    LEFT JOIN (SELECT line_id, reason FROM ({REJECTED_RATING_LINES_SQL})) USING (line_id))"""

INGESTED_RATINGS_SQL = f"""
WITH typed AS MATERIALIZED {_TYPED_LINES_SQL}, merged AS MATERIALIZED ({MERGED_MOVIES_SQL})
SELECT file_name, user_id, movie_id, rating, as_delivered AS rated_at, reason, title, genres, release_year, years_since
FROM {enriched_ratings_sql("typed", "merged")}
"""
