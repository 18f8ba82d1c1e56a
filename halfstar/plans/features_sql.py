"""Reference SQL for the feature jobs."""

from halfstar.plans.common_sql import MOVIE_GENRES_SQL, enriched_ratings_sql


def _levels(column: str) -> str:
    return f"""(
        SELECT {column}, row_number() OVER (ORDER BY {column}) AS code
        FROM (SELECT DISTINCT {column} FROM {enriched_ratings_sql("ratings")} WHERE {column} IS NOT NULL))"""


ENRICHED_RATINGS_SQL = f"SELECT * FROM {enriched_ratings_sql('ratings')}"

ASSEMBLED_FEATURES_SQL = f"""
SELECT rating AS label, CAST([user_id, movie_id, rated_at, release_year, years_since] AS DOUBLE[]) AS features,
       title, genres
FROM {enriched_ratings_sql("ratings")} WHERE rating IS NOT NULL AND years_since IS NOT NULL
"""

GENRE_INDICATORS_SQL = f"""
WITH names AS (SELECT * FROM {MOVIE_GENRES_SQL} SEMI JOIN ratings USING (movie_id)),
vectors AS (
    SELECT movie_id,
           list(CAST((movie_id, genre) IN (SELECT (movie_id, genre) FROM names) AS INTEGER) ORDER BY genre) AS v
    FROM (SELECT DISTINCT movie_id FROM ratings), (SELECT DISTINCT genre FROM names) GROUP BY movie_id)
SELECT r.*, genres, coalesce(v, []) AS indicators
FROM ratings r LEFT JOIN movies USING (movie_id) LEFT JOIN vectors USING (movie_id)
"""

ONE_HOT_GENRES_SQL = f"""
WITH combinations AS {_levels("genres")}
SELECT user_id, movie_id, rating, rated_at, CAST((SELECT count(*) FROM combinations) AS INTEGER) AS width,
       CAST(code - 1 AS INTEGER) AS hot_index
FROM {enriched_ratings_sql("ratings")} LEFT JOIN combinations USING (genres)
"""

CATEGORY_CODES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, u.code AS user_code, m.code AS movie_code, g.code AS genres_code
FROM {enriched_ratings_sql("validation_ratings")}
LEFT JOIN {_levels("user_id")} u USING (user_id)
LEFT JOIN {_levels("movie_id")} m USING (movie_id)
LEFT JOIN {_levels("genres")} g USING (genres)
"""
