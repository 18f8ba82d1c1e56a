"""Reference SQL for the data quality checks."""

from halfstar.plans.common_sql import enriched_ratings_sql, utc_timestamp_sql

RATING_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, finding, n_found, n_rows
    FROM (
        SELECT count(*) AS n_rows,
               count(*) - count(rating) AS null_rating,
               count(*) - count(rated_at) AS null_time,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_row,
               count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair,
               count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
               count(*) FILTER (movie_id IN (SELECT movie_id FROM movies) AND release_year IS NULL) AS no_release_year,
               count(*) FILTER (year({utc_timestamp_sql()}) < release_year) AS rated_before_release
        FROM {enriched_ratings_sql(table)})
    UNPIVOT (n_found FOR finding IN (
        null_rating, null_time, repeated_row, repeated_pair, unlisted_movie, no_release_year, rated_before_release))
    """ for table in ("ratings", "validation_ratings", "holdout_ratings"))

SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_movies, min(movie_id) AS first_movie_id, CAST(sum(n) AS BIGINT) AS n_ratings,
       min(mean) AS lowest_mean, max(mean) AS highest_mean
FROM (SELECT title, movie_id, count(rating) AS n, avg(rating) AS mean
      FROM movies LEFT JOIN ratings USING (movie_id) WHERE title IS NOT NULL GROUP BY ALL)
GROUP BY title HAVING count(*) > 1
"""
