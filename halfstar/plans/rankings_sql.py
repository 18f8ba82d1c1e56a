"""Reference SQL for the ranking jobs."""

from halfstar.plans.common_sql import (
    MOVIE_GENRES_SQL,
    GLOBAL_MEAN_SQL,
    cascade_ctes,
    fixed_effects_ctes,
    rated_rows_sql,
)

_TITLED_RATINGS_SQL = f"(SELECT * FROM {rated_rows_sql()} JOIN movies USING (movie_id) WHERE title IS NOT NULL)"

RATING_FREQUENCIES_SQL = f"""
SELECT rating, count(*) AS n_ratings, rating = floor(rating) AS is_whole,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INTEGER) AS rank
FROM {rated_rows_sql()} GROUP BY rating
"""

MOST_RATED_TITLES_SQL = f"""
SELECT title, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, title) AS rank
FROM {_TITLED_RATINGS_SQL} GROUP BY title
"""

TOP_TITLES_BY_MEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(rating) DESC, title) AS INTEGER) AS rank, title,
       avg(rating) AS mean_rating, count(*) AS n_ratings
FROM {_TITLED_RATINGS_SQL} GROUP BY title QUALIFY rank <= 4
"""

TOP_TITLES_REGULARIZED_SQL = f"""
WITH {cascade_ctes(1)},
titles AS (
    SELECT title, min(movie_id) AS level, avg(rating) AS mean_rating, count(*) AS n_ratings
    FROM {_TITLED_RATINGS_SQL} GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY round(effect, 9) DESC, title) AS INTEGER) AS rank,
       title, effect, mean_rating, n_ratings
FROM titles JOIN effects1 USING (level) QUALIFY rank <= 4
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {fixed_effects_ctes()}
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n AS n_ratings, score
FROM (SELECT *, {GLOBAL_MEAN_SQL} + effect AS score FROM movie_effects)
JOIN movies USING (movie_id) JOIN {MOVIE_GENRES_SQL} USING (movie_id)
QUALIFY rank <= 4
"""
