"""Reference SQL for the data profiling jobs."""

from halfstar.plans.common_sql import (
    MOVIE_GENRES_SQL,
    enriched_ratings_sql,
    rated_rows_sql,
    utc_timestamp_sql,
)


def _histogram_sql(
    key: str,
    agg_expr: str,
    num_bins: int,
    count_alias: str,
    low: str = "min(x)",
    high: str = "max(x)",
) -> str:
    return f"""
    WITH points AS (SELECT {agg_expr} AS x FROM {rated_rows_sql()} GROUP BY {key}),
    limits AS (SELECT {low} AS lo, {high} AS hi, count(*) FROM points),
    scale AS (SELECT lo, hi, CASE WHEN hi > lo THEN (hi - lo) / {num_bins - 1} ELSE 1 END AS w FROM limits),
    bins AS (
        SELECT *, unnest(generate_series(CAST(ceil(lo / w - 0.50000001) AS BIGINT),
                                         CAST(ceil(hi / w - 0.50000001) AS BIGINT))) AS bin FROM scale)
    SELECT bin, bin * w AS centre, count(x) AS {count_alias}
    FROM bins LEFT JOIN points ON ceil(x / w - 0.50000001) = bin AND x BETWEEN lo AND hi GROUP BY bin, w
    """


RATING_PROFILE_SQL = f"""
WITH r AS {enriched_ratings_sql(rated_rows_sql())}
SELECT count(*) AS n_ratings, 6 AS n_columns, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       n_ratings / nullif(n_users * n_movies, 0) AS density,
       count(*) FILTER (rating = 0) AS n_zero, count(*) FILTER (rating = 3) AS n_three,
       count(*) FILTER (rating = floor(rating)) AS n_whole, count(*) FILTER (rating > floor(rating)) AS n_half,
       count(*) FILTER (genres LIKE '%Drama%') AS n_drama, count(*) FILTER (genres LIKE '%Comedy%') AS n_comedy,
       count(*) FILTER (genres LIKE '%Thriller%') AS n_thriller, count(*) FILTER (genres LIKE '%Romance%') AS n_romance,
       (SELECT title FROM r WHERE title IS NOT NULL GROUP BY title ORDER BY count(*) DESC, title LIMIT 1) AS top_title,
       (SELECT rating FROM r GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS top_rating
FROM r
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM {rated_rows_sql()} GROUP BY user_id
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM {enriched_ratings_sql(rated_rows_sql())} GROUP BY movie_id, title
"""

GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM {rated_rows_sql()} JOIN {MOVIE_GENRES_SQL} USING (movie_id) GROUP BY genre
"""

RATING_BY_YEAR_SQL = f"""
WITH r AS (SELECT rating, CAST(year({utc_timestamp_sql()}) AS INTEGER) AS rating_year, user_id
           FROM {rated_rows_sql()} WHERE rated_at IS NOT NULL),
cells AS (SELECT rating, unnest((SELECT list(DISTINCT rating_year) FROM r)) AS rating_year
          FROM (SELECT DISTINCT rating FROM r))
SELECT rating, rating_year, count(user_id) AS n_ratings FROM cells LEFT JOIN r USING (rating, rating_year) GROUP BY ALL
"""

POPULARITY_CURVE_SQL = f"""
SELECT n_ratings, count(*) AS n_movies, avg(mean_rating) AS mean_rating
FROM ({MOVIE_RATING_STATS_SQL}) GROUP BY n_ratings
"""

MEAN_RATING_BY_AGE_SQL = f"""
SELECT years_since, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM {enriched_ratings_sql(rated_rows_sql())} WHERE years_since IS NOT NULL GROUP BY years_since HAVING count(*) > 1000
"""

RATINGS_OF_COMMON_AGES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, years_since, count(*) OVER (PARTITION BY years_since) AS group_size
FROM {enriched_ratings_sql(rated_rows_sql())} WHERE years_since IS NOT NULL QUALIFY group_size > 1000
"""

USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "user_id", "count(*)", 30, "n_users", "0", "3000"
)
USER_MEAN_HISTOGRAM_SQL = _histogram_sql("user_id", "avg(rating)", 10, "n_users")
MOVIE_POPULARITY_HISTOGRAM_SQL = _histogram_sql("movie_id", "count(*)", 30, "n_movies")
MOVIE_MEAN_HISTOGRAM_SQL = _histogram_sql("movie_id", "avg(rating)", 10, "n_movies")
