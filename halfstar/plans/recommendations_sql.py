"""Brute-force reference SQL for the recommendation and similarity jobs."""

from halfstar.plans.common_sql import (
    MOVIE_GENRES_SQL,
    GLOBAL_MEAN_SQL,
    cascade_ctes,
    fixed_effects_ctes,
    rated_rows_sql,
    scored_ratings_sql,
)

RECOMMENDED_MOVIES_SQL = f"""
WITH {fixed_effects_ctes()},
unrated AS (
    SELECT user_id, movie_id, m.effect, {GLOBAL_MEAN_SQL} + m.effect + u.effect AS prediction
    FROM user_effects u, (SELECT * FROM movie_effects SEMI JOIN movies USING (movie_id)) m
    WHERE NOT EXISTS (SELECT 1 FROM {rated_rows_sql()} r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id))
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(effect, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, prediction
FROM unrated QUALIFY rank <= 10
"""

RECOMMENDATION_OUTCOMES_SQL = f"""
WITH verdicts AS (SELECT user_id, movie_id, avg(rating) AS verdict FROM {rated_rows_sql("holdout_ratings")} GROUP BY ALL)
SELECT rank, count(*) AS n_recommended, count(verdict) AS n_rated, count(*) FILTER (verdict >= 4) AS n_liked,
       avg(verdict) AS mean_rating, avg(prediction) FILTER (verdict IS NOT NULL) AS mean_prediction
FROM ({RECOMMENDED_MOVIES_SQL}) LEFT JOIN verdicts USING (user_id, movie_id) GROUP BY rank
"""

SIMILAR_MOVIES_SQL = f"""
WITH v AS (SELECT user_id, movie_id, max(rating) AS value FROM {rated_rows_sql()} GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           covar_pop(a.value, b.value) / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS similarity
    FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INT) AS rank,
       similar_id, n_common, similarity
FROM pairs WHERE n_common >= 10 AND round(similarity, 9) > 0 QUALIFY rank <= 10
"""

SIMILAR_USERS_SQL = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM {rated_rows_sql()}) QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
"""

PERSONAL_LISTS_SQL = f"""
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4),
offers AS (
    SELECT user_id, similar_id, sum(similarity) AS score, count(*) AS n_sources,
           first(movie_id ORDER BY round(similarity, 9) DESC, movie_id) AS because_id
    FROM liked JOIN ({SIMILAR_MOVIES_SQL}) USING (movie_id) GROUP BY user_id, similar_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, similar_id) AS INTEGER) AS rank,
       similar_id AS movie_id, score, n_sources, because_id
FROM offers o
WHERE similar_id IN (SELECT m.movie_id FROM movies m)
  AND NOT EXISTS (SELECT 1 FROM {rated_rows_sql()} r WHERE r.user_id = o.user_id AND r.movie_id = o.similar_id)
QUALIFY rank <= 10
"""


def _genre_preference_predictions_sql(table: str, lambda_table: str) -> str:
    return f"""(
    SELECT user_id, movie_id, rating, rated_at, lam, bias, bias + avg(coalesce(sums / (n + lam), 0)) AS prediction
    FROM (SELECT row_number() OVER () AS number, user_id, movie_id, rating, rated_at, prediction AS bias
          FROM {scored_ratings_sql(rated_rows_sql(table))})
    LEFT JOIN {MOVIE_GENRES_SQL} USING (movie_id) LEFT JOIN tastes USING (user_id, genre) CROSS JOIN {lambda_table}
    GROUP BY number, user_id, movie_id, rating, rated_at, lam, bias)"""


GENRE_TASTE_PREDICTIONS_SQL = f"""
WITH {cascade_ctes()},
tastes AS MATERIALIZED (
    SELECT user_id, genre, count(*) AS n, sum(rating - prediction) AS sums
    FROM {scored_ratings_sql(rated_rows_sql())} JOIN {MOVIE_GENRES_SQL} USING (movie_id) GROUP BY ALL),
lambdas AS (SELECT pow(2, exponent) AS lam FROM range(9) powers(exponent)),
best AS (
    SELECT lam FROM {_genre_preference_predictions_sql("validation_ratings", "lambdas")}
    GROUP BY lam ORDER BY favg(pow(rating - prediction, 2)), lam LIMIT 1)
SELECT * FROM {_genre_preference_predictions_sql("holdout_ratings", "best")}
"""

_LATEST_HOLDOUT_SQL = f"""(
    SELECT * FROM {rated_rows_sql("holdout_ratings")}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

RANKING_QUALITY_SQL = f"""
WITH {cascade_ctes()},
placed AS MATERIALIZED (
    SELECT user_id, rating, round(prediction, 9) AS predicted,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS best_place
    FROM {scored_ratings_sql(_LATEST_HOLDOUT_SQL)}),
pairs AS (
    SELECT a.user_id, count(b.rating) AS n_pairs, count(*) FILTER (a.predicted > b.predicted) AS n_concordant,
           count(*) FILTER (a.predicted = b.predicted) AS n_tied
    FROM placed a LEFT JOIN placed b ON a.user_id = b.user_id AND a.rating > b.rating GROUP BY a.user_id)
SELECT user_id, count(*) AS n_movies, n_pairs, n_concordant, n_tied,
       CASE WHEN n_pairs > 0 THEN sum(rating / log2(place + 1)) FILTER (place <= 10)
                                  / sum(rating / log2(best_place + 1)) FILTER (best_place <= 10) END AS ndcg
FROM placed JOIN pairs USING (user_id) GROUP BY user_id, n_pairs, n_concordant, n_tied
"""
