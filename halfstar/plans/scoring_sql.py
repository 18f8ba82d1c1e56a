"""Reference SQL for the scoring jobs."""

from halfstar.plans import baselines_sql
from halfstar.plans.common_sql import (
    GLOBAL_MEAN_SQL,
    cascade_ctes,
    fixed_effects_ctes,
    rated_rows_sql,
    rmse,
    scored_ratings_sql,
    utc_timestamp_sql,
)

_SCORED_HOLDOUT_SQL = scored_ratings_sql(rated_rows_sql("holdout_ratings"))
_RMSE_SQL = rmse("rating - prediction")

TRAINING_RESIDUALS_SQL = f"""
WITH {cascade_ctes()}
SELECT user_id, movie_id, rating, rated_at, b1 AS b_movie, b2 AS b_user, b3 AS b_genres, b4 AS b_year, b5 AS b_age,
       rating - prediction AS residual
FROM {scored_ratings_sql(rated_rows_sql())}
"""

PREDICTED_RATINGS_SQL = f"""
WITH {cascade_ctes()}
SELECT request_id, prediction, n_unseen FROM {scored_ratings_sql("(SELECT *, asked_at AS rated_at FROM score_requests)")}
"""

HOLDOUT_RMSE_SQL = f"""
WITH {cascade_ctes()}, holdout AS {_SCORED_HOLDOUT_SQL}
SELECT 'zero' AS policy, count(*) AS n_scored, {_RMSE_SQL} AS rmse FROM holdout
UNION ALL SELECT 'drop', count(*), {_RMSE_SQL} FROM holdout WHERE n_unseen = 0
UNION ALL SELECT 'null', count(*), CASE WHEN max(n_unseen) = 0 THEN {_RMSE_SQL} END FROM holdout
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {cascade_ctes()}
SELECT 1 AS step, 'mean' AS model, n_scored, rmse FROM ({baselines_sql.MEAN_MODEL_RMSE_SQL})
UNION ALL SELECT 2, 'movie', n_scored, rmse FROM ({baselines_sql.SINGLE_EFFECT_RMSE_SQL}) WHERE factor = 'movie_id'
UNION ALL SELECT 3, 'movie_plus_user', n_scored, rmse FROM ({baselines_sql.INDEPENDENT_EFFECTS_RMSE_SQL})
UNION ALL SELECT 4, 'shrunken_movie_plus_user', n_scored, rmse FROM ({baselines_sql.SEQUENTIAL_EFFECTS_RMSE_SQL})
UNION ALL SELECT 5, 'all_shrunken', count(*), {rmse("x")} FROM validation5
UNION ALL SELECT 6, 'final_holdout', count(*), {_RMSE_SQL} FROM {_SCORED_HOLDOUT_SQL}
"""

HOLDOUT_ERROR_BY_SUPPORT_SQL = f"""
WITH {fixed_effects_ctes()}, {fixed_effects_ctes(0, 0, "raw_")}
SELECT coalesce(CAST(pow(10, floor(log10(m.n))) AS BIGINT), 0) AS movie_support,
       coalesce(CAST(pow(10, floor(log10(u.n))) AS BIGINT), 0) AS user_support,
       count(*) AS n_scored,
       {rmse(f"rating - {GLOBAL_MEAN_SQL} - coalesce(rm.effect, 0) - coalesce(ru.effect, 0)")} AS rmse_raw,
       {rmse(f"rating - {GLOBAL_MEAN_SQL} - coalesce(m.effect, 0) - coalesce(u.effect, 0)")} AS rmse_shrunken
FROM {rated_rows_sql("holdout_ratings")}
LEFT JOIN movie_effects m USING (movie_id) LEFT JOIN raw_movie_effects rm USING (movie_id)
LEFT JOIN user_effects u USING (user_id) LEFT JOIN raw_user_effects ru USING (user_id)
GROUP BY 1, 2
"""

PREDICTION_CALIBRATION_SQL = f"""
WITH {cascade_ctes()}
SELECT floor(prediction * 2 + 0.5) / 2 AS predicted_stars, count(*) AS n_scored,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {_RMSE_SQL} AS rmse,
       {rmse("rating - least(greatest(prediction, 0), 5)")} AS rmse_clipped
FROM {_SCORED_HOLDOUT_SQL} GROUP BY 1
"""

YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, CAST(year({utc_timestamp_sql()}) AS INTEGER) AS year FROM {rated_rows_sql()} WHERE rated_at IS NOT NULL),
past AS (
    SELECT later.year, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY later.year) AS mu
    FROM dated JOIN (SELECT DISTINCT year FROM dated) later ON dated.year < later.year),
fits AS (SELECT year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY ALL),
movie_effects AS (SELECT year, movie_id, sum(rating - mu) / (count(*) + 1.5) AS b_movie FROM past GROUP BY ALL),
user_effects AS (
    SELECT year, user_id, sum(rating - mu - b_movie) / (count(*) + 5) AS b_user
    FROM past JOIN movie_effects USING (year, movie_id) GROUP BY ALL)
SELECT year, n_train, count(*) AS n_scored,
       count(*) - count(b_movie) AS n_new_movie, count(*) - count(b_user) AS n_new_user,
       {rmse("rating - mu")} AS rmse_mean, {rmse("rating - mu - coalesce(b_movie, 0) - coalesce(b_user, 0)")} AS rmse
FROM dated JOIN fits USING (year)
LEFT JOIN movie_effects USING (year, movie_id) LEFT JOIN user_effects USING (year, user_id)
GROUP BY year, n_train
"""
