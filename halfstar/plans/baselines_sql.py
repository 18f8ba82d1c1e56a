"""Reference SQL for the baseline jobs."""

from halfstar.plans.common_sql import (
    GLOBAL_MEAN_SQL,
    cascade_ctes,
    enriched_ratings_sql,
    rated_rows_sql,
    rmse,
)

_VALIDATION_SQL = rated_rows_sql("validation_ratings")

MEAN_MODEL_RMSE_SQL = f"""
SELECT {GLOBAL_MEAN_SQL} AS mu, (SELECT count(rating) FROM ratings) AS n_train, count(*) AS n_scored,
       {rmse(f"rating - {GLOBAL_MEAN_SQL}")} AS rmse
FROM {_VALIDATION_SQL}
"""

GROUP_EFFECTS_SQL = " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, CAST({factor} AS VARCHAR) AS level, count(*) AS n,
           fsum(rating - {GLOBAL_MEAN_SQL}) AS sums, avg(rating) - {GLOBAL_MEAN_SQL} AS effect
    FROM {enriched_ratings_sql(rated_rows_sql())} GROUP BY {factor}
    """ for factor in ("movie_id", "user_id", "genres", "release_year"))

SINGLE_EFFECT_RMSE_SQL = " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, count(mean) AS n_scored, count(*) - count(mean) AS n_dropped,
           {rmse("rating - mean")} AS rmse
    FROM {enriched_ratings_sql(_VALIDATION_SQL)}
    LEFT JOIN (SELECT {factor} AS level, avg(rating) AS mean FROM {enriched_ratings_sql(rated_rows_sql())} GROUP BY 1)
    ON {factor} IS NOT DISTINCT FROM level
    """ for factor in ("movie_id", "user_id", "genres"))

INDEPENDENT_EFFECTS_RMSE_SQL = f"""
SELECT count(*) AS n_scored, count(*) - count(of_movie + of_user) AS n_unseen,
       {rmse(f"rating - {GLOBAL_MEAN_SQL} - coalesce(of_movie, 0) - coalesce(of_user, 0)")} AS rmse
FROM {_VALIDATION_SQL}
LEFT JOIN (SELECT movie_id, avg(rating) - {GLOBAL_MEAN_SQL} AS of_movie FROM ratings GROUP BY 1) USING (movie_id)
LEFT JOIN (SELECT user_id, avg(rating) - {GLOBAL_MEAN_SQL} AS of_user FROM ratings GROUP BY 1) USING (user_id)
"""

SEQUENTIAL_EFFECTS_RMSE_SQL = f"""
WITH {cascade_ctes(1)}
SELECT (SELECT lam FROM curve1 WHERE is_best) AS lam, count(*) AS n_scored, {rmse("x - coalesce(of_user, 0)")} AS rmse
FROM validation1 LEFT JOIN (SELECT user_id, avg(x) AS of_user FROM training1 GROUP BY 1) USING (user_id)
"""
