"""Reference SQL for the jobs that reconcile existing splits."""

from halfstar.plans.common_sql import rated_rows_sql

COLD_START_REPAIR_SQL = f"""
SELECT *, 'working' AS split, false AS moved FROM {rated_rows_sql()}
UNION ALL
SELECT * EXCLUDE (known), CASE WHEN known THEN 'holdout' ELSE 'working' END, NOT known
FROM (SELECT *, user_id IN (SELECT user_id FROM {rated_rows_sql()}) AND movie_id IN (SELECT movie_id FROM {rated_rows_sql()}) AS known
      FROM {rated_rows_sql("holdout_ratings")})
"""

HOLDOUT_MINUS_TRAINING_SQL = """
SELECT * FROM holdout_ratings h ANTI JOIN ratings r
ON h.user_id = r.user_id AND h.movie_id = r.movie_id
   AND h.rating IS NOT DISTINCT FROM r.rating AND h.rated_at IS NOT DISTINCT FROM r.rated_at
"""

RATINGS_OF_SHARED_MOVIES_SQL = f"""
SELECT 'ratings' AS dataset, * FROM {rated_rows_sql()} SEMI JOIN {rated_rows_sql("validation_ratings")} USING (movie_id)
UNION ALL SELECT 'validation_ratings', * FROM {rated_rows_sql("validation_ratings")} SEMI JOIN {rated_rows_sql()} USING (movie_id)
"""
