"""Reference SQL for the jobs that operate on saved models."""

from halfstar.plans.common_sql import (
    GLOBAL_MEAN_SQL,
    STAGES,
    cascade_ctes,
    enriched_ratings_sql,
    rated_rows_sql,
    rmse,
    scored_ratings_sql,
)
from halfstar.plans.ingest_sql import MERGED_RATINGS_SQL
from halfstar.plans.tuning_sql import WIDE_STAGES
from halfstar.streaming.jobs_sql import CURRENT_MOVIE_EFFECTS_SQL, CURRENT_MU

_WITHHELD_SQL = f"""(
    SELECT 'validation_ratings' AS dataset, * FROM {rated_rows_sql("validation_ratings")}
    UNION ALL SELECT 'holdout_ratings', * FROM {rated_rows_sql("holdout_ratings")})"""

_SCORED_SQL = f"SELECT dataset, rating, prediction, n_unseen > 0 AS is_unseen, {GLOBAL_MEAN_SQL} AS mu FROM {scored_ratings_sql(_WITHHELD_SQL)}"

SAVED_MODEL_SCORES_SQL = f"""
WITH predictions AS (
    SELECT 'default' AS model, * FROM (WITH {cascade_ctes()} {_SCORED_SQL})
    UNION ALL SELECT 'wide', * FROM (WITH {cascade_ctes(stages=WIDE_STAGES)} {_SCORED_SQL})
    UNION ALL SELECT 'streamed', dataset, rating, {CURRENT_MU} + coalesce(effect, 0), effect IS NULL, {CURRENT_MU}
              FROM {_WITHHELD_SQL} LEFT JOIN ({CURRENT_MOVIE_EFFECTS_SQL}) USING (movie_id)),
scores AS MATERIALIZED (
    SELECT model, dataset, count(*) AS n_scored, count(*) FILTER (is_unseen) AS n_unseen,
           {rmse("rating - prediction")} AS rmse, {rmse("rating - mu")} AS baseline_rmse
    FROM predictions GROUP BY model, dataset)
SELECT *, rmse <= 0.8649 AS meets_target,
       model = (SELECT model FROM scores WHERE dataset = 'validation_ratings' ORDER BY rmse, model LIMIT 1) AS is_best
FROM scores
"""

_REFIT_CTES = ",".join(
    f"""
    refitted{i} AS MATERIALIZED (
        SELECT {factor} AS level, count(*) AS n,
               coalesce(fsum(x) / nullif(count(*) + (SELECT lam FROM curve{i} WHERE is_best), 0), 0) AS effect
        FROM log{i - 1} GROUP BY 1),
    log{i} AS MATERIALIZED (
        SELECT r.* REPLACE (x - effect AS x)
        FROM log{i - 1} r JOIN refitted{i} ON {factor} IS NOT DISTINCT FROM level)"""
    for i, (factor, *_) in enumerate(STAGES, start=1)
)

EFFECT_MOVES_SQL = f"""
WITH {cascade_ctes()}, log AS MATERIALIZED ({MERGED_RATINGS_SQL}),
log0 AS (SELECT *, rating - (SELECT avg(rating) FROM log) AS x FROM {enriched_ratings_sql("log")}), {_REFIT_CTES}
""" + " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, CAST(coalesce(a.level, b.level) AS VARCHAR) AS level,
           coalesce(a.n, 0) AS n_before, coalesce(a.effect, 0) AS effect_before,
           coalesce(b.n, 0) AS n, coalesce(b.effect, 0) AS effect, (SELECT avg(rating) FROM log) AS mu
    FROM effects{i} a FULL JOIN refitted{i} b ON a.level IS NOT DISTINCT FROM b.level
    """ for i, (factor, *_) in enumerate(STAGES, start=1)
)
