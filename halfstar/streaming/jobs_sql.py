"""Reference SQL for the results of the streaming jobs once all available input is processed."""

from halfstar.plans.common_sql import (
    GLOBAL_MEAN_SQL,
    enriched_ratings_sql,
    fixed_effects_ctes,
    rated_rows_sql,
    rmse,
    utc_timestamp_sql,
)
from halfstar.plans.ingest_sql import IS_RATING_LINE_SQL

_EVENTS = (
    f"(SELECT DISTINCT * EXCLUDE (received_at) FROM {rated_rows_sql('rating_events')})"
)

FILE_LEDGER_SQL = f"""
SELECT file_name, count(f) AS n_loaded, count(*) - count(f) AS n_rejected,
       coalesce(sum(CAST(f[3] AS DOUBLE)), 0) AS rating_sum, max(CAST(f[4] AS BIGINT)) AS last_rated_at
FROM (SELECT file_name, CASE WHEN {IS_RATING_LINE_SQL} THEN string_split(raw_line, '::') END AS f FROM rating_lines)
GROUP BY file_name
"""

ENRICHED_EVENTS_SQL = f"SELECT * FROM {enriched_ratings_sql(_EVENTS)}"

LATEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, event_id, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM {_EVENTS} QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
"""

_ALL_RATINGS = f"({rated_rows_sql()} UNION ALL BY NAME {_EVENTS})"
CURRENT_MU = f"(SELECT avg(rating) FROM {_ALL_RATINGS})"

CURRENT_MOVIE_EFFECTS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(event_id) AS n_new,
       sum(rating - {CURRENT_MU}) / (count(*) + 1.5) AS effect
FROM {_ALL_RATINGS} GROUP BY movie_id
"""

DAILY_RMSE_SQL = f"""
WITH {fixed_effects_ctes()}
SELECT CAST({utc_timestamp_sql()} AS DATE) AS rated_on, count(*) AS n_scored, count(*) - count(m.n + u.n) AS n_unseen,
       {rmse(f"rating - {GLOBAL_MEAN_SQL} - coalesce(m.effect, 0) - coalesce(u.effect, 0)")} AS rmse
FROM {_EVENTS} LEFT JOIN movie_effects m USING (movie_id) LEFT JOIN user_effects u USING (user_id) GROUP BY 1
"""

WEEKLY_TOP_TITLES_SQL = f"""
SELECT CAST(date_trunc('week', {utc_timestamp_sql()}) AS DATE) AS week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, title) AS INTEGER) AS rank,
       title, count(*) AS n_ratings
FROM {enriched_ratings_sql(_EVENTS)} WHERE title IS NOT NULL GROUP BY week_start, title QUALIFY rank <= 10
"""
