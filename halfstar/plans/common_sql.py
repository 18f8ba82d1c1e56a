"""Shared fragments for the jobs' reference SQL queries.

Each `*_sql` module defines its jobs' expected output in plain, unoptimized DuckDB SQL, over views
named after the tables. The tests compare the jobs' results with these queries.
"""


def release_year(title: str = "title") -> str:
    """Return SQL that parses the release year from the four digits before a title's last character."""
    return f"TRY_CAST(regexp_extract({title}, '(?s)([0-9]{{4}}).$', 1) AS INTEGER)"


def utc_timestamp_sql(seconds: str = "rated_at") -> str:
    """Return SQL that converts Unix seconds to a UTC timestamp."""
    return f"make_timestamp({seconds} * 1000000)"


def rated_rows_sql(table: str = "ratings") -> str:
    """Return a subquery for the rows of `table` with a non-null rating."""
    return f"(SELECT * FROM {table} WHERE rating IS NOT NULL)"


def enriched_ratings_sql(ratings: str, movies: str = "movies") -> str:
    """Return a subquery that adds title, genres, release year and movie age to `ratings`."""
    age = f"year({utc_timestamp_sql()}) - release_year"
    return f"""(
        SELECT r.*, title, genres, release_year,
               CAST(CASE WHEN {age} < 0 THEN 0 ELSE {age} END AS INTEGER) AS years_since
        FROM {ratings} r LEFT JOIN (SELECT *, {release_year()} AS release_year FROM {movies}) USING (movie_id))"""


def rmse(error: str) -> str:
    """Return SQL for the root mean square of the `error` expression."""
    return f"sqrt(avg(pow({error}, 2)))"


MOVIE_GENRES_SQL = """(
    SELECT DISTINCT movie_id, trim(name, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies)
    WHERE trim(name, ' ') <> '')"""

GLOBAL_MEAN_SQL = "(SELECT avg(rating) FROM ratings)"


def fixed_effects_ctes(
    movie_lam: float = 1.5, user_lam: float = 5, prefix: str = ""
) -> str:
    """Build the `movie_effects` and `user_effects` CTEs with the given regularization parameters."""
    return f"""
    {prefix}movie_effects AS (
        SELECT movie_id, count(*) AS n, sum(rating - {GLOBAL_MEAN_SQL}) / (count(*) + {movie_lam}) AS effect
        FROM {rated_rows_sql()} GROUP BY movie_id),
    {prefix}user_effects AS (
        SELECT user_id, count(*) AS n, sum(rating - {GLOBAL_MEAN_SQL} - effect) / (count(*) + {user_lam}) AS effect
        FROM {rated_rows_sql()} JOIN {prefix}movie_effects USING (movie_id) GROUP BY user_id)"""


# Per stage: the factor, the SQL expression for lambda at grid index `idx`, and the grid size.
STAGES = (
    ("movie_id", "idx * 0.05::DOUBLE", 61),
    ("user_id", "3 + idx / 4", 17),
    ("genres", "24 + idx / 4", 17),
    ("release_year", "-18 + idx / 4", 17),
    ("years_since", "99 + idx / 4", 13),
)


def cascade_ctes(
    n_stages: int = len(STAGES), stages: tuple[tuple[str, str, int], ...] = STAGES
) -> str:
    """Build the `curve<i>`, `effects<i>`, `training<i>` and `validation<i>` CTEs for each stage.

    The last two hold the residual `x` after stage i.
    """
    ctes = [
        f"training0 AS (SELECT *, rating - {GLOBAL_MEAN_SQL} AS x FROM {enriched_ratings_sql(rated_rows_sql())})",
        f"validation0 AS (SELECT *, rating - {GLOBAL_MEAN_SQL} AS x FROM {enriched_ratings_sql(rated_rows_sql('validation_ratings'))})",
    ]
    for i, (factor, lam, grid_size) in enumerate(stages[:n_stages], start=1):
        join_condition = f"{factor} IS NOT DISTINCT FROM level"
        ctes.append(
            f"""
        levels{i} AS MATERIALIZED (
            SELECT {factor} AS level, count(*) AS n, fsum(x) AS sums FROM training{i - 1} GROUP BY 1),
        errors{i} AS (
            SELECT CAST(idx AS INTEGER) AS idx, lam,
                   CASE WHEN -lam NOT IN (SELECT n FROM levels{i})
                        THEN sqrt(favg(pow(x - coalesce(sums / nullif(n + lam, 0), 0), 2))) END AS rmse
            FROM validation{i - 1} LEFT JOIN levels{i} ON {join_condition},
                 (SELECT idx, {lam} AS lam FROM range({grid_size}) grid(idx))
            GROUP BY idx, lam),
        curve{i} AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, idx) = 1 AS is_best FROM errors{i}),
        effects{i} AS MATERIALIZED (
            SELECT *, sums / (n + (SELECT lam FROM curve{i} WHERE is_best)) AS effect FROM levels{i})"""
        )
        ctes += [
            f"""{split}{i} AS MATERIALIZED (
            SELECT r.* REPLACE (x - coalesce(effect, 0) AS x)
            FROM {split}{i - 1} r LEFT JOIN effects{i} ON {join_condition})"""
            for split in ("training", "validation")
        ]
    return ",\n".join(ctes)


def scored_ratings_sql(ratings: str) -> str:
    """Return a subquery that adds effects `b1` to `b5` from `cascade_ctes`, `prediction` and `n_unseen`."""
    stages = list(enumerate((factor for factor, *_ in STAGES), start=1))
    effects = ", ".join(f"e{i}.effect AS b{i}" for i, _ in stages)
    total_effect = " + ".join(f"coalesce(e{i}.effect, 0)" for i, _ in stages)
    n_unseen = " + ".join(f"CAST(e{i}.effect IS NULL AS INTEGER)" for i, _ in stages)
    joins = " ".join(
        f"LEFT JOIN effects{i} e{i} ON {factor} IS NOT DISTINCT FROM e{i}.level"
        for i, factor in stages
    )
    columns = f"r.*, {effects}, {GLOBAL_MEAN_SQL} + {total_effect} AS prediction, {n_unseen} AS n_unseen"
    return f"(SELECT {columns} FROM {enriched_ratings_sql(ratings)} r {joins})"
