"""SQL equivalents of the tuning jobs. Every candidate is evaluated on the full validation set."""

from halfstar.plans.common_sql import GLOBAL_MEAN_SQL, STAGES, cascade_ctes

MOVIE_EFFECT_CURVE_SQL = f"WITH {cascade_ctes(1)} SELECT * FROM curve1"
USER_EFFECT_CURVE_SQL = f"WITH {cascade_ctes(2)} SELECT * FROM curve2"
GENRE_EFFECT_CURVE_SQL = f"WITH {cascade_ctes(3)} SELECT * FROM curve3"
RELEASE_YEAR_EFFECT_CURVE_SQL = f"WITH {cascade_ctes(4)} SELECT * FROM curve4"
AGE_EFFECT_CURVE_SQL = f"WITH {cascade_ctes(5)} SELECT * FROM curve5"

BIAS_MODEL_STAGES_SQL = f"WITH {cascade_ctes()}" + " UNION ALL ".join(f"""
    SELECT {i} AS stage, '{factor}' AS factor, {GLOBAL_MEAN_SQL} AS mu, lam, (SELECT count(*) FROM effects{i}) AS n_levels, rmse
    FROM curve{i} WHERE is_best
    """ for i, (factor, *_) in enumerate(STAGES, start=1))

SHRUNKEN_EFFECTS_SQL = f"WITH {cascade_ctes()}" + " UNION ALL ".join(
    f" SELECT '{factor}' AS factor, CAST(level AS VARCHAR) AS level, n, sums, effect FROM effects{i}"
    for i, (factor, *_) in enumerate(STAGES, start=1)
)

WIDE_STAGES = tuple((factor, "pow(2, idx / 2) / 4", 41) for factor, *_ in STAGES)

WIDE_SEARCH_CURVES_SQL = (
    f"WITH {cascade_ctes(stages=WIDE_STAGES)}"
    + " UNION ALL ".join(
        f" SELECT {i} AS stage, '{factor}' AS factor, * FROM curve{i}"
        for i, (factor, *_) in enumerate(STAGES, start=1)
    )
)
