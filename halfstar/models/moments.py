"""Per-level moments: sufficient statistics for fitting an effect and scoring any shrinkage of it.

For each level of a factor, `n` and `sums` are the count and sum of its training residuals. `held_n`,
`held_sums` and `held_squares` are the count, sum and sum of squares of its validation residuals. An
effect b changes the level's validation squared error by `held_n * b^2 - 2 * held_sums * b`, so a whole
grid of candidates can be scored without rescanning the ratings.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from halfstar.functions.literals import double_array
from halfstar.operators.joins import coalesce_if_small
from halfstar.operators.parcels import sum_by_keys
from halfstar.sources.scratch import materialize_with

MOMENT_EXPRS = {
    "n": "count_if(NOT held)",
    "sums": "sum(if(held, 0, residual))",
    "held_n": "count_if(held)",
    "held_sums": "sum(if(held, residual, 0))",
    "held_squares": "sum(if(held, residual * residual, 0))",
}


class GridScores(NamedTuple):
    """The number of levels fitted, the number of validation rows scored, and the RMSE by grid index.

    A negative shrinkage that zeroes any level's denominator has no entry in `rmse`. If there are no
    validation rows, the entries are None.
    """

    n_levels: int
    n_scored: int
    rmse: dict[int, float | None]


def lambda_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced shrinkage candidates from `start` to `stop`, inclusive."""
    return tuple(
        start + index * float(step)
        for index in range(int((stop - start) / step + 1e-9) + 1)
    )


def union_train_validation(
    train_df: DataFrame, validation_df: DataFrame | None = None
) -> DataFrame:
    """Union the non-null ratings, flag validation rows as `held`, and use the rating as the initial `residual`."""
    df = train_df.withColumn("held", F.lit(False))
    if validation_df is not None:
        df = df.unionByName(validation_df.withColumn("held", F.lit(True)))
    return df.where(F.isnotnull("rating")).withColumnRenamed("rating", "residual")


def compute_level_moments(
    df: DataFrame, *keys: Column | str, **extra_aggs: str
) -> DataFrame:
    """Compute per-level moments and any `extra_aggs` over `union_train_validation` output. Null counts as a level."""
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in (MOMENT_EXPRS | extra_aggs).items()
        )
    )


def compute_bucket_moments(
    table: pa.Table,
    residual: np.ndarray,
    keys: Sequence[str],
    **extra_cols: pa.ChunkedArray,
) -> pa.Table:
    """Arrow version of `compute_level_moments` for one task's rows. Also sums `extra_cols` over the training rows."""
    is_validation = table["held"].to_numpy()
    val_residual = np.where(is_validation, residual, 0)
    terms = dict(
        zip(
            MOMENT_EXPRS,
            (
                1 - is_validation.astype(int),
                np.where(is_validation, 0, residual),
                is_validation * 1,
                val_residual,
                val_residual**2,
            ),
        )
    )
    terms |= {
        name: np.where(is_validation, 0, values.to_numpy())
        for name, values in extra_cols.items()
    }
    return sum_by_keys(pa.table({key: table[key] for key in keys} | terms), keys)


def moments_schema(keys: Sequence[StructField], *extra_cols: str) -> StructType:
    """Return the output schema of `compute_bucket_moments`."""
    dtypes = {
        name: LongType() if name in ("n", "held_n") else DoubleType()
        for name in (*MOMENT_EXPRS, *extra_cols)
    }
    return StructType(
        [*keys, *(StructField(name, dtype) for name, dtype in dtypes.items())]
    )


def merge_moments(moments: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll moments up to the coarser levels defined by `keys`."""
    return moments.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in MOMENT_EXPRS)
    )


def compute_centred_moments(df: DataFrame, factor: str) -> tuple[DataFrame, float]:
    """Return the materialized per-level moments of `rating - mu` and the training mean mu, in a single pass."""
    moments, totals = materialize_with(
        compute_level_moments(df, factor), n=F.sum("n"), sums=F.sum("sums")
    )
    if not totals["n"]:
        raise ValueError("there are no ratings to fit on")
    mu = totals["sums"] / totals["n"]
    return subtract_effect(moments, F.lit(mu)), mu


def subtract_effect(moments: DataFrame, effect: Column) -> DataFrame:
    """Return the moments after subtracting each level's `effect` from its residuals."""
    shifted_cols = {
        "sums": F.expr("sums - n * _b"),
        "held_sums": F.expr("held_sums - held_n * _b"),
        "held_squares": F.expr("held_squares + _b * (held_n * _b - 2 * held_sums)"),
    }
    return moments.withColumn("_b", effect).withColumns(shifted_cols).drop("_b")


def shrunken_effect(lam: float) -> Column:
    """Return `sums / (n + lam)`, or 0 for a level without training rows, or null if the denominator is zero."""
    return F.expr(f"if(n > 0, try_divide(sums, n + {float(lam)!r}D), 0)")


def compute_validation_error(
    moments: DataFrame, effect: Column, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Subtract `effect`, then compute any `extra_aggs`, `n_scored` and `rmse`, overall or grouped by `by`.

    Validation ratings of a level with a null effect are not scored.
    """
    n_scored = "sum(nvl2(held_squares, held_n, 0))"
    return (
        subtract_effect(moments, effect)
        .groupBy(*by)
        .agg(
            *extra_aggs,
            F.expr(f"zeroifnull({n_scored}) AS n_scored"),
            F.expr(
                f"sqrt(try_divide(greatest(sum(held_squares), 0), {n_scored})) AS rmse"
            ),
        )
    )


def score_grid(moments: DataFrame, grid: Sequence[float]) -> GridScores:
    """Score every shrinkage in `grid` on the validation rows of a single fit."""
    return score_grid_by_fit(moments.withColumn("fit", F.lit(0)), grid, "fit")[0]


def score_grid_by_fit(
    moments: DataFrame, grid: Sequence[float], fit_col: str
) -> dict[int, GridScores]:
    """Like `score_grid`, for a small number of fits identified by the integer column `fit_col`.

    Levels with the same training row count have the same shrinkage factor, so they are pre-aggregated
    before exploding by candidate.
    """
    by_count = (
        coalesce_if_small(moments)
        .groupBy(fit_col, "n")
        .agg(
            F.expr("count_if(n > 0) AS n_levels"),
            F.expr("sum(held_n) AS n_scored"),
            F.expr("sum(held_squares) AS squares"),
            F.expr("sum(held_sums * sums) AS linear"),
            F.expr("sum(held_n * sums * sums) AS quadratic"),
        )
    )
    candidates = by_count.select(
        "*", F.posexplode(double_array(grid)).alias("idx", "lam")
    )
    sse_delta = F.expr(
        "if(n > 0, try_divide(try_divide(quadratic, n + lam) - 2 * linear, n + lam), 0)"
    )
    totals = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("n_levels", "n_scored", "squares", "change")
    ]
    is_valid = F.expr("count(change) = count(*) AS usable")
    rows = (
        candidates.withColumn("change", sse_delta)
        .groupBy(fit_col, "idx")
        .agg(*totals, is_valid)
        .collect()
    )
    return {
        fit_id: _build_grid_scores(list(group))
        for fit_id, group in groupby(sorted(rows), key=lambda row: row[fit_col])
    }


def _build_grid_scores(candidates: list[Row]) -> GridScores:
    # Use the same baseline for all candidates, so that floating-point rounding cannot break a tie.
    n_levels, n_scored, baseline_sse = (
        candidates[0][name] for name in ("n_levels", "n_scored", "squares")
    )
    rmse = {
        row["idx"]: (
            math.sqrt(max(baseline_sse + row["change"], 0) / n_scored)
            if n_scored
            else None
        )
        for row in candidates
        if row["usable"]
    }
    return GridScores(n_levels, n_scored, rmse)
