"""Fit LOESS and spline trend lines and evaluate them on an evenly spaced grid."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.quantiles import exact_quantiles
from halfstar.sources.scratch import materialize_with

GRID_POINTS = 80
SPLINE_DEGREE = 3


def loess_trend(
    points_df: DataFrame, x_col: str, y_col: str, span_percents: Sequence[int]
) -> DataFrame:
    """Return `(span_percent, idx, x, fitted)` from local quadratic regression (Cleveland and Devlin, 1988).

    Each grid position is fitted on the nearest `span_percent` of the points with tricube weights.
    `fitted` is null where fewer than three points have weight. Intended for aggregated data with
    distinct `x_col` values, such as one point per year, because each grid position ranks all points.
    """
    points_df = points_df.select(
        F.col(x_col).cast("double").alias("at"), F.col(y_col).alias("y")
    )
    extent_df = points_df.agg(
        F.struct(
            F.min("at").alias("low"), F.max("at").alias("high"), F.count("y").alias("m")
        )
    )
    distances_df = (
        points_df.withColumn("extent", extent_df.scalar())
        .withColumn("span_percent", F.explode(F.lit(list(span_percents))))
        .withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))))
        .withColumn("x", _grid_position(F.col("extent.low"), F.col("extent.high")))
        .withColumn("distance", F.abs(F.col("at") - F.col("x")))
    )
    grid_window = Window.partitionBy("span_percent", "idx")
    ranked_df = distances_df.withColumn(
        "nearness", F.row_number().over(grid_window.orderBy("distance"))
    )
    in_span = F.col("nearness") * 100 <= F.col("extent.m") * F.col("span_percent")
    bandwidth_df = ranked_df.withColumn(
        "reach", F.max(F.when(in_span, F.col("distance"))).over(grid_window)
    )
    scaled_offset = F.when(
        F.col("distance") < F.col("reach"), (F.col("at") - F.col("x")) / F.col("reach")
    )
    weighted_df = bandwidth_df.withColumn("u", scaled_offset).withColumn(
        "w", (1 - F.abs("u") ** 3) ** 3
    )
    return _quadratic_at_zero(weighted_df, ["span_percent", "idx"])


def spline_trend(
    points_df: DataFrame, x_expr: Column, y_col: str, n_inner_knots: int = 2
) -> DataFrame:
    """Return `(idx, x, fitted)` from a least-squares cubic spline fit to points with distinct `x_expr` values.

    Knots are placed at evenly spaced quantiles of `x_expr`. Spark aggregates the normal equations, which
    are then solved on the driver. `fitted` is null if there are fewer points than coefficients.
    """
    points_df, metrics = materialize_with(
        points_df.select(x_expr.alias("x"), F.col(y_col).alias("y")),
        n_points=F.count("*"),
    )
    probabilities = [
        Fraction(index, n_inner_knots + 1) for index in range(n_inner_knots + 2)
    ]
    knots = [
        float(knot.value) for knot in exact_quantiles(points_df, "x", probabilities)
    ]
    indexes_df = points_df.sparkSession.range(
        0, GRID_POINTS if knots else 0, numPartitions=1
    )
    x_min, x_max = (F.lit(knots[end] if knots else 0.0) for end in (0, -1))
    grid_df = indexes_df.select(F.col("id").cast("int").alias("idx")).withColumn(
        "x", _grid_position(x_min, x_max)
    )
    n_basis = n_inner_knots + SPLINE_DEGREE + 1
    if metrics["n_points"] < n_basis:
        return grid_df.withColumn("fitted", F.lit(None).cast("double"))

    terms = [f"b{index}" for index in range(n_basis)] + ["y"]
    cross_products = [
        F.expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(terms, 2)
    ]
    upper_triangle = np.zeros((n_basis + 1, n_basis + 1))
    upper_triangle[np.triu_indices(n_basis + 1)] = (
        _with_spline_basis(points_df, knots).agg(*cross_products).first()
    )
    gram = upper_triangle + np.triu(upper_triangle, 1).T
    coefficients = np.linalg.solve(gram[:n_basis, :n_basis], gram[:n_basis, n_basis])
    fitted = sum(
        F.col(term) * coefficient
        for term, coefficient in zip(terms, coefficients.tolist())
    )
    return _with_spline_basis(grid_df, knots).select("idx", "x", fitted.alias("fitted"))


def _grid_position(x_min: Column, x_max: Column) -> Column:
    return x_min + (x_max - x_min) * F.col("idx") / (GRID_POINTS - 1)


def _quadratic_at_zero(points_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Fit a quadratic to `(u, y)` with weights `w` per group, returning `x` and the value at u = 0 as `fitted`.

    The constant, linear and quadratic terms are fitted in turn, each orthogonalized against the previous
    ones. Unlike the normal equations, this stays numerically stable far from the data points.
    """

    def weighted_mean(term: str) -> Column:
        group_window = Window.partitionBy(*group_cols)
        return F.try_divide(
            F.expr(f"sum(w * {term})").over(group_window), F.sum("w").over(group_window)
        )

    means_df = points_df.withColumns(
        {"middle": weighted_mean("u"), "level": weighted_mean("y")}
    )
    centred_df = means_df.withColumns(
        {"v": F.expr("u - middle"), "rest": F.expr("y - level")}
    )
    variance = weighted_mean("v * v")
    linear_fit_df = centred_df.withColumns(
        {
            "variance": variance,
            "skew": F.try_divide(weighted_mean("v * v * v"), variance),
            "slope": F.try_divide(weighted_mean("v * rest"), variance),
        }
    ).withColumn("parabola", F.expr("v * (v - skew) - variance"))
    quadratic_fit_df = linear_fit_df.groupBy(
        *group_cols, "x", "middle", "level", "variance", "skew", "slope"
    ).agg(
        F.count("w").alias("n_weighted"),
        F.expr(
            "try_divide(sum(w * parabola * (rest - slope * v)), sum(w * parabola * parabola)) AS bend"
        ),
    )
    fitted = F.expr(
        "level - slope * middle + bend * (middle * (middle + skew) - variance)"
    )
    return quadratic_fit_df.select(
        *group_cols, "x", F.when(F.col("n_weighted") >= 3, fitted).alias("fitted")
    )


def _with_spline_basis(df: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add the cubic B-spline basis columns `b0`, `b1`, ... evaluated at `x`, using the Cox-de Boor recursion."""
    x = F.col("x")
    knot_interval = sum(((x >= knot).cast("int") for knot in knots[1:-1]), F.lit(0))
    df = df.withColumns(
        {
            f"b{index}": (knot_interval == index).cast("double")
            for index in range(len(knots) - 1)
        }
    )
    for degree in range(1, SPLINE_DEGREE + 1):
        padded_knots = (
            [knots[0]] * (degree - 1) + list(knots) + [knots[-1]] * (degree - 1)
        )
        next_basis = [F.lit(0.0)]
        for index, (start, end) in enumerate(zip(padded_knots, padded_knots[degree:])):
            rising_term = (x - start) / (end - start) * F.col(f"b{index}")
            next_basis[-1] += F.col(f"b{index}") - rising_term
            next_basis.append(rising_term)
        df = df.withColumns(
            {f"b{index}": basis for index, basis in enumerate(next_basis)}
        )
    return df
