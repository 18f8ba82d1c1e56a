"""Independent pandas and NumPy reference implementations for results that are hard to express in SQL."""

from fractions import Fraction

import numpy as np
import pandas as pd


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))


def assign_quartiles(values: pd.Series) -> np.ndarray:
    bin_edges = np.unique(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    return np.maximum(np.searchsorted(bin_edges, values), 1)


def assert_stratified_sample_sizes(
    is_sampled: pd.Series, strata, fraction: Fraction
) -> None:
    groups = is_sampled.groupby(strata)
    assert (
        groups.sum() == -(-groups.size() * fraction.numerator // fraction.denominator)
    ).all()


def assert_cold_start_rows_not_held_out(
    df: pd.DataFrame,
    is_sampled: pd.Series,
    keys: list[str],
    holdout_split: str,
    train_split: str,
) -> None:
    seen_in_train = np.all([df[key].isin(df[key][~is_sampled]) for key in keys], axis=0)
    assert (
        df.split == np.where(is_sampled & seen_in_train, holdout_split, train_split)
    ).all()


def explained_variance(values: pd.Series, groups: pd.Series) -> float:
    return 1 - (values - values.groupby(groups).transform("mean")).var() / values.var()


def predict_baseline(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    """Predict ratings from the global mean, movie effects (shrinkage 1.5) and user effects (shrinkage 5)."""
    mu = train.rating.mean()
    by_movie = (train.rating - mu).groupby(train.movie_id)
    movie_effects = by_movie.sum() / (by_movie.size() + 1.5)
    by_user = (train.rating - mu - train.movie_id.map(movie_effects)).groupby(
        train.user_id
    )
    user_effects = by_user.sum() / (by_user.size() + 5)
    return (
        mu
        + test.movie_id.map(movie_effects).fillna(0)
        + test.user_id.map(user_effects).fillna(0)
    )


def fit_local_quadratic(x: np.ndarray, y: np.ndarray, span_percent: int) -> np.ndarray:
    fitted = np.full(80, np.nan)
    k = len(x) * span_percent // 100
    for idx in range(80 if k else 0):
        offsets = x - (x.min() + (x.max() - x.min()) * idx / 79)
        bandwidth = np.sort(np.abs(offsets))[k - 1]
        in_window = np.abs(offsets) < bandwidth
        if in_window.sum() >= 3:
            weights = (1 - np.abs(offsets[in_window] / bandwidth) ** 3) ** 3
            fitted[idx] = np.polyfit(
                offsets[in_window], y[in_window], 2, w=np.sqrt(weights)
            )[-1]
    return fitted


def fit_cubic_spline(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    def truncated_power_basis(points):
        knot_terms = (
            np.maximum(points - knot, 0) ** 3 for knot in np.quantile(x, [1 / 3, 2 / 3])
        )
        return np.column_stack([np.vander(points - x.mean(), 4), *knot_terms])

    return (
        truncated_power_basis(np.linspace(x.min(), x.max(), 80))
        @ np.linalg.lstsq(truncated_power_basis(x), y)[0]
    )
