"""Column expressions for star ratings, predictions and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 0.0
MAX_STARS = 5.0
RANKING_DECIMALS = 9


def is_whole_star(rating_col: str) -> Column:
    """Check whether a rating is a whole number of stars."""
    return F.col(rating_col) == F.rint(rating_col)


def rmse(actual_col: str, predicted: Column | float) -> Column:
    """Aggregate the root mean squared error. Nulls are not skipped: any null input makes the result null."""
    error = F.col(actual_col) - predicted
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))


def ranking_key(score_col: str) -> Column:
    """Quantize a score to an integer sort key, so floating-point noise does not affect the ranking."""
    return F.floor(F.col(score_col) * 10.0**RANKING_DECIMALS + 0.5)


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression on the score's `ranking_key`."""
    return ranking_key(score_col).desc()
