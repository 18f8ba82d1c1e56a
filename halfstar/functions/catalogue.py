"""Column expressions for movie titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(title: Column | str) -> Column:
    """Extract the year from a title such as `Alpha (1995)`, using the four digits before the last character."""
    digits = F.substring(title, -5, 4)
    return F.when(digits.rlike(r"\A[0-9]{4}\z"), digits.try_cast("int"))


def genre_names(genres: Column | str) -> Column:
    """Split a pipe-separated genre list into distinct, trimmed, non-empty names."""
    names = F.split(F.trim(genres), r" *\| *")
    return F.array_distinct(F.array_remove(names, ""))


def has_genre(genres: Column | str, substring: str) -> Column:
    """Check whether the genre list contains `substring`, so `Comedy` also matches `Dark Comedy`."""
    return F.contains(genres, F.lit(substring))
