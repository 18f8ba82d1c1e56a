"""Calendar fields of Unix seconds.

They go through day numbers instead of timestamps, so they are in UTC in any session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(seconds: str) -> Column:
    """The UTC date of a column of Unix seconds."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: str) -> Column:
    """The UTC calendar year of a column of Unix seconds."""
    return F.year(utc_date(seconds))


def week_start(seconds: str) -> Column:
    """The Monday on or before the UTC date of a column of Unix seconds."""
    return F.trunc(utc_date(seconds), "week")


def years_since(year: Column, release_year: Column) -> Column:
    """A movie's age in `year`: 0 before its release, null if either year is unknown."""
    age = year - release_year
    return F.when(age < 0, 0).otherwise(age)
