"""Array literals for embedding model parameters in a query."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Iterable[float]) -> Column:
    """A constant `array<double>`, sent to Spark in one call and without loss of precision."""
    return _array_literal((repr(float(value)) for value in values), "double")


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal, sending all values to Spark in one call."""
    return _array_literal((str(int(value)) for value in values), "bigint")


def _array_literal(elements: Iterable[str], element_type: str) -> Column:
    joined = ",".join(elements)
    return (F.split(F.lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )
