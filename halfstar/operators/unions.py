"""Unions that label each row with its source table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(
    label_column: str, tables: Mapping[object, DataFrame]
) -> DataFrame:
    """Union `tables` by name, keeping duplicates, with each table's key in a leading `label_column`."""
    result, *rest = (
        df.select(F.lit(label).alias(label_column), "*") for label, df in tables.items()
    )
    for df in rest:
        result = result.unionByName(df)
    return result
