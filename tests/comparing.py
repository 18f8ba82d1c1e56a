"""Helpers for comparing Spark results with SQL query results and with each other, ignoring row order."""

import os
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.filesystem import child_names
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import TABLE_SCHEMAS


def run_duckdb_sql(data_dir: str, query: str) -> pa.Table:
    """Run `query` in DuckDB over views of the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_duckdb_sql(data_dir, query).to_pandas()


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables currently in the session's shared scratch directory."""
    return set(child_names(spark, new_scratch_path(spark, "any").rpartition("/")[0]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().simpleString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert equal column names, types and rows in any order; floating-point values may differ by `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"array<{field.type.value_type}>"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
