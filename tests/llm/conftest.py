import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan


@pytest.fixture
def only_built_in_functions(monkeypatch):
    """Fail if any Parquet write during the test requires Python on the executors or a cross join."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
            get_physical_plan(writer._df),
        )
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
