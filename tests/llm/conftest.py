"""Fixtures for the corpus tests."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def assert_native(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], None]:
    """Return an assertion that no final or intermediate plan uses Python UDFs, Cartesian or nested loop joins."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def check_plans(result: DataFrame) -> None:
        for plan in (*plans, physical_plan(result)):
            assert not re.search(
                "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return check_plans
