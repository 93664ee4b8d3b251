"""Fixtures for the corpus operator tests."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def all_plans(spark, monkeypatch) -> Callable[[DataFrame], str]:
    """Provide a function that returns the physical plans of all checkpointed DataFrames, then of the given result."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def get_plans(result: DataFrame) -> str:
        with redirect_stdout(io.StringIO()) as output:
            for df in (*checkpointed_dfs, result):
                df.explain()
        return output.getvalue()

    return get_plans
