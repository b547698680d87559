"""Helpers for inspecting a job's physical plans."""

import contextlib
import io
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

# Operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan], plan


@contextlib.contextmanager
def only_scalable_writes() -> Iterator[None]:
    """Assert that all Parquet writes in the block, including intermediate ones, have scalable plans."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield
