"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession

_FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
_explain_lock = threading.Lock()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with _explain_lock, redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution."""
    rows.collect()
    return get_physical_plan(rows)


def measure_max_exchange_rows(rows: DataFrame, exchange_type: str) -> int:
    """Run the query and return the largest ``Shuffle`` or ``Broadcast`` row count, to three significant digits."""
    row_counts = re.findall(
        rf"{exchange_type}QueryStage .*rowCount=([\d.E+]+)", get_executed_plan(rows)
    )
    return int(max(map(float, row_counts), default=0))


def count_shuffles_with_column(rows: DataFrame, column: str) -> int:
    """Count the shuffle exchanges whose input includes the given column."""
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", get_physical_plan(rows))
    )


def scalable(rows: DataFrame) -> DataFrame:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF, and return ``rows``."""
    assert not _FORBIDDEN_OPERATORS.findall(get_physical_plan(rows))
    return rows


@contextmanager
def watching_writes(
    spark: SparkSession, watch: Callable[[DataFrame], object]
) -> Iterator[None]:
    """Call ``watch`` on every DataFrame written through ``DataFrame.write`` within the context."""
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget

    def patched_write(df: DataFrame):
        watch(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "write", property(patched_write))
        yield
