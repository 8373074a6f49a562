"""Fixture for evaluating a column expression over a list of values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input value to the result of a column expression."""

    def evaluate_expression(expression, values):
        df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
        return dict(df.select("value", expression(F.col("value"))).collect())

    return evaluate_expression
