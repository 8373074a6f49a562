"""Helpers for adding columns and for validating and aligning schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col

_NUMERIC = {"int", "bigint", "double"}


def with_columns_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Spark inlines a projection into every filter that it pushes down or infers from a join. A filter cannot be
    pushed below the generator that produces its column, so the expressions are wrapped in a single-row generator.
    """
    rename_map = {f"_once_{name}": name for name in exprs}
    generator = F.inline_outer(F.array(F.struct(*exprs))).alias(*rename_map)
    return (
        rows.withColumns(exprs)
        .select("*", generator)
        .drop(*exprs)
        .withColumnsRenamed(rename_map)
    )


def require_columns(rows: DataFrame, names: Iterable[str], table_label: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``rows``."""
    existing_cols = set(rows.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table_label} lacks the declared columns {', '.join(missing_cols)}"
        )


def common_type(data_types: Collection[str]) -> str:
    """Return the common supertype. Mixed numeric types are widened; any other mix falls back to string."""
    distinct_types = set(data_types)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if distinct_types <= _NUMERIC:
        return "double" if "double" in distinct_types else "bigint"
    return "string"


def widen(column: Column, source_type: str, target_type: str) -> Column:
    """Cast a column to its :func:`common_type`. Arrays are serialised as JSON if the target type is string."""
    return (
        F.to_json(column)
        if source_type.startswith("array") and target_type == "string"
        else column.cast(target_type)
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, filling missing columns with null and widening conflicting types."""
    types_by_col = defaultdict(set)
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_col[name].add(data_type)
    aligned_dfs = [
        df.withColumns(
            {
                name: widen(
                    quoted_col(name), data_type, common_type(types_by_col[name])
                )
                for name, data_type in df.dtypes
                if len(types_by_col[name]) > 1
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
