"""Operators for sheets stored as ``(file_path, sheet, row_no, cells)`` rows, where row 1 is the header.

Column order can differ between files, so headers are treated as data and joined to their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, bind_once
from biotarn.operators.joins import lookup_join

SHEET_KEY = ["file_path", "sheet"]


def get_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return all rows except the headers."""
    return sheet_rows.filter(F.col("row_no") != 1)


def get_header_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's distinct cleaned ``column_name`` values with their first zero-based ``position``."""
    return (
        sheet_rows.filter(F.col("row_no") == 1)
        .select(*SHEET_KEY, F.posexplode("cells").alias("position", "cell"))
        .groupBy(*SHEET_KEY, clean("cell").alias("column_name"))
        .agg(F.min("position").alias("position"))
        .filter(F.col("column_name").isNotNull())
    )


def header_positions(header: Column | str, names: Sequence[str]) -> Column:
    """Return the first zero-based index of each name in the cleaned header, or -1 if it is missing."""

    def find_positions(cells: Column) -> Column:
        return F.transform(
            F.lit(list(names)),
            lambda name: (F.array_position(cells, name) - 1).cast("int"),
        )

    return bind_once(F.transform(header, clean), find_positions)


def select_named_columns(
    sheet_rows: DataFrame, sheets: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return the data rows of ``sheets`` with a column of cleaned cells for each header in ``names``.

    Column names are lowercased. A cell is null if the header lacks its name or the row is too short.
    """
    rows = sheet_rows.filter(F.col("sheet").isin(*sheets))
    layouts = rows.filter(F.col("row_no") == 1).select(
        *SHEET_KEY, header_positions("cells", names).alias("positions")
    )
    cells = [
        clean(F.get("cells", F.get("positions", i))).alias(name.lower())
        for i, name in enumerate(names)
    ]
    return lookup_join(get_data_rows(rows), layouts, SHEET_KEY).select(
        *SHEET_KEY, "row_no", "cells", *cells
    )
