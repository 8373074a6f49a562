"""Unpack delivered workbooks and infer their column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, infer_narrowest_type
from biotarn.operators.joins import lookup_join
from biotarn.operators.sheets import SHEET_KEY, get_data_rows, get_header_columns
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import materialize
from biotarn.sources.versioned import VersionedTable
from biotarn.sources.workbooks import parse_workbooks


def explode_non_empty_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell below the header (row 1), with its column name."""
    headers = sheet_rows.filter(F.col("row_no") == 1).select(
        *SHEET_KEY, F.col("cells").alias("header")
    )
    return (
        lookup_join(sheet_rows.filter(F.col("row_no") > 1), headers, SHEET_KEY)
        .select(
            *SHEET_KEY,
            "row_no",
            "header",
            F.posexplode("cells").alias("position", "value"),
        )
        .filter(F.col("value").isNotNull())
        .select(
            *SHEET_KEY,
            "row_no",
            (F.col("position") + 1).alias("column_no"),
            F.get("header", "position").alias("column_name"),
            "value",
        )
    )


def unpack_new_workbooks(workbook_files: DataFrame, table: VersionedTable) -> DataFrame:
    """Append the cells of unprocessed workbooks to ``table`` and return all cells in the table.

    Unreadable files are recorded in the version's ``quarantine`` with the reason. They are retried
    on the next run, since the laboratory may have redelivered them.
    """
    version = table.next_version()
    pending_files = workbook_files.join(
        table.read_all("unpacked", "file_path string"), "file_path", "left_anti"
    )
    rows = materialize(parse_workbooks(pending_files))
    unreadable = rows.filter(F.col("error").isNotNull()).select(
        "file_path", F.col("error").alias("reason")
    )
    table.commit(
        version,
        cells=explode_non_empty_cells(rows),
        unpacked=pending_files.select("file_path").join(
            unreadable, "file_path", "left_anti"
        ),
        quarantine=unreadable,
    )
    log_findings(
        unreadable.withColumn("problem", F.lit("unreadable workbooks")), "file_path"
    )
    return table.read_all("cells")


def infer_types(sheet_rows: DataFrame) -> DataFrame:
    """Infer the narrowest type for each sheet column from all of its values, without sampling."""
    profiles = (
        get_data_rows(sheet_rows)
        .select(*SHEET_KEY, F.posexplode("cells").alias("position", "cell"))
        .withColumn("cell", clean("cell"))
        .groupBy(*SHEET_KEY, "position")
        .agg(
            F.count("cell").alias("n_values"),
            infer_narrowest_type("cell").alias("inferred_type"),
        )
    )
    return (
        get_header_columns(sheet_rows)
        .join(profiles, [*SHEET_KEY, "position"], "left")
        .fillna({"n_values": 0, "inferred_type": "empty"})
        .drop("position")
    )
