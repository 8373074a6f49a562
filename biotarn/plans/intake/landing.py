"""Read and write raw files in the bronze zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean_columns
from biotarn.functions.paths import BRONZE
from biotarn.model import register
from biotarn.model.assays import PROTEIN_HEADERS
from biotarn.operators.joins import lookup_join
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import materialize
from biotarn.sources import workbooks
from biotarn.sources.delimited import (
    SEMICOLON,
    TAB,
    ReadResult,
    FileLayout,
    read_delimited,
    write_delimited,
)
from biotarn.sources.lake import Lake

UNREADABLE = "unreadable raw files"

# The last four columns are optional because a protein file is still usable as metadata without them.
PROTEIN_FILE_LAYOUT = FileLayout(
    SEMICOLON, PROTEIN_HEADERS, optional=("plate_id", "qc_warning", "lod", "npx")
)


def get_register_layout(subject_header: str = "subject_id") -> FileLayout:
    """Return the layout of a register extract whose subject id column is named ``subject_header``."""
    return FileLayout(
        TAB, {name: name for name in register.COLUMNS} | {"subject_id": subject_header}
    )


def _write_to_bronze(lake: Lake, raw_rows: DataFrame, layout: FileLayout) -> None:
    new_rows = (
        lookup_join(raw_rows, lake.locate(raw_rows), "file_path", "left_anti")
        if lake.has("")
        else raw_rows
    )
    cleaned_rows = new_rows.select(
        "file_path", "row_no", *clean_columns(*layout.headers)
    )
    write_delimited(lake, cleaned_rows, layout.separator, list(layout.headers))


def land_proteins(lake: Lake, protein_rows: DataFrame) -> None:
    """Write one semicolon-delimited file per ``file_path``. Existing files are skipped, as bronze is the source of truth."""
    _write_to_bronze(lake, protein_rows, PROTEIN_FILE_LAYOUT)


def land_registers(lake: Lake, register_rows: DataFrame) -> None:
    """Write one tab-separated extract per ``file_path``, skipping existing files."""
    _write_to_bronze(lake, register_rows, get_register_layout())


def _find_raw_files(lake: Lake, paths: DataFrame | None, extension: str) -> DataFrame:
    """Locate the ``file_path`` values in ``paths``, defaulting to all bronze files with the given extension."""
    if paths is not None:
        return lake.locate(paths)
    return lake.list_files(BRONZE).filter(F.lower("file_path").endswith(extension))


def read_proteins(lake: Lake, paths: DataFrame | None = None) -> ReadResult:
    """Read the protein files at ``paths`` (default: all bronze ``.csv`` files) as raw string rows."""
    return read_delimited(
        lake, _find_raw_files(lake, paths, ".csv"), PROTEIN_FILE_LAYOUT
    )


def read_registers(
    lake: Lake, paths: DataFrame | None = None, subject_header: str = "subject_id"
) -> ReadResult:
    """Read the register extracts at ``paths`` (default: all bronze ``.tsv`` files) as raw string rows."""
    return read_delimited(
        lake, _find_raw_files(lake, paths, ".tsv"), get_register_layout(subject_header)
    )


def read_sheets(lake: Lake, paths: DataFrame | None = None) -> ReadResult:
    """Read the workbooks at ``paths`` (default: all bronze ``.xlsx`` files) as sheet rows."""
    rows = materialize(
        workbooks.parse_workbooks(lake.contents(_find_raw_files(lake, paths, ".xlsx")))
    )
    return ReadResult(
        rows.filter("error IS NULL").drop("error"),
        rows.select("file_path", "error").dropna(),
    )


def get_readable_rows(read_result: ReadResult) -> DataFrame:
    """Log a warning about unreadable files and return the rows that were read successfully."""
    log_findings(
        read_result.unreadable.withColumn("problem", F.lit(UNREADABLE)), "file_path"
    )
    return read_result.rows
