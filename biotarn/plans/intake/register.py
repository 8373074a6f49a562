"""Validate the raw register extract and merge its corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, parse_as
from biotarn.model import register
from biotarn.operators.columns import require_columns
from biotarn.operators.joins import lookup_join, with_membership_flag
from biotarn.runtime.scratch import materialize
from biotarn.sources.merging import MergePolicy
from biotarn.sources.tables import write_tables
from biotarn.sources.versioned import VersionedTable

REQUIRED_CELLS = ("subject_id", "pat_code", "pdatum")

# A correction appears as a later row in the extract and fully replaces the visit's earlier row.
VISIT_MERGE_POLICY = MergePolicy(
    identity=("file_path", "row_no"),
    accepted=lambda: clean("pat_code").isNotNull(),
    prepare=register.typed_rows,
    key=("file_path", "pat_code"),
    order=("row_no",),
    counter="n_versions",
)


def _cell_error_type(name: str) -> Column:
    cell = F.col(f"_{name}")
    error_type = F.when(
        cell.isNull(), F.lit("missing" if name in REQUIRED_CELLS else None)
    )
    if name == "subject_id":
        return error_type.when(~F.col("_is_known"), "unknown_subject")
    if name == "pat_code":
        return error_type.when(
            F.col("row_no") > F.col("_first_row_no"), "repeated_code"
        )
    return error_type.when(
        parse_as(cell, register.COLUMNS[name]).isNull(), "unparsable"
    )


def _cell_error(name: str) -> Column:
    error_type = F.col(f"_problem_{name}")
    error = F.struct(
        F.lit(name).alias("column_name"),
        error_type.alias("problem"),
        F.col(name).alias("raw_value"),
    )
    return F.when(error_type.isNotNull(), error)


def with_validation_errors(register_rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add a ``faults`` array with the ``column_name``, ``problem`` and ``raw_value`` of each invalid cell."""
    require_columns(register_rows, register.COLUMNS, "the register")
    columns_to_check = [
        name
        for name, data_type in register.COLUMNS.items()
        if name in REQUIRED_CELLS or data_type != "string"
    ]
    rows = register_rows.withColumns(
        {f"_{name}": clean(name) for name in columns_to_check}
    )
    duplicate_codes = (
        rows.groupBy("file_path", "_pat_code")
        .agg(F.min("row_no").alias("_first_row_no"), F.count("*").alias("_versions"))
        .filter(F.col("_versions") > 1)
    )
    rows = with_membership_flag(
        rows,
        subjects.withColumnRenamed("subject_id", "_subject_id"),
        "_subject_id",
        "_is_known",
    )
    error_columns = {
        f"_problem_{name}": _cell_error_type(name) for name in columns_to_check
    }
    validated = lookup_join(
        rows, duplicate_codes, ["file_path", "_pat_code"]
    ).withColumns(error_columns)
    return validated.select(
        *register_rows.columns,
        F.array_compact(F.array(*map(_cell_error, columns_to_check))).alias("faults"),
    )


def split_by_validity(
    register_rows: DataFrame, subjects: DataFrame, output_dir: str
) -> DataFrame:
    """Write typed valid rows to the ``valid`` table and raw invalid rows to ``quarantine``; return the errors."""
    validated = materialize(with_validation_errors(register_rows, subjects))
    is_valid = F.size("faults") == 0
    tables = {
        "valid": register.typed_rows(validated.filter(is_valid)),
        "quarantine": validated.filter(~is_valid),
    }
    write_tables(register_rows.sparkSession, output_dir, tables)
    return validated.select("file_path", "row_no", F.inline("faults"))


def merge_updates(
    table: VersionedTable, register_rows: DataFrame, batches: int = 1
) -> DataFrame:
    """Upsert raw rows into the visits table and return it. Idempotent: already processed rows have no effect."""
    VISIT_MERGE_POLICY.backfill(table, register_rows, F.col("row_no"), batches)
    visits = table.read()
    leading_columns = ["file_path", "pat_code", "row_no", "n_versions"]
    return visits.select(
        *leading_columns,
        *[name for name in register.COLUMNS if name not in leading_columns],
    )
