"""Health register schema, missing-value codes and helpers for the subject table's visit columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, parse_as, parse_number
from biotarn.operators.columns import require_columns

# Schema of a register extract, in file order.
COLUMNS = {
    "subject_id": "string",
    "pat_code": "string",
    "sex": "string",
    "height": "double",
    "weight": "double",
    "bmi": "double",
    "delproj": "string",
    "pdatum": "date",
    "enk": "string",
    "fasta_enk": "string",
    "fasta_prov": "string",
    "q_date": "date",
    "midja": "double",
    "skol": "double",
    "skol_mo": "double",
    "hdl": "double",
    "ldl": "double",
    "stg": "double",
    "stg_mo": "double",
    "blods0": "double",
    "blods2": "double",
    "sambo": "int",
}
MEASURES = tuple(name for name, data_type in COLUMNS.items() if data_type == "double")

# Sentinel values that mark a missing reading in a measure column.
CODES = (8888, 9999)
SUB_COHORTS = ("VIP", "MO", "MA")
# Ages at which VIP subjects are invited to a visit, and their labels in sample sets.
WAVES = (40, 50, 60)
VISIT_AGES = {f"{age}yrs": age for age in WAVES}


def typed_rows(register_rows: DataFrame, names: Iterable[str] = COLUMNS) -> DataFrame:
    """Clean and cast the named columns, keeping ``file_path`` and ``row_no``. Unparseable values become null."""
    names = list(names)
    require_columns(register_rows, names, "the register")
    cleaned_df = register_rows.withColumns({name: clean(name) for name in names})
    return cleaned_df.select(
        "file_path",
        "row_no",
        *[parse_as(name, COLUMNS[name]).alias(name) for name in names],
    )


def reading(raw_col: Column | str) -> Column:
    """Parse a raw measure as a number, replacing missing-value codes with null."""
    number = parse_number(clean(raw_col))
    return F.when(~number.isin(*CODES), number)


def questionnaire_gap_days() -> Column:
    """Return the days from the sample date to the questionnaire date, negative if the questionnaire came first."""
    return F.datediff("q_date", "pdatum")


def waves() -> Column:
    """Pack a subject's visit columns into an array of ``(wave, visit_date, freezethaw, weight)`` structs."""
    return F.array(
        *[
            F.struct(
                F.lit(age).alias("wave"),
                F.col(f"vip{age}_date").alias("visit_date"),
                F.col(f"vip{age}_freezethaw").alias("freezethaw"),
                F.col(f"vip{age}_weight").alias("weight"),
            )
            for age in WAVES
        ]
    )


def measure_at_age(age_col: str, measure: str) -> Column:
    """Return the ``date``, ``freezethaw`` or ``weight`` for the visit labelled in ``age_col``, such as ``40yrs``."""
    visit_values = [
        F.when(F.col(age_col) == label, F.col(f"vip{age}_{measure}"))
        for label, age in VISIT_AGES.items()
    ]
    return F.coalesce(*visit_values)
