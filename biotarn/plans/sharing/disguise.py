"""Generate realistic masked or synthetic copies of the register that describe no real visit."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions import draws
from biotarn.functions.cells import add_days
from biotarn.functions.people import body_mass_index
from biotarn.model import register
from biotarn.model.manifest import DEFAULT_SEED
from biotarn.operators.ordinals import with_position, with_sorted_position

# Sub-cohorts without fixed visit ages get random dates from these ranges: (start date, number of days).
VISIT_PERIODS = {
    "MO": (datetime.date(1805, 1, 1), 365),
    "MA": (datetime.date(1805, 1, 1), 1825),
}


def jitter_dates(
    register_rows: DataFrame, max_days: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift each visit by up to +/- ``max_days``, preserving the gap between its sample and questionnaire dates."""
    shift_days = draws.random_int(
        -max_days, max_days, F.lit(seed), "file_path", "row_no"
    )
    return (
        register.typed_rows(register_rows, ["pdatum", "q_date"])
        .select(
            "file_path",
            "row_no",
            F.col("pdatum").alias("old_pdatum"),
            register.questionnaire_gap_days().alias("gap_days"),
            shift_days.alias("shift_days"),
        )
        .withColumn("new_pdatum", add_days("old_pdatum", "shift_days"))
        .withColumn("new_q_date", add_days("new_pdatum", "gap_days"))
    )


def _build_visit_slots(subjects: DataFrame, seed: int) -> DataFrame:
    """Generate visit slots: one per subject and age for VIP, one per subject for MO, and one per woman for MA."""

    def build_slot(cohort: str, age: int, visit_date: Column) -> Column:
        weight = F.col(f"vip{age}_weight").alias("weight")
        return F.struct(
            F.lit(cohort).alias("delproj"),
            F.lit(age).alias("age"),
            visit_date.alias("pdatum"),
            weight,
        )

    slots = [build_slot("VIP", age, F.col(f"vip{age}_date")) for age in register.WAVES]
    for cohort, (start_date, n_days) in VISIT_PERIODS.items():
        offset = draws.random_int(
            0, n_days - 1, F.lit(seed), F.lit(cohort), "subject_id"
        )
        slots.append(build_slot(cohort, 50, F.date_add(F.lit(start_date), offset)))
    all_slots = subjects.select(
        "subject_id", "sex", "height", F.inline(F.array(*slots))
    )
    return all_slots.filter((F.col("delproj") != "MA") | (F.col("sex") == "f"))


def assemble_synthetic_register(
    subjects: DataFrame, register_rows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a synthetic register by joining measurement rows to visit slots by position within each sub-cohort.

    Subject id, sex, height, weight and visit date come from the slot. Each row keeps its other
    measurements and the gap between its two dates. Unmatched rows and slots are dropped.
    """
    slot_columns = ("subject_id", "sex", "height", "weight", "bmi")
    measurements = (
        register.typed_rows(
            register_rows,
            [name for name in register.COLUMNS if name not in slot_columns],
        )
        .filter(F.col("delproj").isin(*register.SUB_COHORTS))
        .withColumn("gap_days", register.questionnaire_gap_days())
        .drop("pdatum", "q_date")
    )
    slots = with_sorted_position(
        _build_visit_slots(subjects, seed), ["delproj"], ["subject_id", "age"], "slot"
    )
    return (
        with_position(measurements, ["delproj"], ["file_path", "row_no"], "slot")
        .join(slots, ["delproj", "slot"])
        .withColumns(
            {
                "bmi": body_mass_index("weight", "height"),
                "q_date": add_days("pdatum", "gap_days"),
            }
        )
        .select("slot", "gap_days", *register.COLUMNS)
    )


def to_raw_extract(synthetic_register: DataFrame, file_path: str) -> DataFrame:
    """Convert a synthetic register to the raw rows of a single file, numbered by sub-cohort and then slot."""
    cohort_no = F.array_position(F.lit(list(register.SUB_COHORTS)), F.col("delproj"))
    return synthetic_register.select(
        F.lit(file_path).alias("file_path"),
        (F.shiftleft(cohort_no, 48) + F.col("slot")).alias("row_no"),
        *[F.col(name).cast("string") for name in register.COLUMNS],
    )
