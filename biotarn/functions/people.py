"""Identifiers, labels and measurements for study participants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col

SUBJECT_ID_DIGITS = 7


def format_subject_id(individual: Column | str) -> Column:
    """Format a subject ID as ``p`` plus the number zero-padded to seven characters, never truncating it."""
    digits = quoted_col(individual).cast("string")
    return F.concat(
        F.lit("p"),
        F.lpad(digits, F.greatest(F.length(digits), F.lit(SUBJECT_ID_DIGITS)), "0"),
    )


def body_mass_index(weight_kg: Column | str, height_cm: Column | str) -> Column:
    """Compute BMI in kg/m^2, returning null if the height is zero."""
    return F.try_divide(quoted_col(weight_kg), F.pow(quoted_col(height_cm) / 100, 2))


def cyclic_label(position: Column | str, labels: Sequence[str]) -> Column:
    """Assign ``labels`` round-robin by 1-based position."""
    return F.get(
        F.lit(list(labels)),
        F.pmod(quoted_col(position) - 1, F.lit(len(labels))).cast("int"),
    )
