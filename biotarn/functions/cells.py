"""Cleaning and strict parsing of string cells from raw files.

Spark's casts are too permissive for validation (they accept "1d", "2020-1", "NaN" and padded text),
so each parser validates the format first. Invalid values become null instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "NA"

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted_col(name: Column | str) -> Column:
    """Reference a column by its exact name, quoting it so dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), func)[0]


def clean(cell: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings and ``NA`` to null."""
    trimmed = F.trim(quoted_col(cell))
    return F.when(~trimmed.isin("", MISSING), trimmed)


def clean_columns(*names: str) -> list[Column]:
    """Apply :func:`clean` to each column, preserving its name."""
    return [clean(name).alias(name) for name in names]


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows ``data_type``."""
    text = quoted_col(text)
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_number(text: Column | str) -> Column:
    """Parse a finite number with an optional exponent. The decimal separator must be a point, not a comma."""
    text = quoted_col(text)
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = quoted_col(text)
    return F.when(
        (F.octet_length(text) == 10) & text.rlike(DATE), text.try_cast("date")
    )


def add_days(start_date: Column | str, days: Column | str) -> Column:
    """Add ``days`` to a date, returning null if the resulting year is outside 1-9999."""
    shifted_date = F.date_add(quoted_col(start_date), quoted_col(days))
    return F.when(F.year(shifted_date).between(1, 9999), shifted_date)


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint``, ``double``, ``date`` or ``boolean``."""
    match data_type:
        case "string":
            return quoted_col(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_number(text)
        case "date":
            return parse_date(text)
        case "boolean":
            return F.when(
                quoted_col(text).isin("true", "false"), quoted_col(text) == "true"
            )
    raise ValueError(f"cells cannot be parsed as {data_type}")


def parse_rounded(text: Column | str, decimals: int) -> Column:
    """Parse a number and round half away from zero in decimal arithmetic, so 1.005 rounds to 1.01."""
    number = parse_number(text)
    return (
        F.when(F.abs(number) < 10.0 ** -(decimals + 1), 0.0)
        .when(
            F.abs(number) < 1e17,
            quoted_col(text).try_cast(f"decimal(38,{decimals})").cast("double"),
        )
        .otherwise(number)
    )


def infer_narrowest_type(text: Column | str) -> Column:
    """Aggregate a group to the first type that fits all its values: empty, long, double, date or string."""
    non_null_count = F.count(quoted_col(text))
    return (
        F.when(non_null_count == 0, "empty")
        .when(F.count(parse_integer(text, "bigint")) == non_null_count, "long")
        .when(F.count(parse_number(text)) == non_null_count, "double")
        .when(F.count(parse_date(text)) == non_null_count, "date")
        .otherwise("string")
    )
