"""Parsing and serialization of JSON strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from biotarn.functions.cells import quoted_col

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a complete JSON string literal, so that patterns targeting numbers can skip over strings.
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _reject_trailing_content(text: Column | str) -> Column:
    """Return the text, or null if its first object has trailing content, which Spark's parsers silently ignore.

    There is no trailing content if the only closing brace is the last byte, as in a flat document. Any
    other text must parse as exactly one array element and still allow a second to be appended.
    """
    text = quoted_col(text)
    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")

    def array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return F.when(
        ~without_last_byte.contains("}")
        | ((array_length("]") == 1) & (array_length(",0]") == 2)),
        text,
    )


def parse_keys(text: Column | str, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys into a struct of strings. All are null if the text is not a JSON object."""
    schema = StructType([StructField(key, StringType()) for key in keys])
    return F.from_json(_reject_trailing_content(text), schema, _STANDARD_JSON)


def parse_map(text: Column | str) -> Column:
    """Parse all top-level keys into a map of strings, or return null if the text is not a JSON object."""
    return F.from_json(
        _reject_trailing_content(text), "map<string,string>", _STANDARD_JSON
    )


def parse_object(text: Column | str) -> Column:
    """Parse the text into a variant, preserving value types, or return null if it is not a JSON object."""
    return F.when(
        quoted_col(text).rlike(r"^\s*\{"),
        F.try_parse_json(_reject_trailing_content(text)),
    )


def preserve_whole_floats(text: Column | str) -> Column:
    """Append an exponent to JSON numbers like ``2.0`` so that variant parsing does not reduce them to ``2``."""
    whole_float_pattern = (
        rf'\G((?:{_STRING}|[^".]++|\.(?!0+[,}}\]])|(?<=[0-9]{{8}})\.)*+\.0+)'
    )
    return F.regexp_replace(quoted_col(text), whole_float_pattern, "$1e0")


def truncate_numbers(text: Column | str) -> Column:
    """Truncate digit runs in JSON numbers to 18 digits so that the variant type reflects the original notation."""
    text = quoted_col(text)
    truncated = F.regexp_replace(text, rf"({_STRING}|[0-9]{{18}})[0-9]*", "$1")
    return F.when(text.rlike("[0-9]{19}"), truncated).otherwise(text)


def is_object(text: Column | str) -> Column:
    """Check whether the entire text is a single JSON object."""
    options = _STANDARD_JSON | {"columnNameOfCorruptRecord": "malformed"}
    parsed = F.from_json(_reject_trailing_content(text), "malformed string", options)
    return parsed.eqNullSafe(F.struct(F.lit(None).cast("string").alias("malformed")))


def member(text: Column | str, *keys: str) -> Column:
    """Extract the value at the nested path ``keys`` as a string, or null if it is missing."""
    return reduce(lambda acc, key: parse_keys(acc, [key])[key], keys, quoted_col(text))


def digest(text: Column | str) -> Column:
    """Return a binary SHA-256 digest, used to compare documents without shuffling their full text."""
    return F.unhex(F.sha2(quoted_col(text), 256))


def encode_object(values: Mapping[str, Column]) -> Column:
    """Serialize columns to a JSON object with explicit nulls, keeping keys verbatim, including dots."""
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in values.items()]),
        {"ignoreNullFields": "false"},
    )


def encode_value(value: Column | str) -> Column:
    """Serialize a single value to JSON, encoding null as ``null``."""
    return F.regexp_extract(
        F.to_json(F.array(quoted_col(value))), r"(?s)^\[(.*)\]\z", 1
    )


def encode_number(text: Column | str) -> Column:
    """Convert a numeric string to valid JSON by stripping any plus sign and leading zeros, preserving precision."""
    return F.regexp_replace(quoted_col(text), r"^\+?(-?)0*(?=[0-9])", "$1")


def encode_member(key: Column, encoded_value: Column) -> Column:
    """Build a ``"key":value`` pair for :func:`join_members`, for keys or types that are only known at runtime."""
    return F.concat(
        encode_value(key), F.lit(":"), F.coalesce(encoded_value, F.lit("null"))
    )


def join_members(members: Column) -> Column:
    """Build a JSON object from an array of encoded members."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
