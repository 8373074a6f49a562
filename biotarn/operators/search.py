"""Filter documents by conditions on their fields.

Fields are addressed by dotted paths, such as ``dataset.filename`` or ``PI.1.name``. The ``.keyword``
suffix, which search servers use for exact matching, is accepted but ignored, since each clause
defines its own comparison. To derive it from the mappings instead, see ``plans.discovery.mapped``.
A document that lacks the field never matches.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions import text
from biotarn.functions.json_text import member
from biotarn.model.indices import in_view_with_pruning
from biotarn.operators.fields import column_name, extracted, with_fields


def split_field_path(field: str) -> list[str]:
    """Split a field path into JSON keys. Documents are flat except for numbered keys, which hold objects."""
    name = field.removesuffix(".keyword")
    nested_match = re.fullmatch(r"(.+?\.[0-9]+)\.(.+)", name)
    return [nested_match[1], *nested_match[2].split(".")] if nested_match else [name]


def may_contain(substring: str) -> Column:
    """Build a prefilter on the unparsed body that is false only if no key or string contains ``substring``.

    JSON strings appear verbatim unless escaped, so bodies containing a backslash always pass.
    """
    return F.col("body").contains(substring) | F.col("body").contains("\\")


@dataclass(frozen=True)
class Clause:
    """A predicate on one field's text. ``needle`` is a substring that any matching value must contain."""

    field: str
    test: Callable[[Column], Column]
    needle: str | None = None

    def worth_parsing(self, columns: Collection[str]) -> Column:
        """Build a prefilter from the field's extracted column, falling back to the raw body.

        Numbers, arrays and objects can be serialized in several ways, so if the needle could be
        the start of one, the body is searched for the key instead.
        """
        key, *nested_keys = split_field_path(self.field)
        if extracted(key) in columns:
            return self.test(member(extracted(key), *nested_keys))
        can_use_needle = self.needle and not re.match(r"[-0-9\[{]", self.needle)
        return may_contain(self.needle if can_use_needle else key)


def term(field: str, value: str) -> Clause:
    """Match values exactly equal to ``value``."""
    return Clause(field, lambda column: column == value, needle=value)


def case_insensitive_term(field: str, value: str) -> Clause:
    """Match values equal to ``value`` after lowercasing both."""
    return Clause(field, lambda column: F.lower(column) == F.lower(F.lit(value)))


def prefix(field: str, start: str) -> Clause:
    """Match values that start with ``start`` (case-sensitive)."""
    return Clause(field, lambda column: column.startswith(start), needle=start)


def any_word(field: str, query: str) -> Clause:
    """Match values that share a token with ``query``."""
    return Clause(field, lambda column: text.contains_any_token(column, query))


def word_prefix(field: str, start: str) -> Clause:
    """Match values containing a token that starts with ``start``."""
    return Clause(field, lambda column: text.has_token_prefix(column, start))


def fuzzy(field: str, query: str) -> Clause:
    """Match whole values within a small edit distance of ``query``."""
    return Clause(
        field, lambda column: text.bounded_edit_distance(column, query).isNotNull()
    )


def split_conditions(conditions: Sequence[str]) -> list[tuple[str, str]]:
    """Split CLI-style ``field=text`` conditions into ``(field, text)`` pairs."""
    if malformed := [condition for condition in conditions if "=" not in condition]:
        raise ValueError(
            f"conditions are written as field=text, unlike {', '.join(malformed)}"
        )
    return [condition.partition("=")[::2] for condition in conditions]


def parse_clauses(
    clause_factory: Callable[[str, str], Clause], conditions: Sequence[str]
) -> list[Clause]:
    """Parse ``field=text`` conditions into clauses using ``clause_factory``."""
    return [
        clause_factory(field, value) for field, value in split_conditions(conditions)
    ]


@dataclass(frozen=True)
class Search:
    """An index name pattern and clauses that must all match. With no clauses, only the pattern applies."""

    indices: str = "*"
    clauses: Sequence[Clause] = ()

    def worth_parsing(self, columns: Collection[str]) -> Column:
        """Build a prefilter that rules out documents using ``columns``, without parsing the body."""
        in_scope = in_view_with_pruning(self.indices, columns)
        return reduce(
            operator.and_,
            [clause.worth_parsing(columns) for clause in self.clauses],
            in_scope,
        )


def with_match_flags(
    documents: DataFrame, searches: Sequence[Search], fields: Sequence[str] = ()
) -> DataFrame:
    """Add ``fields`` as string columns and ``found_by``, an array with one match flag per search."""
    clause_fields = [clause.field for search in searches for clause in search.clauses]
    key_aliases = {
        split_field_path(field)[0]: f"_field_{i}"
        for i, field in enumerate([*fields, *clause_fields])
    }

    def get_value(field: str) -> Column:
        key, *nested_keys = split_field_path(field)
        return member(key_aliases[key], *nested_keys)

    def matches(search: Search) -> Column:
        predicates = [clause.test(get_value(clause.field)) for clause in search.clauses]
        return reduce(
            operator.and_,
            predicates,
            text.matches_pattern("index_name", search.indices),
        ).eqNullSafe(True)

    field_columns = [get_value(field).alias(column_name(field)) for field in fields]
    parsed = with_fields(documents, *key_aliases, names=list(key_aliases.values()))
    return parsed.select(
        *documents.columns,
        *field_columns,
        F.array(*map(matches, searches)).alias("found_by"),
    )


def _matches_any(searches: Sequence[Search]) -> Column:
    return reduce(
        operator.or_, [F.col("found_by")[i] for i in range(len(searches))], F.lit(False)
    )


def prefilter_documents(documents: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Drop documents that cannot match any search, using predicates that are pushed down to the scan."""
    prefilters = [search.worth_parsing(documents.columns) for search in searches]
    return documents.filter(reduce(operator.or_, prefilters, F.lit(False)))


def filter_matching(
    documents: DataFrame, *searches: Search, fields: Sequence[str] = ()
) -> DataFrame:
    """Return documents that match any of the searches, with ``fields`` added as string columns."""
    flagged = with_match_flags(
        prefilter_documents(documents, searches), searches, fields
    )
    return flagged.filter(_matches_any(searches)).drop("found_by")


def exclude_matching(documents: DataFrame, *searches: Search) -> DataFrame:
    """Return documents that match none of the searches."""
    return (
        with_match_flags(documents, searches)
        .filter(~_matches_any(searches))
        .drop("found_by")
    )
