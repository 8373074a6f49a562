"""Token, wildcard and fuzzy matching for names and free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col

TOKEN = r"[\p{L}\p{N}_]+"


def tokens(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of letters, digits and underscores, preserving order."""
    return F.regexp_extract_all(F.lower(quoted_col(text)), F.lit(TOKEN), 0)


def contains_any_token(text: Column | str, query: str) -> Column:
    """Check whether the text and the query share at least one whole token."""
    return F.arrays_overlap(tokens(text), tokens(F.lit(query)))


def find_token_matches(text: Column | str, query: str) -> Column:
    """Return every occurrence of a query token in the text."""
    return F.filter(
        tokens(text), lambda token: F.array_contains(tokens(F.lit(query)), token)
    )


def has_token_prefix(text: Column | str, prefix: str) -> Column:
    """Check whether any token in the text starts with ``prefix``, ignoring case."""
    return F.exists(
        tokens(text), lambda token: token.startswith(F.lower(F.lit(prefix)))
    )


def matches_pattern(name: Column | str, pattern: str) -> Column:
    """Check whether the entire name matches a pattern whose only wildcard is ``*`` (any text).

    Uses ``LIKE`` so that Spark can push the predicate down to the Parquet scan.
    """
    return quoted_col(name).like(
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    )


def max_edit_distance(query: str) -> int:
    """Return the edit distance allowed in a fuzzy search: 0 up to two characters, 1 up to five, otherwise 2."""
    return 0 if len(query) <= 2 else 1 if len(query) <= 5 else 2


def _transpositions(text: str) -> set[str]:
    return {
        text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)
    }


def bounded_edit_distance(value: Column | str, query: str) -> Column:
    """Return the Damerau-Levenshtein distance to the query, or null if it exceeds :func:`max_edit_distance`.

    An edit is an insertion, deletion, substitution or adjacent transposition. Spark's ``levenshtein``
    does not support transpositions, but the query is a constant and at most two edits are allowed, so
    its transpositions can be precomputed. The few remaining variants (a second transposition, or one
    across a deleted character) are enumerated explicitly.
    """
    value, max_edits = quoted_col(value), max_edit_distance(query)
    transposed_once = sorted(_transpositions(query))
    transposed_twice = {
        twice for once in transposed_once for twice in _transpositions(once)
    }
    transposed_after_deletion = {
        query[:i] + query[i + 2] + query[i] + query[i + 3 :]
        for i in range(len(query) - 2)
    }

    levenshtein_distance = F.levenshtein(value, F.lit(query))
    distance = F.least(
        levenshtein_distance,
        F.when(value.isin(sorted(transposed_twice | transposed_after_deletion)), 2),
        *[F.levenshtein(value, F.lit(variant)) + 1 for variant in transposed_once],
    )
    is_candidate = (F.abs(F.length(value) - len(query)) <= max_edits) & (
        levenshtein_distance <= 2 * max_edits
    )
    return F.when(is_candidate & (distance <= max_edits), distance)
