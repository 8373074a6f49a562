"""Index classification by name pattern, and data views over the indexed documents."""

from __future__ import annotations

from collections.abc import Collection
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import parse_date
from biotarn.functions.text import matches_pattern
from biotarn.operators.columns import with_columns_once
from biotarn.operators.fields import with_fields

# Join keys shared across indices: the raw file that a document describes, and the subject.
DATASET = "dataset.filename"
SUBJECT = "subject_id"
# Holds the vendor in events, but the discipline in descriptors.
DATATYPE = "dataset.datatype"

DESCRIPTORS = "datasets"
EVENTS = "*events"
SAMPLE_EVENTS = "*--sample--events"
QUESTIONNAIRE_EVENTS = "*--questionnaire--events"
ANALYTES = "*--analytes"
VARIABLES = "*--vardict"

DATA_VIEWS = (
    EVENTS,
    SAMPLE_EVENTS,
    QUESTIONNAIRE_EVENTS,
    DESCRIPTORS,
    ANALYTES,
    VARIABLES,
)
KINDS = {
    "datasets": DESCRIPTORS,
    "events": EVENTS,
    "analytes": ANALYTES,
    "vardict": VARIABLES,
}
OTHER_KIND = "other"

# Values of event_type. A health check includes a blood draw, and its type is a single comma-separated string.
SAMPLE = "sample"
HEALTH_CHECK = "health,sample"
QUESTIONNAIRE = "questionnaire"

# Variable attributes in a data dictionary. The misspelling "verfified" matches the data stewards' template.
VARIABLE_ATTRIBUTES = (
    "id",
    "aliases",
    "class",
    "derivation",
    "embargo",
    "label",
    "method",
    "note",
    "unit",
    "validation",
    "verfified",
)


def in_view(pattern: str) -> Column:
    """Return whether ``index_name`` matches a data view's name pattern."""
    return matches_pattern("index_name", pattern)


def matching_views(patterns: tuple[str, ...]) -> Column:
    """Return an array of the patterns that match ``index_name``."""
    return F.array_compact(
        F.array(*[F.when(in_view(pattern), pattern) for pattern in patterns])
    )


def is_index_kind(kind: str) -> Column:
    """Return whether the row's index is of the given kind, as a predicate that supports pushdown."""
    return in_view(KINDS[kind]) if kind in KINDS else index_kind() == kind


def index_kind() -> Column:
    """Classify the row's index as ``datasets``, ``events``, ``analytes``, ``vardict`` or ``other``."""
    return F.coalesce(
        *[F.when(in_view(pattern), kind) for kind, pattern in KINDS.items()],
        F.lit(OTHER_KIND),
    )


def in_view_with_pruning(pattern: str, columns: Collection[str]) -> Column:
    """Like :func:`in_view`, with partition pruning on ``index_kind`` if it exists and the pattern determines it."""
    matching_kinds = [
        kind
        for kind, kind_pattern in KINDS.items()
        if fnmatchcase(pattern, kind_pattern)
    ]
    if matching_kinds and "index_kind" in columns:
        return in_view(pattern) & (F.col("index_kind") == matching_kinds[0])
    return in_view(pattern)


def view(docs_df: DataFrame, pattern: str, *fields: str) -> DataFrame:
    """Return the documents in a data view, with ``fields`` extracted as string columns."""
    return with_fields(
        docs_df.filter(in_view_with_pruning(pattern, docs_df.columns)), *fields
    )


def events(docs_df: DataFrame, *fields: str) -> DataFrame:
    """Return all sample, health and questionnaire events, with ``fields`` extracted as columns."""
    return view(docs_df, EVENTS, *fields)


def get_dated_events(docs_df: DataFrame, *fields: str) -> DataFrame:
    """Return events that have a ``subject_id`` and a valid ``event_date``, parsed as a date."""
    events_df = with_columns_once(
        events(docs_df, SUBJECT, "event_date", *fields),
        event_date=parse_date("event_date"),
    )
    return events_df.dropna(subset=[SUBJECT, "event_date"])


def get_cohort_members(docs_df: DataFrame, pattern: str = "*") -> DataFrame:
    """Return distinct dataset-subject pairs in the ``(set_id, member)`` schema that the set operators expect."""
    pairs_df = view(docs_df, pattern, DATASET, SUBJECT).select(
        F.col("dataset_filename").alias("set_id"), F.col(SUBJECT).alias("member")
    )
    return pairs_df.filter(
        F.col("set_id").isNotNull() & F.col("member").isNotNull()
    ).distinct()
