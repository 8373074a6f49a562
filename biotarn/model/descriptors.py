"""Indexed dataset descriptors, which are flattened one level and use numbered keys for lists.

The number of investigators, approvals, publications and terms varies between descriptors, so
each descriptor is parsed into the map column ``fields`` and its keys are matched by regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.json_text import member, parse_map
from biotarn.model.indices import DATASET, DESCRIPTORS, view
from biotarn.operators.columns import with_columns_once
from biotarn.operators.ranking import latest_per_key

# Descriptor keys. The misspelling "publicaitons" matches the data stewards' template.
PLATFORM = "dataset.analytics_platform"
EMBARGO = "dataset.embargo"
SOLE_INVESTIGATOR = "PI.name"
FIRST_INVESTIGATOR = "PI.1"
INVESTIGATOR_KEYS = r"^PI\.[0-9]+\z"
APPROVAL_KEYS = r"^ethics\.[0-9]+\z"
PUBLICATIONS = "publicaitons"
PUBLICATION_KEYS = rf"^{PUBLICATIONS}\.[0-9]+\z"
TERM_KEYS = r"^subject_terms([0-9]*)\z"


def with_field_map(docs_df: DataFrame) -> DataFrame:
    """Add ``fields``, a map from each top-level key in ``body`` to its value as a string."""
    return with_columns_once(docs_df, fields=parse_map("body"))


def get_latest_descriptors(docs_df: DataFrame) -> DataFrame:
    """Return each ``dataset_filename`` with the ``fields`` of its most recently loaded descriptor."""
    descriptors_df = view(docs_df, DESCRIPTORS, DATASET).filter(
        F.col("dataset_filename").isNotNull()
    )
    latest_df = latest_per_key(
        descriptors_df.select("dataset_filename", "doc_id", "body"),
        ["dataset_filename"],
        ["doc_id"],
    )
    return with_field_map(latest_df).select("dataset_filename", "fields")


def field(key: str) -> Column:
    """Return the value of a top-level key as a string."""
    return F.col("fields")[key]


def numbered_fields(key_pattern: str) -> Column:
    """Filter ``fields`` to the entries whose keys match ``key_pattern``."""
    return F.map_filter("fields", lambda key, _: key.rlike(key_pattern))


def numbered_values(key_pattern: str, attribute: str) -> Column:
    """Return the non-null values of ``attribute`` across numbered objects, such as all approval dates."""
    return F.array_compact(
        F.transform(
            F.map_values(numbered_fields(key_pattern)),
            lambda item: member(item, attribute),
        )
    )


def subject_terms() -> Column:
    """Return the non-null terms ordered by numeric key suffix, with the unnumbered key first."""

    def to_sort_struct(entry: Column) -> Column:
        key_suffix = F.regexp_extract(entry["key"], TERM_KEYS, 1).try_cast(
            "decimal(38,0)"
        )
        return F.struct(
            key_suffix.alias("number"),
            entry["key"].alias("key"),
            entry["value"].alias("term"),
        )

    return F.array_compact(
        F.sort_array(
            F.transform(F.map_entries(numbered_fields(TERM_KEYS)), to_sort_struct)
        )["term"]
    )


def investigator_names() -> Column:
    """Return the distinct names of all principal investigators."""
    names = F.array_append(
        numbered_values(INVESTIGATOR_KEYS, "name"), field(SOLE_INVESTIGATOR)
    )
    return F.array_distinct(F.array_compact(names))


def get_dataset_terms(docs_df: DataFrame) -> DataFrame:
    """Return distinct ``(dataset_filename, term)`` rows from the latest descriptors."""
    terms = F.explode(F.array_distinct(subject_terms()))
    return get_latest_descriptors(docs_df).select(
        "dataset_filename", terms.alias("term")
    )
