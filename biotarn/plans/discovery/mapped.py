"""Search fields by exact value or by token, according to each index's stored mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.text import contains_any_token
from biotarn.model.indices import SUBJECT
from biotarn.operators.fields import (
    CONTAINER_TYPES,
    explode_nested_values,
    filter_possibly_nested,
    filter_flat,
    explode_top_level_values,
    with_fields,
)
from biotarn.operators.joins import lookup_join
from biotarn.operators.search import may_contain
from biotarn.sources.store import IndexStore

EXACT_SUFFIX = ".keyword"

_DOCUMENT_COLUMNS = ["index_name", "doc_id", SUBJECT]


def _explode_field_values(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode documents into one row per requested ``field`` or array element, with its ``value`` as a string."""
    may_contain_field = F.array_contains(
        F.array(*[may_contain(field.rpartition(".")[2]) for field in fields]), True
    )
    value_columns = [f"_value_{i}" for i in range(len(fields))]
    flat_docs = with_fields(
        with_fields(filter_flat(documents).filter(may_contain_field), SUBJECT),
        *fields,
        names=value_columns,
    )
    field_entries = F.explode(
        F.map_from_arrays(F.lit(list(fields)), F.array(*value_columns))
    )

    nested_docs = with_fields(
        filter_possibly_nested(documents).filter(may_contain_field), SUBJECT
    )
    leaves = explode_top_level_values(nested_docs, _DOCUMENT_COLUMNS).unionByName(
        explode_nested_values(nested_docs, _DOCUMENT_COLUMNS), allowMissingColumns=True
    )
    leaves = leaves.filter(
        F.col("field").isin(*fields) & ~F.col("value_type").isin(*CONTAINER_TYPES)
    )
    return leaves.select(
        *_DOCUMENT_COLUMNS, "field", F.col("value").cast("string")
    ).union(flat_docs.select(*_DOCUMENT_COLUMNS, field_entries))


def search_with_mappings(
    store: IndexStore, searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count matching documents and subjects per index for each ``(field, text)`` search, numbered from 1.

    A ``keyword`` field must equal the text; a ``text`` or ``text+keyword`` field must share a token with it.
    The ``.keyword`` suffix requires an exact match and never matches a plain ``text`` field. Fields of
    other types never match, so identical documents may match in one index and not in another.
    """
    field_type, match_exprs = F.col("field_type"), []
    for search_no, (field, text) in enumerate(searches, 1):
        if field.endswith(EXACT_SUFFIX):
            is_match = field_type.isin("keyword", "text+keyword") & (
                F.col("value") == text
            )
        else:
            is_token_match = field_type.isin(
                "text", "text+keyword"
            ) & contains_any_token("value", text)
            is_match = F.when(
                field_type == "keyword", F.col("value") == text
            ).otherwise(is_token_match)
        match_exprs.append(
            F.when(
                (F.col("field") == field.removesuffix(EXACT_SUFFIX)) & is_match,
                search_no,
            )
        )

    fields = sorted({field.removesuffix(EXACT_SUFFIX) for field, _ in searches})
    mappings = (
        store.mappings()
        .filter(F.col("field").isin(*fields))
        .select("index_name", "field", "field_type")
    )
    field_values = lookup_join(
        _explode_field_values(store.documents(), fields).dropna(subset="value"),
        mappings,
        ["index_name", "field"],
        "inner",
    )
    hits = field_values.select(
        F.explode(F.array_compact(F.array(*match_exprs))).alias("search_no"),
        "field_type",
        *_DOCUMENT_COLUMNS,
    )
    return (
        hits.distinct()
        .groupBy("search_no", "index_name", "field_type")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct(SUBJECT).alias("n_subjects"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )
