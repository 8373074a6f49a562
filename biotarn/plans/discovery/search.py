"""Exact-match, full-text, wildcard and fuzzy search over indexed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions import text
from biotarn.model import descriptors
from biotarn.model.indices import (
    DATASET,
    DESCRIPTORS,
    SUBJECT,
    VARIABLES,
    in_view,
    view,
)
from biotarn.operators.columns import with_columns_once
from biotarn.operators.fields import column_name, with_fields
from biotarn.operators.ranking import top_n_rows
from biotarn.operators.search import Search, fuzzy, filter_matching, may_contain, prefix
from biotarn.runtime.scratch import materialize

VARIABLE_NAME_FIELDS = ("aliases", "id", "label")


def get_first_page(index_docs: DataFrame, search: Search, size: int) -> DataFrame:
    """Return the first ``size`` hits ordered by index and document ID, each with the exact total hit count.

    Hits are counted per index first, so building the page rescans at most ``size`` indices.
    """
    hits = filter_matching(index_docs, search).select("index_name", "doc_id", "body")
    hit_counts = materialize(hits.groupBy("index_name").count())
    first_indices = [
        row.index_name for row in hit_counts.orderBy("index_name").take(size)
    ]
    page = top_n_rows(
        hits.filter(F.col("index_name").isin(first_indices)),
        ["index_name", "doc_id"],
        size,
        "hit_no",
    )
    total_hits = hit_counts.agg(F.sum("count")).scalar()
    return page.select(
        "hit_no", "index_name", "doc_id", "body", total_hits.alias("total_hits")
    )


def search_paths(index_docs: DataFrame, query: str) -> DataFrame:
    """Find datasets whose path contains any query token, with their document and subject counts.

    Documents are aggregated first, so each path is tokenized once rather than once per document.
    """
    dataset_sizes = (
        with_fields(index_docs, DATASET, SUBJECT)
        .groupBy("dataset_filename")
        .agg(
            F.count("*").alias("doc_count"),
            F.count_distinct(SUBJECT).alias("n_subjects"),
        )
    )
    scored_datasets = with_columns_once(
        dataset_sizes,
        n_tokens=F.array_size(
            F.array_distinct(text.find_token_matches("dataset_filename", query))
        ),
    )
    return scored_datasets.filter(F.col("n_tokens") > 0).select(
        "dataset_filename", "n_tokens", "doc_count", "n_subjects"
    )


def search_abstracts(index_docs: DataFrame, query: str) -> DataFrame:
    """Find publications whose abstract contains any query token, across all descriptor versions."""
    publications = descriptors.with_field_map(
        index_docs.filter(in_view(DESCRIPTORS))
    ).select(
        "doc_id",
        descriptors.field(DATASET).alias("dataset_filename"),
        F.explode(descriptors.numbered_fields(descriptors.PUBLICATION_KEYS)).alias(
            "publication", "details"
        ),
    )
    parsed_publications = with_fields(publications, "pmid", "abstract", text="details")
    return (
        with_columns_once(
            parsed_publications, hits=text.find_token_matches("abstract", query)
        )
        .filter(F.array_size("hits") > 0)
        .select(
            "doc_id",
            "publication",
            "pmid",
            "dataset_filename",
            F.sort_array(F.array_distinct("hits")).alias("matched"),
            F.array_size("hits").alias("n_hits"),
        )
    )


def search_variables(index_docs: DataFrame, query: str) -> DataFrame:
    """Find variables whose name, label or aliases contain any query token, and list the matching fields."""
    matched_fields = [
        F.when(F.bool_or(text.contains_any_token(name, query)), name)
        for name in VARIABLE_NAME_FIELDS
    ]
    return (
        view(index_docs, VARIABLES, DATASET, *VARIABLE_NAME_FIELDS)
        .filter(text.contains_any_token(F.concat_ws(" ", *VARIABLE_NAME_FIELDS), query))
        .groupBy("index_name", "dataset_filename", F.col("id").alias("variable_id"))
        .agg(F.array_compact(F.array(*matched_fields)).alias("matched_fields"))
    )


def search_first_investigators(index_docs: DataFrame, name: str) -> DataFrame:
    """Find descriptors by fuzzy match on the first investigator's name, and include the edit distance."""
    field = f"{descriptors.FIRST_INVESTIGATOR}.name"
    hits = filter_matching(
        index_docs, Search(clauses=[fuzzy(field, name)]), fields=[DATASET, field]
    )
    investigators = hits.select(
        "doc_id", "dataset_filename", F.col(column_name(field)).alias("pi_name")
    )
    return investigators.withColumn(
        "edits", text.bounded_edit_distance("pi_name", name)
    )


def _get_wildcard_prefix(wildcard: str) -> str:
    if not wildcard.endswith("*"):
        raise ValueError(f"a wildcard search must end in *, but is {wildcard!r}")
    return wildcard[:-1]


def _format_wildcard_hits(hits: DataFrame, wildcard: str) -> DataFrame:
    return hits.select(
        F.lit(wildcard).alias("search_text"), "doc_id", "index_name", "dataset_filename"
    )


def search_path_wildcard(index_docs: DataFrame, wildcard: str) -> DataFrame:
    """Find documents whose full dataset path (a keyword field) starts with the prefix before the trailing ``*``."""
    search = Search(clauses=[prefix(DATASET, _get_wildcard_prefix(wildcard))])
    return _format_wildcard_hits(
        filter_matching(index_docs, search, fields=[DATASET]), wildcard
    )


def search_abstract_wildcard(index_docs: DataFrame, wildcard: str) -> DataFrame:
    """Find documents where any token in an abstract starts with the prefix before the trailing ``*``."""
    abstracts = descriptors.numbered_values(descriptors.PUBLICATION_KEYS, "abstract")
    hits = (
        descriptors.with_field_map(
            index_docs.filter(may_contain(descriptors.PUBLICATIONS))
        )
        .filter(
            F.exists(
                abstracts,
                lambda abstract: text.has_token_prefix(
                    abstract, _get_wildcard_prefix(wildcard)
                ),
            )
        )
        .withColumn("dataset_filename", descriptors.field(DATASET))
    )
    return _format_wildcard_hits(hits, wildcard)
