"""Dataset membership, dataset overlap and cohort selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.model.indices import DATASET, SUBJECT, get_cohort_members, get_dated_events
from biotarn.operators.fields import with_fields
from biotarn.operators.ranking import top_n_rows
from biotarn.operators.search import (
    Search,
    filter_matching,
    term,
    with_match_flags,
    prefilter_documents,
)
from biotarn.operators.sets import count_intersection_sizes


def count_documents_per_dataset(index_docs: DataFrame) -> DataFrame:
    """Count documents and distinct indices per dataset."""
    return (
        with_fields(index_docs, DATASET)
        .filter(F.col("dataset_filename").isNotNull())
        .groupBy("dataset_filename")
        .agg(
            F.count("*").alias("doc_count"),
            F.count_distinct("index_name").alias("n_indices"),
        )
    )


def count_documents_per_member(index_docs: DataFrame) -> DataFrame:
    """Count documents for every subject in each dataset."""
    group_keys = ["dataset_filename", SUBJECT]
    member_docs = with_fields(index_docs, DATASET, SUBJECT).dropna(subset=group_keys)
    return member_docs.groupBy(*group_keys).agg(F.count("*").alias("doc_count"))


def get_top_subjects_by_document_count(
    index_docs: DataFrame, dataset: str, size: int
) -> DataFrame:
    """Return a dataset's top ``size`` subjects by document count, breaking ties by ascending subject ID."""
    documents = filter_matching(
        index_docs, Search(clauses=[term(DATASET, dataset)]), fields=[SUBJECT]
    )
    counts = (
        documents.filter(F.col(SUBJECT).isNotNull())
        .groupBy(SUBJECT)
        .agg(F.count("*").alias("doc_count"))
    )
    return top_n_rows(counts, [F.desc("doc_count"), SUBJECT], size, "bucket_rank")


def compute_pairwise_overlap(index_docs: DataFrame) -> DataFrame:
    """Compute subject counts, intersection size and Jaccard index for each pair of datasets that share a subject."""
    return count_intersection_sizes(get_cohort_members(index_docs)).select(
        F.col("set_id_a").alias("dataset_a"),
        F.col("set_id_b").alias("dataset_b"),
        F.col("size_a").alias("n_a"),
        F.col("size_b").alias("n_b"),
        F.col("shared").alias("n_shared"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def count_subjects_per_combination(index_docs: DataFrame) -> DataFrame:
    """Count subjects per exact combination of datasets, as needed for an UpSet plot.

    Memberships are deduplicated first, so each subject's collected array holds only its grouping key.
    """
    subject_datasets = (
        get_cohort_members(index_docs)
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("set_id")).alias("datasets"))
    )
    return subject_datasets.groupBy("datasets").agg(
        F.size("datasets").alias("n_datasets"), F.count("*").alias("n_subjects")
    )


def subjects_meeting(
    index_docs: DataFrame, required: Sequence[Search], excluded: Sequence[Search] = ()
) -> DataFrame:
    """Return subjects with a matching document for every required search and none for any excluded search.

    ``n_docs`` and ``n_datasets`` count only matches of the required searches. The criteria may be met in
    different indices; all are evaluated in a single pass, without a join.
    """
    searches = [*required, *excluded]
    matches_any_required = F.array_contains(F.slice("found_by", 1, len(required)), True)
    return (
        with_match_flags(
            prefilter_documents(index_docs, searches), searches, [SUBJECT, DATASET]
        )
        .filter(F.col(SUBJECT).isNotNull())
        .groupBy(SUBJECT)
        .agg(
            F.count_if(matches_any_required).alias("n_docs"),
            F.count_distinct(
                F.when(matches_any_required, F.col("dataset_filename"))
            ).alias("n_datasets"),
            F.array(
                *[F.bool_or(F.col("found_by")[i]) for i in range(len(searches))]
            ).alias("met"),
        )
        .filter(F.col("met") == F.lit([True] * len(required) + [False] * len(excluded)))
        .drop("met")
    )


def find_returning_subjects(index_docs: DataFrame) -> DataFrame:
    """Find subjects with events on more than one date. Events on the same date count once."""
    return (
        get_dated_events(index_docs)
        .select(SUBJECT, "event_date")
        .distinct()
        .groupBy(SUBJECT)
        .agg(
            F.count("*").alias("n_dates"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .filter(F.col("n_dates") > 1)
    )
