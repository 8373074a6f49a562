"""Apply consent opt-outs and embargoes to data releases."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import parse_date
from biotarn.model import consent
from biotarn.model.assays import CASE
from biotarn.model.descriptors import EMBARGO, PLATFORM, get_latest_descriptors, field
from biotarn.model.indices import DATASET, EVENTS, SUBJECT, events
from biotarn.operators.joins import lookup_join
from biotarn.operators.search import Search, filter_matching, term
from biotarn.sources.merging import MergePolicy
from biotarn.sources.versioned import VersionedTable

CONSENT_MERGE_POLICY = MergePolicy(
    identity=("consent_id",),
    accepted=consent.form_counts,
    prepare=consent.counted_forms,
    key=(SUBJECT,),
    order=consent.PRECEDENCE,
    counter="n_forms",
)


def merge_consent_forms(
    table: VersionedTable, consents: DataFrame, num_batches: int = 1
) -> DataFrame:
    """Merge consent forms into the index of current decisions, batched by date received, and return the index."""
    CONSENT_MERGE_POLICY.backfill(
        table, consents, F.unix_date(F.col("received_at").cast("date")), num_batches
    )
    return table.read()


def exclude_opted_out_subjects(rows: DataFrame, consents: DataFrame) -> DataFrame:
    """Drop rows for subjects whose effective consent form is an opt-out. Subjects without a form are kept."""
    return lookup_join(
        rows, consent.get_opted_out_subjects(consents), SUBJECT, "left_anti"
    ).select(*rows.columns)


def get_releasable_events(index_docs: DataFrame, consents: DataFrame) -> DataFrame:
    """Return all event documents except those of opted-out subjects."""
    columns = [
        "doc_id",
        "index_name",
        "loaded_at",
        "body",
        SUBJECT,
        "event_type",
        "dataset_filename",
    ]
    return exclude_opted_out_subjects(
        events(index_docs, SUBJECT, "event_type", DATASET).select(*columns), consents
    )


def get_unembargoed_datasets(
    index_docs: DataFrame, as_of_date: datetime.date
) -> DataFrame:
    """Return the ``dataset_filename`` and ``platform`` of datasets not under embargo on ``as_of_date``.

    A dataset with an unparseable embargo date is treated as embargoed.
    """
    is_unembargoed = field(EMBARGO).isNull() | (
        parse_date(field(EMBARGO)) <= F.lit(as_of_date)
    )
    return (
        get_latest_descriptors(index_docs)
        .filter(is_unembargoed)
        .select("dataset_filename", field(PLATFORM).alias("platform"))
    )


def count_available_cases(
    index_docs: DataFrame, consents: DataFrame, as_of_date: datetime.date
) -> DataFrame:
    """Count the case samples releasable on ``as_of_date``, per platform and diagnosis."""
    search = Search(EVENTS, [term("case_control", CASE)])
    cases = filter_matching(
        index_docs, search, fields=[DATASET, SUBJECT, "icd_o", "data_id"]
    )
    eligible_cases = exclude_opted_out_subjects(
        cases.filter(F.col(SUBJECT).isNotNull()), consents
    )
    return (
        lookup_join(
            eligible_cases,
            get_unembargoed_datasets(index_docs, as_of_date),
            "dataset_filename",
            "inner",
        )
        .groupBy("platform", "icd_o")
        .agg(
            F.count_distinct("dataset_filename").alias("n_datasets"),
            F.count_distinct(SUBJECT).alias("n_subjects"),
            F.count_distinct("dataset_filename", "data_id").alias("n_samples"),
        )
    )
