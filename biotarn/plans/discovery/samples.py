"""Blood sample usage: platform events, reuse across datasets and health check covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import parse_integer, parse_number
from biotarn.model.assays import CASE, CONTROL
from biotarn.model.descriptors import PLATFORM
from biotarn.model.indices import (
    DATASET,
    DESCRIPTORS,
    HEALTH_CHECK,
    SAMPLE,
    SUBJECT,
    get_dated_events,
    events,
)
from biotarn.operators.joins import join_nearest_day, lookup_join
from biotarn.operators.search import Search, filter_matching, term
from biotarn.runtime.scratch import materialize


def get_platform_events(
    index_docs: DataFrame, platform: str, *fields: str
) -> DataFrame:
    """Return events from datasets that have any descriptor matching the given analytics platform."""
    platform_descriptors = filter_matching(
        index_docs, Search(DESCRIPTORS, [term(PLATFORM, platform)]), fields=[DATASET]
    )
    platform_datasets = platform_descriptors.select("dataset_filename").distinct()
    return lookup_join(
        events(index_docs, DATASET, *fields),
        platform_datasets,
        "dataset_filename",
        "left_semi",
    )


def count_platform_events(index_docs: DataFrame, platform: str) -> DataFrame:
    """Count documents and datasets per subject, date and setting for the samples run on one platform."""
    platform_events = get_platform_events(
        index_docs, platform, SUBJECT, "event_date", "event_setting", "sample_setting"
    )
    return platform_events.groupBy(
        SUBJECT,
        "event_date",
        F.coalesce("event_setting", "sample_setting").alias("setting"),
    ).agg(
        F.count("*").alias("n_docs"),
        F.count_distinct("dataset_filename").alias("n_datasets"),
    )


def find_reused_samples(index_docs: DataFrame) -> DataFrame:
    """Find blood samples, keyed by subject and date, that were analysed in more than one dataset.

    Each row includes the vendors, the maximum freeze-thaw count, and whether the sample was
    labelled as both a case and a control.
    """
    dated_events = get_dated_events(
        index_docs,
        "event_type",
        DATASET,
        "dataset.datatype",
        "sample_freezethaw",
        "case_control",
    )
    sample_usage = (
        dated_events.filter(
            (F.col("event_type") == SAMPLE) & F.col("dataset_filename").isNotNull()
        )
        .groupBy(
            SUBJECT,
            "event_date",
            "dataset_filename",
            F.lower("dataset_datatype").alias("vendor"),
        )
        .agg(
            F.max(parse_integer("sample_freezethaw")).alias("freezethaw"),
            F.bool_or(F.col("case_control").eqNullSafe(CASE)).alias("as_case"),
            F.bool_or(F.col("case_control").eqNullSafe(CONTROL)).alias("as_control"),
        )
    )
    return (
        sample_usage.groupBy(SUBJECT, "event_date")
        .agg(
            F.count_distinct("dataset_filename").alias("n_datasets"),
            F.sort_array(F.collect_set("vendor")).alias("vendors"),
            F.max("freezethaw").alias("max_freezethaw"),
            (F.bool_or("as_case") & F.bool_or("as_control")).alias("label_conflict"),
        )
        .filter(F.col("n_datasets") > 1)
    )


def join_nearest_covariates(
    index_docs: DataFrame, measures: tuple[str, ...] = ("bmi", "blods0")
) -> DataFrame:
    """Enrich each sample event with ``measures`` from the subject's health check nearest in time."""
    visits = materialize(
        get_dated_events(index_docs, "event_type", *measures)
        .filter(F.col("event_type").isin(SAMPLE, HEALTH_CHECK))
        .select(
            "doc_id",
            SUBJECT,
            "event_date",
            "event_type",
            *[parse_number(name).alias(name) for name in measures],
        )
    )
    samples = visits.filter(F.col("event_type") == SAMPLE).select(
        "doc_id", SUBJECT, "event_date"
    )
    health_checks = visits.filter(F.col("event_type") == HEALTH_CHECK).drop(
        "event_type"
    )
    return join_nearest_day(
        samples, health_checks, SUBJECT, "event_date", tie_break="doc_id"
    ).select(
        "doc_id",
        SUBJECT,
        "event_date",
        F.col("nearest.doc_id").alias("health_doc_id"),
        F.datediff("nearest.event_date", "event_date").alias("gap_days"),
        *[f"nearest.{name}" for name in measures],
    )
