"""Index statistics and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.json_text import digest, parse_map
from biotarn.model.indices import (
    ANALYTES,
    DATASET,
    DESCRIPTORS,
    EVENTS,
    SUBJECT,
    VARIABLES,
    in_view,
    view,
)
from biotarn.model.manifest import datasets, get_target_indices
from biotarn.operators.columns import with_columns_once
from biotarn.operators.fields import with_fields
from biotarn.operators.joins import lookup_join, narrowed_if_cheap, with_membership_flag
from biotarn.runtime.scratch import materialize
from biotarn.sources.bulk import get_valid_pairs, filter_bulk_files


def compute_index_sizes(index_docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return size statistics for every index, including manifest indices that are still empty."""
    sizes = (
        with_fields(index_docs, DATASET)
        .groupBy("index_name")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("dataset_filename").alias("n_datasets"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        sizes.join(get_target_indices(manifest), "index_name", "full")
        .select(
            "index_name",
            F.col("n_targets").isNotNull().alias("in_manifest"),
            *sizes.columns[1:],
        )
        .fillna(0)
    )


def audit_links(
    index_docs: DataFrame, manifest: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Check referential integrity against the manifest and subjects, and count duplicates, per dataset path."""
    copies = F.col("copies")
    digest_counts = (
        with_fields(index_docs, DATASET, SUBJECT)
        .groupBy("dataset_filename", SUBJECT, "index_name", digest("body"))
        .agg(F.count("*").alias("copies"))
    )
    view_by_metric = {
        "n_descriptors": DESCRIPTORS,
        "n_events": EVENTS,
        "n_analytes": ANALYTES,
    }
    subject_counts = digest_counts.groupBy("dataset_filename", SUBJECT).agg(
        *[
            F.sum(F.when(in_view(pattern), copies).otherwise(0)).alias(name)
            for name, pattern in view_by_metric.items()
        ],
        F.sum(copies - 1).alias("n_extra_copies"),
    )
    has_subject = F.col(SUBJECT).isNotNull()
    totals = (
        with_membership_flag(subject_counts, subjects, SUBJECT, "is_known")
        .groupBy("dataset_filename")
        .agg(
            *[F.sum(name).alias(name) for name in view_by_metric],
            F.sum(F.when(has_subject, 0).otherwise(F.col("n_events"))).alias(
                "n_without_subject"
            ),
            F.count_if(
                has_subject & ~F.col("is_known") & (F.col("n_events") > 0)
            ).alias("n_unknown_subjects"),
            F.sum("n_extra_copies").alias("n_extra_copies"),
        )
    )
    manifest_paths = (
        datasets(manifest)
        .select(F.col("file_path").alias("dataset_filename"))
        .distinct()
    )
    return with_membership_flag(
        totals, manifest_paths, "dataset_filename", "in_manifest"
    ).select("dataset_filename", "in_manifest", *totals.columns[1:])


def preview_reload(bulk_lines: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Count the documents a reload would add, remove or keep, per index and dataset with pending documents.

    Documents are compared by their exact text, and duplicates are counted individually.
    """
    group_keys = ["index_name", "dataset_filename"]

    def hash_documents(documents: DataFrame, is_waiting: bool) -> DataFrame:
        docs_with_dataset = with_fields(documents, DATASET).filter(
            F.col("dataset_filename").isNotNull()
        )
        return docs_with_dataset.select(
            *group_keys,
            digest("body").alias("digest"),
            F.lit(is_waiting).alias("is_waiting"),
        )

    pending_digests = materialize(
        hash_documents(get_valid_pairs(filter_bulk_files(bulk_lines)), is_waiting=True)
    )
    stored_digests = hash_documents(
        narrowed_if_cheap(index_docs, pending_digests, "index_name"), is_waiting=False
    )
    digest_counts = (
        pending_digests.unionByName(stored_digests)
        .groupBy(*group_keys, "digest")
        .agg(
            F.count_if("is_waiting").alias("waiting"),
            F.count_if(~F.col("is_waiting")).alias("stored"),
        )
    )
    n_unchanged = F.least("waiting", "stored")
    return (
        digest_counts.groupBy(*group_keys)
        .agg(
            F.sum(n_unchanged).alias("n_unchanged"),
            F.sum(F.col("waiting") - n_unchanged).alias("n_added"),
            F.sum(F.col("stored") - n_unchanged).alias("n_removed"),
        )
        .filter(F.col("n_unchanged") + F.col("n_added") > 0)
    )


def compare_with_dictionaries(index_docs: DataFrame) -> DataFrame:
    """Report which event fields each dataset's data dictionary documents, and which of its variables are unused."""
    join_keys = ["dataset_filename", "variable_name"]
    variables = view(index_docs, VARIABLES, DATASET, "id", "aliases").select(
        "dataset_filename", "id", "aliases"
    )
    variables = materialize(variables.distinct())
    field_counts = materialize(
        with_columns_once(index_docs.filter(in_view(EVENTS)), fields=parse_map("body"))
        .withColumn("dataset_filename", F.col("fields")[DATASET])
        .transform(narrowed_if_cheap, variables, "dataset_filename")
        .select("dataset_filename", F.explode("fields").alias("variable_name", "value"))
        .groupBy(*join_keys)
        .agg(F.count("value").alias("n_filled"))
    )

    variable_names = variables.withColumn(
        "variable_name", F.explode(F.array("id", "aliases"))
    ).drop("aliases")
    name_lookup = variable_names.groupBy(*join_keys).agg(
        F.bool_or(F.col("variable_name").eqNullSafe(F.col("id"))).alias("is_id")
    )
    status = (
        F.when(F.col("is_id"), "documented")
        .when(~F.col("is_id"), "alias_only")
        .otherwise("undocumented")
    )
    event_fields = field_counts.filter(~F.col("variable_name").startswith("dataset."))
    field_coverage = (
        lookup_join(
            event_fields,
            variables.select("dataset_filename").distinct(),
            "dataset_filename",
            "left_semi",
        )
        .join(name_lookup, join_keys, "left")
        .select(*join_keys, status.alias("status"), "n_filled")
    )
    unused_variables = (
        lookup_join(
            variable_names.dropna(),
            field_counts.select("dataset_filename").distinct(),
            "dataset_filename",
            "left_semi",
        )
        .join(event_fields, join_keys, "left")
        .groupBy("dataset_filename", F.col("id").alias("variable_name"))
        .agg(F.count("n_filled").alias("n_filled"))
        .filter(F.col("n_filled") == 0)
        .withColumn("status", F.lit("unused"))
    )
    return field_coverage.unionByName(unused_variables)
