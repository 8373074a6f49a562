"""Reconcile delivered files against the manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions import paths
from biotarn.model import manifest as plan
from biotarn.model.assays import get_study_samples
from biotarn.sources.lake import Lake
from biotarn.sources.meta_files import file_format, parse_meta_files


def plan_files(manifest: DataFrame, project_members: DataFrame) -> DataFrame:
    """Return the expected file paths and the number of samples to order for each assay dataset."""

    def when_has_data_type(path: Column) -> Column:
        return F.when(F.col("data_type").isNotNull(), path)

    report_name = F.concat(F.lit("doc/"), paths.replace_extension("file_name", ".DOCX"))
    assays = plan.datasets(manifest).filter(F.col("dataset").isNotNull())
    return plan.with_sample_counts(assays, project_members).select(
        "project",
        "dataset",
        F.when(F.col("source").isin(*plan.VENDORS), F.col("source")).alias("vendor"),
        F.col("file_path").alias("bronze_path"),
        paths.lake_path(paths.BRONZE, report_name).alias("report_path"),
        when_has_data_type(plan.descriptor_path()).alias("descriptor_path"),
        when_has_data_type(plan.events_path()).alias("events_path"),
        when_has_data_type(plan.analytes_path()).alias("analytes_path"),
        "n_samples",
    )


def check_assay_files(
    manifest: DataFrame,
    project_members: DataFrame,
    protein_rows: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Check that each raw assay file is listed in the manifest and has the expected number of study samples.

    Samples are linked to subjects by position, so a single missing or extra sample mislabels
    all subsequent ones.
    """
    join_keys = ["file_path", "source"]
    files = (
        protein_rows.select("file_path", F.lit(plan.OLINK).alias("source"))
        .unionByName(
            sheet_rows.select("file_path", F.lit(plan.METABOLON).alias("source"))
        )
        .distinct()
    )
    actual_counts = (
        get_study_samples(protein_rows, sheet_rows)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_found"))
    )
    expected_counts = plan.with_sample_counts(
        plan.datasets(manifest), project_members
    ).select(
        "file_path",
        F.col("source").alias("listed_as"),
        F.col("n_samples").alias("n_expected"),
    )
    status = (
        F.when(F.col("n_expected").isNull(), "unlisted")
        .when(~F.col("listed_as").eqNullSafe(F.col("source")), "wrong_vendor")
        .when(F.col("n_found") < F.col("n_expected"), "short")
        .when(F.col("n_found") > F.col("n_expected"), "surplus")
        .otherwise("ok")
    )
    return (
        files.join(actual_counts, join_keys, "left")
        .fillna({"n_found": 0})
        .join(expected_counts, "file_path", "left")
        .select(
            "file_path",
            F.col("source").alias("vendor"),
            "n_found",
            "n_expected",
            status.alias("status"),
        )
    )


def check_meta_files(meta_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report the status of each metadata file: missing, unreadable, unused or ok."""
    target_counts = (
        plan.targets(manifest)
        .filter(F.col("meta_file").isNotNull())
        .groupBy(F.col("meta_file").alias("file_path"))
        .agg(F.count("*").alias("n_targets"))
    )
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("body").isNull(), "missing")
        .when(F.col("n_targets") == 0, "unused")
        .otherwise("ok")
    )
    return (
        parse_meta_files(meta_files)
        .join(target_counts, "file_path", "full")
        .fillna({"n_targets": 0})
        .select(
            "file_path",
            file_format().alias("file_format"),
            "n_targets",
            status.alias("status"),
            F.sort_array(F.json_object_keys("body")).alias("top_keys"),
        )
    )


def build_file_inventory(lake: Lake) -> DataFrame:
    """List every file under the lake root with its zone, project and dataset, flagging bulk files to load."""
    return (
        lake.list_files()
        .select("file_path")
        .distinct()
        .select(
            "file_path",
            paths.extract_zone("file_path").alias("zone"),
            paths.extract_project("file_path").alias("project"),
            paths.extract_dataset("file_path").alias("dataset"),
            paths.file_name("file_path").alias("file_name"),
            paths.is_bulk_file("file_path").alias("to_load"),
        )
    )
