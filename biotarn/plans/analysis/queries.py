"""Analysis queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotarn.plans.analysis import case_scores, groups, sketches, waist
from biotarn.runtime.scratch import new_output_path
from biotarn.sources.store import read_documents
from biotarn.sources.tables import read_table, read_tables
from biotarn.sources.versioned import VersionedTable


def analyte_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metabolite ids that refer to the same compound."""
    return groups.group_compounds(read_documents(spark, data_dir))


def variable_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variable names using the aliases in all data dictionaries."""
    return groups.group_variable_names(read_documents(spark, data_dir))


def dataset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets by cohort similarity."""
    return groups.group_datasets(read_documents(spark, data_dir))


def approx_subject_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct subjects per data type and year from stored, incrementally updated sketches."""
    table = VersionedTable(spark, output or new_output_path(spark, "subject-sketches"))
    sketches.update_subject_sketches(table, read_documents(spark, data_dir))
    return sketches.estimate_subjects(table)


def approx_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of study subjects shared by each pair of subject terms."""
    return sketches.estimate_term_overlap(read_documents(spark, data_dir))


def approx_measurement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each register measure per sub-cohort."""
    return sketches.describe_measures(read_table(spark, data_dir, "register_rows"))


def estimate_waist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate waist circumference per visit, holding the subject's own measurements out of training."""
    return waist.estimate_waists(read_table(spark, data_dir, "register_rows"))


def case_control_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each protein sample is to be a case, holding the subject's own label out of training."""
    return case_scores.score_samples(
        *read_tables(spark, data_dir, "manifest", "project_members", "protein_rows")
    )
