"""Curation queries over a directory of tables. ``output`` is the target lake root (default: a new shared directory)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.functions.paths import BRONZE
from biotarn.model.assays import number_samples, get_study_samples
from biotarn.model.manifest import OLINK, filter_by_source
from biotarn.plans.curation import (
    analytes,
    build,
    meta_documents,
    readings,
    register_events,
    sample_events,
    subjects,
)
from biotarn.plans.curation.publishing import Publisher
from biotarn.plans.intake.landing import (
    read_proteins,
    read_registers,
    get_readable_rows,
)
from biotarn.runtime.scratch import materialize, new_output_path
from biotarn.sources.lake import Lake
from biotarn.sources.tables import read_table, read_tables


def _get_lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake(spark, output or new_output_path(spark, "lake"))


def build_lake(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build silver and gold for every delivered dataset, and count the documents written."""
    manifest = read_table(spark, data_dir, "manifest")
    raw = build.RawData.read(spark, data_dir)
    return build.build(_get_lake(spark, output), manifest, raw).drop(
        "gold_file", "rebuilt"
    )


def update_lake(spark: SparkSession, data_dir: str, *, lake: str) -> DataFrame:
    """Rebuild the datasets under a lake root whose inputs have changed, and return document metrics per target."""
    return build.update(
        Lake(spark, lake),
        read_table(spark, data_dir, "manifest"),
        build.RawData.read(spark, data_dir),
    )


def build_from_files(
    spark: SparkSession, data_dir: str, *, lake: str, subject_header: str = "subject_id"
) -> DataFrame:
    """Build or update silver and gold directly from the bronze files under a lake root, and list the documents."""
    data_lake = Lake(spark, lake)
    manifest = read_table(spark, data_dir, "manifest")
    built_targets = build.build(
        data_lake,
        manifest,
        build.RawData.from_bronze(data_lake, manifest, data_dir, subject_header),
    )
    return build.list_documents(data_lake, built_targets)


def publish_register(
    spark: SparkSession,
    lake_root: str,
    *,
    project: str,
    subject_header: str = "subject_id",
) -> DataFrame:
    """Publish the health and questionnaire events from one project's bronze extracts, without a manifest."""
    lake = Lake(spark, lake_root)
    extracts = lake.list_files(f"{BRONZE}/{project}").filter(
        F.lower("file_path").endswith(".tsv")
    )
    rows = get_readable_rows(read_registers(lake, extracts, subject_header))
    health_events = register_events.publish_health_events(lake, rows, project)
    questionnaire_events = register_events.publish_questionnaire_events(
        lake, rows, project
    )
    return health_events.unionByName(questionnaire_events, allowMissingColumns=True)


def publish_proteins(spark: SparkSession, data_dir: str, *, lake: str) -> DataFrame:
    """Publish the distinct proteins from the manifest's semicolon-delimited Olink files under a lake root."""
    data_lake = Lake(spark, lake)
    manifest = read_table(spark, data_dir, "manifest")
    return analytes.publish_proteins(
        data_lake,
        manifest,
        get_readable_rows(read_proteins(data_lake, filter_by_source(manifest, OLINK))),
    )


def assay_sample_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the sample events of the delivered assay datasets."""
    manifest, members, subject_rows, protein_rows, sheet_rows = read_tables(
        spark,
        data_dir,
        "manifest",
        "project_members",
        "subjects",
        "protein_rows",
        "sheet_rows",
    )
    datasets = materialize(
        sample_events.get_delivered_assays(manifest, protein_rows, sheet_rows)
    )
    events = materialize(
        sample_events.sample_events(
            datasets, members, subject_rows, protein_rows, sheet_rows
        )
    )
    publisher = Publisher(_get_lake(spark, output))
    publisher.report("data_types", sample_events.find_unknown_data_types(manifest))
    publisher.publish_rows(sample_events.SAMPLE_EVENTS, datasets, events)
    return events


def metabolite_analytes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the chemical annotation of the delivered metabolite workbooks."""
    return analytes.publish_metabolites(
        _get_lake(spark, output),
        *read_tables(spark, data_dir, "manifest", "sheet_rows"),
    )


def _publish_meta(
    spark: SparkSession, data_dir: str, output: str | None, prepare: Callable
) -> DataFrame:
    publisher = Publisher(_get_lake(spark, output))
    prepared = prepare(
        publisher, *read_tables(spark, data_dir, "manifest", "meta_files")
    )
    publisher.publish(prepared.output)
    return prepared.documents


def descriptor_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every dataset's descriptor as a search document, and list its values."""
    return meta_documents.explode_descriptor_values(
        _publish_meta(spark, data_dir, output, meta_documents.descriptors)
    )


def vardict_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every variable dictionary as search documents, one per variable and alias."""
    return meta_documents.build_variable_table(
        _publish_meta(spark, data_dir, output, meta_documents.dictionaries)
    )


def study_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study samples of every raw assay file, numbered in file order."""
    samples = number_samples(
        get_study_samples(*read_tables(spark, data_dir, "protein_rows", "sheet_rows"))
    )
    return samples.select(
        F.col("source").alias("vendor"),
        "file_path",
        "sample_no",
        "data_id",
        "first_row_no",
    )


def unpivot_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the subject table to one row per subject and visit age."""
    return subjects.unpivot_subject_waves(read_table(spark, data_dir, "subjects"))


def lookup_member_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's members in list order, with their sex and date of birth."""
    members, subject_rows = read_tables(spark, data_dir, "project_members", "subjects")
    return subjects.join_member_attributes(members, subject_rows, "sex", "birth_date")


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every register visit with the subject's height and weight at age 50."""
    return subjects.join_visits_to_baseline(
        *read_tables(spark, data_dir, "register_rows", "subjects")
    )


def first_cohort_rows(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return the first ``size`` rows of each sub-cohort in the register."""
    return subjects.get_first_visits(read_table(spark, data_dir, "register_rows"), size)


def metabolite_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all metabolite matrices into one annotated long-format table."""
    return readings.unpivot_metabolite_readings(
        read_table(spark, data_dir, "sheet_rows")
    )


def protein_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape every protein file to one row per study sample."""
    return readings.build_protein_vectors(read_table(spark, data_dir, "protein_rows"))


def subject_protein_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protein readings by subject and visit age."""
    manifest, members, protein_rows = read_tables(
        spark, data_dir, "manifest", "project_members", "protein_rows"
    )
    return readings.link_protein_readings_to_subjects(manifest, members, protein_rows)
