"""Raw assay files and the positional mapping from laboratory samples to subjects.

Laboratories never receive subject identities. Samples are shipped in the order of the project's
member list, one sample set at a time, so the n-th study sample in a file corresponds to the n-th
sample shipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, clean_columns, parse_number
from biotarn.functions.people import cyclic_label
from biotarn.model.manifest import (
    METABOLON,
    OLINK,
    get_delivered_datasets,
    rank_members,
    with_sample_counts,
)
from biotarn.operators.joins import lookup_join
from biotarn.operators.ordinals import with_position
from biotarn.operators.sheets import select_named_columns

# Column names of a long-format protein file, mapped to the vendor's headers.
PROTEIN_HEADERS = {
    "sample_id": "SampleID",
    "olink_id": "OlinkID",
    "uniprot": "UniProt",
    "assay": "Assay",
    "panel": "Panel",
    "plate_id": "PlateID",
    "qc_warning": "QC_Warning",
    "lod": "LOD",
    "npx": "NPX",
}
PROTEIN_IDENTITY = ("olink_id", "uniprot", "assay", "panel")
CONTROL_PREFIX = "CONTROL"

# Sheets and headers of a metabolite workbook.
ANNOTATION_SHEET = "Chemical Annotation"
SAMPLE_SHEET = "Sample Meta Data"
MATRIX_SHEETS = ("Peak Area Data", "Batch-normalized Data", "Batch-norm Imputed Data")
SAMPLE_NAME = "PARENT_SAMPLE_NAME"
STUDY_GROUP_MARKER = "Block"
ANNOTATION_HEADERS = (
    "CHEM_ID",
    "LIB_ID",
    "COMP_ID",
    "CHRO_LIB_ENTRY_ID",
    "SUPER_PATHWAY",
    "SUB_PATHWAY",
    "PATHWAY_SORTORDER",
    "TYPE",
    "INCHIKEY",
    "SMILES",
    "CHEMICAL_NAME",
    "PLOT_NAME",
    "CAS",
    "CHEMSPIDER",
    "HMDB",
    "KEGG",
    "PUBCHEM",
    "PLATFORM",
)

# Member lists alternate between a case and its matched control.
CASE, CONTROL = "case", "control"


def is_control() -> Column:
    """Return whether a cleaned protein row is a laboratory control, or null if ``sample_id`` is null."""
    return F.col("sample_id").startswith(CONTROL_PREFIX)


def get_study_readings(protein_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no``, ``sample_id``, ``olink_id`` and numeric ``npx`` for study sample rows."""
    cleaned_df = protein_df.select(
        "file_path", "row_no", *clean_columns("sample_id", "olink_id", "npx")
    )
    return cleaned_df.filter(~is_control()).withColumn("npx", parse_number("npx"))


def get_workbook_samples(sheets_df: DataFrame) -> DataFrame:
    """Parse the sample sheet into ``file_path``, ``row_no``, ``data_id`` and ``is_study`` (null if no group is set)."""
    return select_named_columns(
        sheets_df, [SAMPLE_SHEET], [SAMPLE_NAME, "GROUP_NAME"]
    ).select(
        "file_path",
        "row_no",
        F.col("parent_sample_name").alias("data_id"),
        F.col("group_name").contains(STUDY_GROUP_MARKER).alias("is_study"),
    )


def get_protein_study_samples(protein_df: DataFrame) -> DataFrame:
    """Return ``source``, ``file_path``, ``data_id`` and ``first_row_no`` for each distinct study sample."""
    return (
        protein_df.select("file_path", "row_no", clean("sample_id").alias("sample_id"))
        .filter(~is_control())
        .groupBy(
            F.lit(OLINK).alias("source"),
            "file_path",
            F.col("sample_id").alias("data_id"),
        )
        .agg(F.min("row_no").alias("first_row_no"))
    )


def get_workbook_study_samples(sheets_df: DataFrame) -> DataFrame:
    """Return workbook study samples with the same schema as :func:`get_protein_study_samples`.

    Each row represents a shipped tube, so rows with duplicate or missing names are kept.
    """
    samples_df = get_workbook_samples(sheets_df).filter("is_study")
    return samples_df.select(
        F.lit(METABOLON).alias("source"),
        "file_path",
        "data_id",
        F.col("row_no").alias("first_row_no"),
    )


def get_study_samples(protein_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Return the union of the Olink and Metabolon study samples."""
    return get_protein_study_samples(protein_df).unionByName(
        get_workbook_study_samples(sheets_df)
    )


def number_samples(samples_df: DataFrame) -> DataFrame:
    """Add ``sample_no``, the 1-based position of each study sample within its file."""
    return with_position(
        samples_df, ["source", "file_path"], ["first_row_no"], "sample_no"
    )


def link_samples(
    datasets_df: DataFrame, members_df: DataFrame, samples_df: DataFrame
) -> DataFrame:
    """Return one row per dataset, sample set and member, with the ``data_id`` of the sample at that position.

    ``data_id`` is null for positions past the end of the file. Samples beyond the last set are dropped.
    """
    sample_sets_df = (
        with_sample_counts(datasets_df, members_df)
        .select("*", F.posexplode("sample_sets").alias("sets_before", "sample_set"))
        .select(
            "source",
            "file_path",
            "project",
            "data_type",
            "sample_set.vip_age",
            "sample_set.add_freeze_thaw",
            (F.col("sets_before") + 1).alias("set_no"),
            (F.col("sets_before") * F.col("n_members")).alias("samples_before"),
        )
    )
    shipped_df = lookup_join(
        rank_members(members_df), sample_sets_df, "project", "inner"
    ).withColumns(
        {
            "sample_no": F.col("samples_before") + F.col("member_pos"),
            "case_control": cyclic_label("member_pos", [CASE, CONTROL]),
        }
    )
    return shipped_df.join(
        number_samples(samples_df), ["source", "file_path", "sample_no"], "left"
    )


def get_linked_protein_samples(
    manifest_df: DataFrame, members_df: DataFrame, protein_df: DataFrame
) -> DataFrame:
    """Return the study samples in delivered protein files that map to a project member."""
    delivered_df = get_delivered_datasets(manifest_df, OLINK, protein_df)
    linked_df = link_samples(
        delivered_df, members_df, get_protein_study_samples(protein_df)
    )
    return linked_df.filter(F.col("data_id").isNotNull()).select(
        "file_path", "data_id", "subject_id", "vip_age", "case_control"
    )
