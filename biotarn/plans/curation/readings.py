"""Reshape metabolite and protein readings for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean, parse_number
from biotarn.model.assays import (
    ANNOTATION_SHEET,
    MATRIX_SHEETS,
    SAMPLE_NAME,
    get_linked_protein_samples,
    get_study_readings,
)
from biotarn.operators.joins import lookup_join
from biotarn.operators.sheets import (
    SHEET_KEY,
    get_data_rows,
    get_header_columns,
    select_named_columns,
)


def unpivot_metabolite_readings(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot the sample-by-metabolite matrices to one row per cell, with the metabolite name.

    Names are joined to the headers before unpivoting to avoid shuffling the long table.
    """
    chemical_names = (
        select_named_columns(
            sheet_rows, [ANNOTATION_SHEET], ["CHEM_ID", "CHEMICAL_NAME"]
        )
        .groupBy("file_path", "chem_id")
        .agg(F.min_by("chemical_name", "row_no").alias("chemical_name"))
    )
    matrices = sheet_rows.filter(F.col("sheet").isin(*MATRIX_SHEETS))
    is_sample_name = F.col("chem_id") == SAMPLE_NAME
    layouts = (
        get_header_columns(matrices)
        .withColumnRenamed("column_name", "chem_id")
        .join(chemical_names, ["file_path", "chem_id"], "left")
        .groupBy(*SHEET_KEY)
        .agg(
            F.max(F.when(is_sample_name, F.col("position"))).alias("name_position"),
            F.collect_list(
                F.when(
                    ~is_sample_name, F.struct("position", "chem_id", "chemical_name")
                )
            ).alias("header"),
        )
    )
    return (
        lookup_join(get_data_rows(matrices), layouts, SHEET_KEY, "inner")
        .withColumn("sample_name", clean(F.get("cells", "name_position")))
        .select(*SHEET_KEY, "row_no", "sample_name", "cells", F.inline("header"))
        .withColumn("reading", parse_number(clean(F.get("cells", "position"))))
        .select(
            *SHEET_KEY, "row_no", "chem_id", "sample_name", "reading", "chemical_name"
        )
    )


def build_protein_vectors(protein_rows: DataFrame) -> DataFrame:
    """Build one vector of readings per study sample, aligned to its file's sorted protein IDs.

    A rerun replaces earlier readings. Readings are deduplicated before they are collected, so
    array length is bounded by the file's panel size.
    """
    latest_readings = (
        get_study_readings(protein_rows)
        .filter(F.col("olink_id").isNotNull())
        .groupBy("file_path", "sample_id", "olink_id")
        .agg(F.max_by("npx", "row_no").alias("npx"))
    )
    panels = latest_readings.groupBy("file_path").agg(
        F.sort_array(F.collect_set("olink_id")).alias("olink_ids")
    )
    samples = latest_readings.groupBy("file_path", "sample_id").agg(
        F.collect_list(F.struct("olink_id", "npx")).alias("measured"),
        F.count("npx").cast("int").alias("n_readings"),
    )
    missing_readings = F.transform(
        F.array_except("olink_ids", "measured.olink_id"),
        lambda olink_id: F.struct(
            olink_id.alias("olink_id"), F.lit(None).cast("double").alias("npx")
        ),
    )
    readings = F.sort_array(F.concat("measured", missing_readings))["npx"]
    return lookup_join(samples, panels, "file_path").select(
        "file_path", "sample_id", "olink_ids", readings.alias("readings"), "n_readings"
    )


def link_protein_readings_to_subjects(
    manifest: DataFrame, project_members: DataFrame, protein_rows: DataFrame
) -> DataFrame:
    """Return project members' protein readings with subject ID, visit age and case/control label."""
    linked_samples = get_linked_protein_samples(manifest, project_members, protein_rows)
    readings = get_study_readings(protein_rows).withColumnRenamed(
        "sample_id", "data_id"
    )
    return lookup_join(
        readings, linked_samples, ["file_path", "data_id"], "inner"
    ).select(
        "file_path",
        "row_no",
        "subject_id",
        "vip_age",
        "case_control",
        "data_id",
        "olink_id",
        "npx",
    )
