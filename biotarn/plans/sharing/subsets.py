"""Build small, structure-preserving subsets of assay files for testing analyses.

A subset contains a few randomly selected study samples and all laboratory controls. It is
written to the same path in a separate lake and is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import clean
from biotarn.model import assays
from biotarn.model.manifest import (
    DEFAULT_SEED,
    METABOLON,
    OLINK,
    get_delivered_datasets,
)
from biotarn.operators.joins import lookup_join
from biotarn.operators.ranking import sample_per_group
from biotarn.operators.sheets import SHEET_KEY, get_header_columns, select_named_columns
from biotarn.plans.intake.landing import land_proteins, read_proteins
from biotarn.runtime.scratch import materialize
from biotarn.sources.lake import Lake
from biotarn.sources.versioned import VersionedTable

# The metabolites that a workbook subset keeps: five fully annotated, five partly annotated, five unnamed.
LISTED_ANALYTES = (
    "35",
    "50",
    "55",
    "62",
    "71",
    "100001987",
    "100001988",
    "100001989",
    "100001990",
    "100001992",
    "999926107",
    "999926108",
    "999926109",
    "999926111",
    "999926119",
)

_SHEETS_SCHEMA = """file_path string, sheet string, row_no bigint, cells array<string>,
    data_id string, is_drawn boolean, is_qc boolean"""


def _sample_per_dataset(
    datasets: DataFrame, study_samples: DataFrame, n: int
) -> DataFrame:
    salts = datasets.select(
        "file_path", F.coalesce("draw_salt", F.lit(DEFAULT_SEED)).alias("salt")
    )
    return sample_per_group(
        lookup_join(study_samples, salts, "file_path", "inner"),
        "file_path",
        "data_id",
        "salt",
        n,
    )


def _collect_sampled_ids(sampled_id: Column) -> Column:
    return F.sort_array(F.collect_set(sampled_id)).alias("drawn_ids")


def _build_subset_report(datasets: DataFrame, *count_tables: DataFrame) -> DataFrame:
    report = datasets.select("file_path")
    for counts in count_tables:
        report = report.join(counts, "file_path", "left")
    return (
        report.fillna(0)
        .withColumn("drawn_ids", F.coalesce("drawn_ids", F.array()))
        .withColumn("n_drawn", F.size("drawn_ids").cast("bigint"))
        .withColumnRenamed("file_path", "dataset_filename")
    )


def subset_protein_files(
    lake: Lake, manifest: DataFrame, protein_rows: DataFrame, n: int
) -> DataFrame:
    """Write a subset of each delivered protein file with ``n`` study samples, and return a per-file report."""
    datasets = materialize(get_delivered_datasets(manifest, OLINK, protein_rows))
    samples = assays.get_protein_study_samples(protein_rows)
    sampled_ids = (
        _sample_per_dataset(datasets, samples, n)
        .groupBy("file_path")
        .agg(_collect_sampled_ids(F.col("data_id")))
    )
    ids_by_dataset = materialize(
        datasets.select("file_path").join(sampled_ids, "file_path", "left")
    )
    rows = lookup_join(
        protein_rows.withColumn("sample_id", clean("sample_id")),
        ids_by_dataset,
        "file_path",
        "inner",
    )
    land_proteins(
        lake,
        rows.filter(
            assays.is_control() | F.array_contains("drawn_ids", F.col("sample_id"))
        ),
    )

    subset_stats = (
        read_proteins(lake, datasets)
        .rows.withColumn("sample_id", clean("sample_id"))
        .groupBy("file_path")
        .agg(
            _collect_sampled_ids(F.when(~assays.is_control(), F.col("sample_id"))),
            F.count_if(~assays.is_control()).alias("n_drawn_rows"),
            F.count_if(assays.is_control()).alias("n_control_rows"),
        )
    )
    study_counts = samples.groupBy("file_path").agg(F.count("*").alias("n_study"))
    return _build_subset_report(datasets, study_counts, subset_stats).select(
        "dataset_filename",
        "n_study",
        "n_drawn",
        "drawn_ids",
        "n_drawn_rows",
        "n_control_rows",
    )


def _subset_sheets(
    sheet_rows: DataFrame, selected_samples: DataFrame, analytes: Sequence[str]
) -> DataFrame:
    """Filter the five sheets to ``selected_samples`` and ``analytes``, keeping the header rows."""
    sample_sheets = (assays.SAMPLE_SHEET, *assays.MATRIX_SHEETS)
    sample_rows = select_named_columns(sheet_rows, sample_sheets, [assays.SAMPLE_NAME])
    annotation = select_named_columns(
        sheet_rows, [assays.ANNOTATION_SHEET], ["CHEM_ID"]
    )
    headers = sheet_rows.filter(
        (F.col("row_no") == 1)
        & F.col("sheet").isin(assays.ANNOTATION_SHEET, *sample_sheets)
    )
    rows = (
        lookup_join(
            sample_rows.withColumnRenamed("parent_sample_name", "data_id"),
            selected_samples,
            ["file_path", "data_id"],
            "inner",
        )
        .unionByName(
            annotation.filter(F.col("chem_id").isin(*analytes)).drop("chem_id"),
            allowMissingColumns=True,
        )
        .unionByName(headers, allowMissingColumns=True)
    )
    matrix_columns = (
        get_header_columns(
            sheet_rows.filter(F.col("sheet").isin(*assays.MATRIX_SHEETS))
        )
        .withColumn(
            "position",
            F.when(
                F.col("column_name").isin(assays.SAMPLE_NAME, *analytes),
                F.col("position"),
            ),
        )
        .groupBy(*SHEET_KEY)
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    selected_cells = F.transform("positions", lambda position: F.get("cells", position))
    return (
        lookup_join(rows, matrix_columns, SHEET_KEY)
        .withColumn("cells", F.coalesce(selected_cells, "cells"))
        .drop("positions")
    )


def _get_workbook_subsets_table(lake: Lake) -> VersionedTable:
    return VersionedTable(lake.spark, f"{lake.root}/workbook_subsets")


def read_workbook_subsets(lake: Lake) -> DataFrame:
    """Read the workbook subsets as sheet rows. Sample rows also include ``data_id``, ``is_drawn`` and ``is_qc``."""
    return _get_workbook_subsets_table(lake).read_all("sheets", _SHEETS_SCHEMA)


def subset_workbooks(
    lake: Lake,
    manifest: DataFrame,
    sheet_rows: DataFrame,
    n: int,
    analytes: Sequence[str] = LISTED_ANALYTES,
) -> DataFrame:
    """Write a subset table of each delivered workbook with ``n`` study samples, and return a per-workbook report."""
    datasets = materialize(get_delivered_datasets(manifest, METABOLON, sheet_rows))
    table = _get_workbook_subsets_table(lake)
    version = table.next_version()
    pending = datasets.join(
        read_workbook_subsets(lake).select("file_path").distinct(),
        "file_path",
        "left_anti",
    )
    samples = assays.get_workbook_samples(sheet_rows).filter(
        F.col("data_id").isNotNull()
    )
    sampled = _sample_per_dataset(pending, samples.filter("is_study"), n).withColumn(
        "is_study", F.lit(True)
    )
    selected_samples = (
        sampled.unionByName(samples.filter(~F.col("is_study")).drop("row_no"))
        .groupBy("file_path", "data_id")
        .agg(
            F.bool_or("is_study").alias("is_drawn"),
            F.bool_or(~F.col("is_study")).alias("is_qc"),
        )
    )
    subset_rows = lookup_join(
        _subset_sheets(sheet_rows, selected_samples, analytes),
        pending.select("file_path"),
        "file_path",
        "left_semi",
    )
    if not pending.isEmpty():
        table.commit(version, sheets=subset_rows)

    is_header = F.col("row_no") == 1
    is_annotation = F.col("sheet") == assays.ANNOTATION_SHEET
    is_matrix = F.col("sheet").isin(*assays.MATRIX_SHEETS)
    analyte_count = F.size(
        F.filter("cells", lambda cell: clean(cell) != assays.SAMPLE_NAME)
    )
    subset_stats = (
        read_workbook_subsets(lake)
        .groupBy("file_path")
        .agg(
            _collect_sampled_ids(F.when(F.col("is_drawn"), F.col("data_id"))),
            F.count_distinct(F.when(F.col("is_qc"), F.col("data_id"))).alias("n_qc"),
            F.count_if(~is_header & ~is_annotation).alias("n_sample_rows"),
            F.count_if(~is_header & is_annotation).alias("n_annotation_rows"),
            F.sum(F.when(is_header & is_matrix, analyte_count)).alias(
                "n_matrix_columns"
            ),
        )
    )
    return _build_subset_report(datasets, subset_stats).select(
        "dataset_filename",
        "drawn_ids",
        "n_drawn",
        "n_qc",
        "n_sample_rows",
        "n_annotation_rows",
        "n_matrix_columns",
    )
