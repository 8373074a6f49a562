"""Analytes: the metabolites and proteins measured in each assay dataset."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions import json_text
from biotarn.functions.cells import clean_columns, parse_number
from biotarn.model.assays import (
    ANNOTATION_HEADERS,
    ANNOTATION_SHEET,
    PROTEIN_HEADERS,
    PROTEIN_IDENTITY,
)
from biotarn.model.indices import DATASET
from biotarn.model.manifest import METABOLON, OLINK, analytes_path, filter_by_source
from biotarn.operators.joins import lookup_join
from biotarn.operators.sheets import select_named_columns
from biotarn.plans.curation.publishing import Publisher, TableProduct
from biotarn.runtime.scratch import materialize
from biotarn.sources.lake import Lake

_METABOLITE_HEADERS = {header.lower(): header for header in ANNOTATION_HEADERS} | {
    "dataset_filename": DATASET
}


def _flag_numeric_columns(rows: DataFrame) -> DataFrame:
    """Add an ``is_numeric`` array with one flag per column: whether all its non-null values in the dataset are numeric."""
    numeric_checks = [
        F.count(parse_number(name)) == F.count(name) for name in _METABOLITE_HEADERS
    ]
    numeric_flags = rows.groupBy("dataset_filename").agg(
        F.array(*numeric_checks).alias("is_numeric")
    )
    return lookup_join(rows, numeric_flags, "dataset_filename")


def _encode_typed_document(cells: Mapping[str, str]) -> Column:
    members = [
        json_text.encode_member(
            F.lit(header),
            F.when(F.col("is_numeric")[i], json_text.encode_number(name)).otherwise(
                json_text.encode_value(name)
            ),
        )
        for i, (name, header) in enumerate(cells.items())
    ]
    return json_text.join_members(F.array(*members))


METABOLITES = TableProduct(
    name="metabolites",
    kind="analytes",
    silver_path=analytes_path,
    headers=_METABOLITE_HEADERS,
    order=("row_no",),
    encode=_encode_typed_document,
    prepare=_flag_numeric_columns,
)
PROTEINS = TableProduct(
    name="proteins",
    kind="analytes",
    silver_path=analytes_path,
    headers={name: PROTEIN_HEADERS[name] for name in PROTEIN_IDENTITY}
    | {"dataset_filename": DATASET},
    order=("row_no",),
)


def _filter_to_datasets(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    matched_rows = lookup_join(
        rows, datasets.select("file_path"), "file_path", "left_semi"
    )
    return matched_rows.withColumnRenamed("file_path", "dataset_filename")


def metabolites(datasets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return all annotation sheet rows from the datasets' workbooks, with values as strings."""
    annotation = select_named_columns(
        sheet_rows, [ANNOTATION_SHEET], ANNOTATION_HEADERS
    )
    return _filter_to_datasets(annotation.drop("sheet", "cells"), datasets)


def proteins(datasets: DataFrame, protein_rows: DataFrame) -> DataFrame:
    """Return each dataset's distinct proteins, including controls, with the ``row_no`` of their first occurrence."""
    distinct_proteins = protein_rows.groupBy(
        "file_path", *clean_columns(*PROTEIN_IDENTITY)
    ).agg(F.min("row_no").alias("row_no"))
    return _filter_to_datasets(distinct_proteins, datasets)


def publish_metabolites(
    lake: Lake, manifest: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Write the annotation rows of every delivered workbook to silver and gold, and return them."""
    datasets = filter_by_source(manifest, METABOLON)
    rows = materialize(metabolites(datasets, sheet_rows))
    Publisher(lake).publish_rows(METABOLITES, datasets, rows)
    return rows


def publish_proteins(
    lake: Lake, manifest: DataFrame, protein_rows: DataFrame
) -> DataFrame:
    """Write the proteins of every delivered protein file to silver and gold, and return them."""
    datasets = filter_by_source(manifest, OLINK)
    rows = materialize(proteins(datasets, protein_rows))
    Publisher(lake).publish_rows(PROTEINS, datasets, rows)
    return rows.drop("row_no")
