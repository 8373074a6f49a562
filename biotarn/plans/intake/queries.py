"""Intake jobs that run on a directory of tables. ``output`` is the output path and defaults to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.functions.cells import clean_columns
from biotarn.model.assays import PROTEIN_HEADERS
from biotarn.plans.intake import (
    deliveries,
    ingest,
    landing,
    manifest_checks,
    register,
    workbooks,
)
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import new_output_path
from biotarn.sources.lake import Lake
from biotarn.sources.settings import Settings, as_records
from biotarn.sources.tables import read_table, read_tables, table_path, write_tables
from biotarn.sources.versioned import VersionedTable


def ingest_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: str,
    settings: str,
    subjects: str,
    subject_header: str = "subject_id",
) -> DataFrame:
    """Ingest a lake's files, settings and subject table into a new directory of tables, and return its datasets."""
    write_tables(
        spark,
        data_dir,
        ingest.read_lake(Lake(spark, lake), settings, subjects, subject_header),
    )
    return read_table(spark, data_dir, "manifest").select(
        "project", "dataset", "data_type", "file_name"
    )


def read_lake_settings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write settings and mapping templates as manifest, member and rule tables, and return their records."""
    settings = Settings(read_table(spark, data_dir, "settings_files"))
    output_dir = output or new_output_path(spark, "settings")
    tables = {
        "manifest": settings.manifest(),
        "project_members": settings.members(),
        "mapping_rules": settings.rules(),
    }
    write_tables(spark, output_dir, tables)
    log_findings(
        settings.unreadable().withColumn("problem", F.lit("unreadable settings files")),
        "file_path",
    )
    written_tables = [
        spark.read.schema(df.schema).parquet(table_path(output_dir, name))
        for name, df in tables.items()
    ]
    return as_records(*written_tables, settings.unreadable())


def list_lake_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """List every file under a lake root with its zone, project and dataset, flagging bulk files to load."""
    return deliveries.build_file_inventory(Lake(spark, lake_root))


def land_protein_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Land protein deliveries in bronze without overwriting existing files, and read them back."""
    lake = Lake(spark, output or new_output_path(spark, "lake"))
    protein_rows = read_table(spark, data_dir, "protein_rows")
    landing.land_proteins(lake, protein_rows)
    landed_rows = landing.read_proteins(lake, protein_rows).rows
    return landed_rows.select(
        "file_path", F.col("row_no").alias("row_pos"), *clean_columns(*PROTEIN_HEADERS)
    )


def unpack_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Unpack new XLSX deliveries into one table of cells."""
    table = VersionedTable(spark, output or new_output_path(spark, "workbook-cells"))
    return workbooks.unpack_new_workbooks(
        read_table(spark, data_dir, "workbook_files"), table
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in every workbook sheet."""
    return workbooks.infer_types(read_table(spark, data_dir, "sheet_rows"))


def validate_register(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid register rows to a typed table, quarantine the rest, and return the cell-level errors."""
    register_rows, subjects = read_tables(spark, data_dir, "register_rows", "subjects")
    return register.split_by_validity(
        register_rows, subjects, output or new_output_path(spark, "checked-register")
    )


def merge_register_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert register rows into a typed table that holds the latest version of each visit."""
    table = VersionedTable(spark, output or new_output_path(spark, "visits"))
    return register.merge_updates(
        table, read_table(spark, data_dir, "register_rows"), batches
    )


def manifest_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected file paths and the number of samples to order for each assay dataset."""
    return deliveries.plan_files(
        *read_tables(spark, data_dir, "manifest", "project_members")
    )


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown vendors, ages and templates, incomplete or conflicting targets, and assays without subjects."""
    return manifest_checks.check_manifest(
        *read_tables(spark, data_dir, "manifest", "project_members", "mapping_rules")
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw assay file is listed in the manifest and has the expected number of samples."""
    return deliveries.check_assay_files(
        *read_tables(
            spark, data_dir, "manifest", "project_members", "protein_rows", "sheet_rows"
        )
    )


def validate_meta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which descriptors and dictionaries are missing, unreadable or unused."""
    return deliveries.check_meta_files(
        *read_tables(spark, data_dir, "meta_files", "manifest")
    )
