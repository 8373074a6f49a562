"""Schemas and I/O for the lake's Parquet tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biotarn.operators.columns import require_columns
from biotarn.runtime.filesystem import publishing
from biotarn.runtime.session import apply_defaults, run_concurrently

SCHEMAS = {
    "subjects": """
        subject_id string, birth_date date, sex string, height double,
        vip40_date date, vip40_freezethaw int, vip40_weight double,
        vip50_date date, vip50_freezethaw int, vip50_weight double,
        vip60_date date, vip60_freezethaw int, vip60_weight double""",
    "register_rows": """
        file_path string, row_no bigint, subject_id string, pat_code string, sex string,
        height string, weight string, bmi string, delproj string, pdatum string, enk string,
        fasta_enk string, fasta_prov string, q_date string, midja string, skol string,
        skol_mo string, hdl string, ldl string, stg string, stg_mo string, blods0 string,
        blods2 string, sambo string""",
    "manifest": """
        project string, dataset string, data_type string, file_name string, draw_salt int,
        sample_sets array<struct<set_name: string, vip_age: string, add_freeze_thaw: int>>,
        targets array<struct<
            kind: string, index_file: string, index_id: string, mapping_template: string, meta_file: string>>""",
    "project_members": "project string, member_no bigint, individual bigint",
    "protein_rows": """
        file_path string, row_no bigint, sample_id string, olink_id string, uniprot string,
        assay string, panel string, plate_id string, qc_warning string, lod string, npx string""",
    "sheet_rows": "file_path string, sheet string, row_no bigint, cells array<string>",
    "workbook_files": "file_path string, file_bytes binary",
    "meta_files": "file_path string, file_text string",
    "settings_files": "file_path string, file_text string",
    "mapping_rules": "mapping_template string, rule_no int, match_type string, path_regex string, field_type string",
    "bulk_lines": "file_path string, line_no bigint, line_text string",
    "index_docs": "doc_id bigint, index_name string, loaded_at timestamp_ntz, body string",
    "consents": """
        consent_id bigint, subject_id string, decision string, decided_at timestamp_ntz, received_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise an error instead of being filled with nulls."""
    apply_defaults(spark)
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, schema.names, f"table {name}")
    return df.to(schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order of ``names``."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write tables concurrently to a new ``folder``, which is published once all writes complete."""
    with publishing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, table_path(staging_dir, name))
                for name, df in tables.items()
            ],
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new ``path`` and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)
