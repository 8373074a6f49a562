"""Ingest a file-based lake into the input tables for downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biotarn.functions.cells import clean, parse_as
from biotarn.functions.paths import SILVER
from biotarn.operators.columns import require_columns
from biotarn.plans.intake.landing import (
    read_proteins,
    read_registers,
    read_sheets,
    get_readable_rows,
)
from biotarn.runtime.scratch import materialize
from biotarn.sources.bulk import filter_bulk_files, read_pairs
from biotarn.sources.delimited import TAB
from biotarn.sources.lake import Lake
from biotarn.sources.settings import Settings
from biotarn.sources.tables import SCHEMAS


def read_subjects(
    spark: SparkSession, path: str, subject_header: str = "subject_id"
) -> DataFrame:
    """Read the tab-separated subject table and apply its schema, matching columns by header name."""
    schema = StructType.fromDDL(SCHEMAS["subjects"])
    raw_rows = spark.read.csv(path, sep=TAB, header=True, escape='"').withColumnRenamed(
        subject_header, "subject_id"
    )
    require_columns(raw_rows, schema.names, path)
    return raw_rows.select(
        *[
            parse_as(clean(field.name), field.dataType.simpleString()).alias(field.name)
            for field in schema
        ]
    )


def _read_text_files(lake: Lake, stored_files: DataFrame) -> DataFrame:
    return lake.contents(stored_files).select(
        "file_path", F.make_valid_utf8(F.expr("string(file_bytes)")).alias("file_text")
    )


def _read_bulk_lines(lake: Lake, stored_files: DataFrame) -> DataFrame:
    lines = read_pairs(lake, stored_files).select(
        "*", F.posexplode(F.array("action_line", "body")).alias("at", "line_text")
    )
    return lines.select(
        "file_path",
        (2 * F.col("pair_no") - 1 + F.col("at")).alias("line_no"),
        "line_text",
    ).dropna()


def _normalize_meta_path(target: Column) -> Column:
    return target.withField(
        "meta_file", F.regexp_replace(target["meta_file"], "^/*", "/")
    )


def read_lake(
    lake: Lake, settings_path: str, subjects_path: str, subject_header: str
) -> dict[str, DataFrame]:
    """Read the lake's settings, raw files, metadata files and pending bulk files, keyed by table name.

    ``subject_header`` names the subject id column in the subject table and the registers. Unreadable raw
    files are skipped with a warning, but unreadable settings or templates raise ``ValueError``.
    """
    spark = lake.spark
    files = materialize(lake.list_files())
    path = F.col("file_path")
    settings_files = spark.read.text(settings_path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    settings = Settings(
        _read_text_files(lake, files.filter(path.rlike(r"/mapping[^/]*\.json$"))).union(
            settings_files
        )
    )
    if unreadable_file := settings.unreadable().first():
        raise ValueError(
            f"cannot read the settings in {unreadable_file.file_path}: {unreadable_file.error}"
        )
    return {
        "manifest": settings.manifest().withColumn(
            "targets", F.transform("targets", _normalize_meta_path)
        ),
        "project_members": settings.members(),
        "mapping_rules": settings.rules(wildcards=True),
        "subjects": read_subjects(spark, subjects_path, subject_header),
        "register_rows": get_readable_rows(
            read_registers(lake, subject_header=subject_header)
        ),
        "protein_rows": get_readable_rows(read_proteins(lake)),
        "sheet_rows": get_readable_rows(read_sheets(lake)),
        "meta_files": _read_text_files(
            lake,
            files.filter(
                path.rlike(r"\.(ya?ml|toml)$") & ~path.startswith(f"/lake/{SILVER}/")
            ),
        ),
        "bulk_lines": _read_bulk_lines(lake, filter_bulk_files(files)),
    }
