"""Sharing jobs that run on a directory of tables. ``output`` is the output path and defaults to a new shared directory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from biotarn.functions.paths import BRONZE
from biotarn.model.manifest import DEFAULT_SEED
from biotarn.plans.intake.landing import land_registers
from biotarn.plans.sharing import disguise, releases, subsets
from biotarn.runtime.scratch import materialize, new_output_path
from biotarn.sources.lake import Lake
from biotarn.sources.store import read_documents
from biotarn.sources.tables import read_table, read_tables, write_table
from biotarn.sources.versioned import VersionedTable

SHAREABLE_REGISTER = f"/lake/{BRONZE}/shareable_register/extract.tsv"


def consent_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge consent forms into a table of each subject's current consent status."""
    table = VersionedTable(spark, output or new_output_path(spark, "consent-index"))
    return releases.merge_consent_forms(
        table, read_table(spark, data_dir, "consents"), batches
    )


def exclude_opt_outs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a release of all events, excluding subjects who have opted out, and list the released events."""
    released_events = releases.get_releasable_events(
        read_documents(spark, data_dir), read_table(spark, data_dir, "consents")
    )
    return write_table(
        released_events, output or new_output_path(spark, "released-events")
    ).drop("loaded_at", "body")


def available_case_samples(
    spark: SparkSession, data_dir: str, *, day: str = "2025-01-01"
) -> DataFrame:
    """Count the case samples that can be released as of ``day``, per platform and diagnosis."""
    index_docs = read_documents(spark, data_dir)
    consents = read_table(spark, data_dir, "consents")
    return releases.count_available_cases(
        index_docs, consents, datetime.date.fromisoformat(day)
    )


def subset_long_assay(
    spark: SparkSession, data_dir: str, *, output: str | None = None, size: int = 20
) -> DataFrame:
    """Subset each delivered protein file to a few study samples and its controls."""
    lake = Lake(spark, output or new_output_path(spark, "subsets"))
    return subsets.subset_protein_files(
        lake, *read_tables(spark, data_dir, "manifest", "protein_rows"), size
    )


def subset_wide_assay(
    spark: SparkSession, data_dir: str, *, output: str | None = None, size: int = 20
) -> DataFrame:
    """Subset each delivered workbook to a few study samples, its controls and fifteen metabolites."""
    lake = Lake(spark, output or new_output_path(spark, "subsets"))
    return subsets.subset_workbooks(
        lake, *read_tables(spark, data_dir, "manifest", "sheet_rows"), size
    )


def jitter_visit_dates(
    spark: SparkSession, data_dir: str, *, max_days: int = 365, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift the dates of each register visit by a reproducible random offset."""
    return disguise.jitter_dates(
        read_table(spark, data_dir, "register_rows"), max_days, seed
    )


def assemble_register(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic register to bronze, pairing measurements with subjects by position, and return its main columns."""
    synthetic_register = materialize(
        disguise.assemble_synthetic_register(
            *read_tables(spark, data_dir, "subjects", "register_rows"), seed
        )
    )
    lake = Lake(spark, output or new_output_path(spark, "lake"))
    land_registers(
        lake, disguise.to_raw_extract(synthetic_register, SHAREABLE_REGISTER)
    )
    identity_columns = ["delproj", "slot", "subject_id", "pat_code", "sex"]
    return synthetic_register.select(
        *identity_columns,
        "height",
        "weight",
        "bmi",
        "skol",
        "blods0",
        "gap_days",
        "pdatum",
        "q_date",
    )
