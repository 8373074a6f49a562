"""Resolve bulk file targets and index settings from the manifest before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions import paths
from biotarn.model.manifest import is_valid_target, get_target_indices
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import materialize
from biotarn.sources.bulk import parse_index_name, filter_bulk_files
from biotarn.sources.store import IndexStore

DEFAULT_MAPPING = "default_mapping"


def resolve_files(bulk_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Resolve each bulk file's manifest target and template from its path and the index in its first action line."""
    lines = filter_bulk_files(bulk_lines)
    first_actions = lines.filter(F.col("line_no") == 1).select(
        "file_path", parse_index_name("line_text").alias("index_name")
    )
    is_gold_path = F.col("file_path").startswith(f"/lake/{paths.GOLD}/")
    join_key = F.struct(
        F.when(is_gold_path, paths.extract_project("file_path")).alias("project"),
        F.when(is_gold_path, paths.extract_dataset("file_path")).alias("dataset"),
    )
    files = (
        lines.select("file_path")
        .distinct()
        .join(first_actions, "file_path", "left")
        .withColumn("folder", join_key)
    )
    # A struct join key makes the field comparisons null-safe, which is needed because a register's dataset is null.
    manifest_entries = manifest.select(
        F.struct("project", "dataset").alias("folder"),
        "targets",
        F.lit(True).alias("is_listed"),
    )
    target = F.get(
        F.filter(
            "targets",
            lambda item: is_valid_target(item)
            & (item["index_id"] == F.col("index_name")),
        ),
        0,
    )
    status = (
        F.when(F.col("index_name").isNull(), "bad_action")
        .when(F.col("is_listed").isNull(), "no_dataset")
        .when(F.col("target").isNull(), "no_target")
        .when(F.col("target.mapping_template").isNull(), DEFAULT_MAPPING)
        .otherwise("ok")
    )
    resolved_files = materialize(
        files.join(manifest_entries, "folder", "left")
        .withColumn("target", target)
        .select(
            "file_path",
            "folder.*",
            "index_name",
            "target.kind",
            "target.mapping_template",
            status.alias("status"),
        )
    )
    files_without_template = resolved_files.filter(F.col("status") == DEFAULT_MAPPING)
    log_findings(
        files_without_template.withColumn(
            "problem", F.lit("bulk files that fall back to the default mapping")
        ),
        "file_path",
    )
    return resolved_files


def create_missing_indices(
    store: IndexStore, manifest: DataFrame, index_docs: DataFrame
) -> DataFrame:
    """Return the manifest indices with no documents, and register those with a mapping template in the store.

    Indices without a template are created at load time with the default mapping. Indices that are
    already registered are left unchanged.
    """
    version = store.catalog.next_version()
    missing_indices = materialize(
        get_target_indices(manifest)
        .join(index_docs.select("index_name").distinct(), "index_name", "left_anti")
        .withColumn("to_create", F.col("mapping_template").isNotNull())
    )
    store.commit(
        version,
        declare=missing_indices.filter("to_create").join(
            store.indices(), "index_name", "left_anti"
        ),
    )
    return missing_indices
