"""Indexing jobs that run on the tables in a data directory.

``output`` is a job's output path and defaults to a new shared directory. For jobs that modify documents,
it is a store path, and a new store is initialized with the documents in ``data_dir``. Pass
``<data_dir>/store`` to modify the data directory's store in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from biotarn.model.assays import CONTROL
from biotarn.model.indices import SAMPLE_EVENTS
from biotarn.model.manifest import get_target_indices
from biotarn.operators.search import Search, parse_clauses, term
from biotarn.plans.curation.build import RawData
from biotarn.plans.indexing import (
    audits,
    end_to_end,
    loading,
    maintenance,
    mappings,
    settings,
    typed_tables,
    upserts,
)
from biotarn.runtime.scratch import new_output_path
from biotarn.sources.bulk import find_bulk_files, filter_bulk_files, read_pairs
from biotarn.sources.lake import Lake
from biotarn.sources.store import IndexStore, get_or_create_store, read_documents
from biotarn.sources.tables import read_table, read_tables, write_table
from biotarn.sources.versioned import VersionedTable


def _get_store(spark: SparkSession, output: str | None) -> IndexStore:
    return IndexStore(spark, output or new_output_path(spark, "store"))


def _get_populated_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> IndexStore:
    store = _get_store(spark, output)
    return (
        store.import_documents(read_documents(spark, data_dir))
        if store.is_new()
        else store
    )


def reload_store(spark: SparkSession, data_dir: str, *, lake: str) -> DataFrame:
    """Overwrite the manifest's indices in the data directory's store with the bulk files under a lake root."""
    manifest, rules = read_tables(spark, data_dir, "manifest", "mapping_rules")
    return loading.reload(
        Lake(spark, lake), manifest, rules, get_or_create_store(spark, data_dir)
    )


def append_to_store(spark: SparkSession, data_dir: str, *, lake: str) -> DataFrame:
    """Append the bulk files under a lake root to the data directory's store, skipping already loaded documents."""
    source_lake = Lake(spark, lake)
    return loading.append_documents(
        get_or_create_store(spark, data_dir),
        read_pairs(source_lake, find_bulk_files(source_lake)),
    )


def map_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the field mappings of the data directory's store, and save the templates for later appends."""
    return loading.rebuild_store_mappings(
        get_or_create_store(spark, data_dir),
        *read_tables(spark, data_dir, "manifest", "mapping_rules"),
    )


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact a store's documents into a single load, and list the directories that can then be deleted."""
    return spark.createDataFrame(
        zip(IndexStore(spark, store).compact()), "unused_folder string"
    )


def build_load_discover(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the gold layer from the raw tables, load it into a new store and count subjects per dataset."""
    output_dir = output or new_output_path(spark, "release")
    manifest = read_table(spark, data_dir, "manifest")
    raw = RawData.read(spark, data_dir)
    return end_to_end.build_and_load(
        Lake(spark, f"{output_dir}/files"),
        manifest,
        raw,
        IndexStore.of_tables(spark, output_dir),
    )


def resolve_index_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the manifest target and mapping template of each pending bulk file."""
    return settings.resolve_files(
        *read_tables(spark, data_dir, "bulk_lines", "manifest")
    )


def missing_indices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find manifest indices with no documents yet, and register those that have a mapping template."""
    manifest = read_table(spark, data_dir, "manifest")
    return settings.create_missing_indices(
        _get_store(spark, output), manifest, read_documents(spark, data_dir)
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by type for each field in each index."""
    return mappings.profile(read_documents(spark, data_dir)).drop(
        "detected_type", "is_nested", "in_list"
    )


def apply_mapping_rules(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the mapping table, which assigns a search field type to each field in each index."""
    manifest, rules = read_tables(spark, data_dir, "manifest", "mapping_rules")
    field_mappings = mappings.map_fields(
        read_documents(spark, data_dir), get_target_indices(manifest), rules
    )
    table = write_table(field_mappings, output or new_output_path(spark, "mappings"))
    mappings.warn_about_default_mappings(table)
    return table


def view_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting types across the documents of a data view."""
    return mappings.find_type_conflicts(read_documents(spark, data_dir))


def typed_index_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None, view: str = "*"
) -> DataFrame:
    """Write each index as a typed table, and return the union of the tables matching a name pattern."""
    manifest, rules = read_tables(spark, data_dir, "manifest", "mapping_rules")
    path = output or new_output_path(spark, "typed-tables")
    typed_tables.write_typed_tables(
        read_documents(spark, data_dir), get_target_indices(manifest), rules, path
    )
    return typed_tables.read_typed_tables(spark, path, view)


def delete_by_query(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    emptied_index: str = "register_a--questionnaire--events",
    case_control: str = CONTROL,
) -> DataFrame:
    """Truncate one index, and delete either control or case samples from all sample indices."""
    searches = Search(emptied_index), Search(
        SAMPLE_EVENTS, [term("case_control", case_control)]
    )
    return maintenance.delete_documents(
        _get_populated_store(spark, data_dir, output), *searches
    )


def delete_matching(
    spark: SparkSession, store: str, *, view: str, equals: Sequence[str] = ()
) -> DataFrame:
    """Delete a view's documents from a store if they match all conditions, each given as field=text."""
    return maintenance.delete_documents(
        IndexStore(spark, store), Search(view, parse_clauses(term, equals))
    )


def remove_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each index in the data directory's store, for example after a file was loaded twice."""
    return maintenance.deduplicate_documents(get_or_create_store(spark, data_dir))


def erase_refusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the documents of opted-out subjects from the data directory's store and its quarantine."""
    return maintenance.delete_opted_out_subjects(
        get_or_create_store(spark, data_dir), read_table(spark, data_dir, "consents")
    )


def upsert_event_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert pending events into the event indices, keyed by visit or sample."""
    store = _get_store(spark, output)
    if store.is_new():
        upserts.import_deduplicated_events(store, read_documents(spark, data_dir))
    return upserts.upsert_events(
        store, filter_bulk_files(read_table(spark, data_dir, "bulk_lines"))
    )


def export_bulk_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all documents as bulk files for a search server, and read the pairs back."""
    exports = VersionedTable(spark, output or new_output_path(spark, "export"))
    maintenance.export_documents(read_documents(spark, data_dir), exports)
    return maintenance.read_export(exports)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size statistics for every index, including empty ones."""
    return audits.compute_index_sizes(
        read_documents(spark, data_dir), read_table(spark, data_dir, "manifest")
    )


def index_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown datasets, unknown subjects and duplicate documents."""
    return audits.audit_links(
        read_documents(spark, data_dir),
        *read_tables(spark, data_dir, "manifest", "subjects"),
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that reloading from the pending bulk files would make."""
    return audits.preview_reload(
        read_table(spark, data_dir, "bulk_lines"), read_documents(spark, data_dir)
    )


def vardict_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each dataset's data dictionary covers its event fields."""
    return audits.compare_with_dictionaries(read_documents(spark, data_dir))
