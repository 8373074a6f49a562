"""Incremental ingestion of bulk files and register rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from biotarn.plans.curation.register_events import (
    health_events,
    questionnaire_events,
    cast_event_columns,
)
from biotarn.plans.indexing.loading import append_documents
from biotarn.runtime.scratch import materialize
from biotarn.sources.bulk import find_bulk_files, read_pairs
from biotarn.sources.lake import STORED_FILES_SCHEMA, Lake
from biotarn.sources.store import IndexStore
from biotarn.sources.versioned import VersionedTable
from biotarn.streaming.batches import maintain_versioned_table, schedule_step

EVENT_TABLES = {"health": health_events, "questionnaire": questionnaire_events}


def load_bulk_files(
    lake: Lake,
    store: IndexStore,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every bulk file that lands under the lake's root to the store, and quarantine invalid pairs.

    Spark's file source ignores names that start with an underscore or a dot, so each batch lists
    the lake directly and records the ingested files in the same commit as their documents.
    """

    def load_pending_files() -> None:
        bulk_files = materialize(find_bulk_files(lake))
        while True:
            version = store.catalog.next_version()
            pending_files = bulk_files.join(
                store.catalog.read_all("followed", STORED_FILES_SCHEMA),
                "file_path",
                "left_anti",
            )
            if pending_files.isEmpty():
                return
            if files_per_batch:
                batch_paths = (
                    pending_files.select("file_path")
                    .distinct()
                    .orderBy("file_path")
                    .limit(files_per_batch)
                )
                pending_files = pending_files.join(
                    batch_paths, "file_path", "left_semi"
                )
            append_documents(
                store,
                read_pairs(lake, pending_files),
                new_in=version,
                followed=pending_files,
            )

    return schedule_step(lake.spark, load_pending_files, interval)


def derive_register_events(
    register_rows: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Derive two events from each raw row and append them to the ``health`` and ``questionnaire`` tables.

    Both tables are written in one commit, so they always cover the same source rows.
    """

    def build_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            name: cast_event_columns(derive_events(batch_df))
            for name, derive_events in EVENT_TABLES.items()
        }

    return maintain_versioned_table(register_rows, table, build_updates, interval)


def read_register_events(table: VersionedTable) -> DataFrame:
    """Union all committed events from both event tables on their common columns."""
    common_columns = [
        "dataset_filename",
        "row_no",
        "event_type",
        "subject_id",
        "pat_code",
        "event_setting",
        "event_date",
    ]
    health, questionnaire = (
        table.read_all(name).select(*common_columns) for name in EVENT_TABLES
    )
    return health.unionByName(questionnaire)
