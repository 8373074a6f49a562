"""Streaming queries over a directory of append-only Parquet tables.

``output`` holds a job's result table and checkpoint. With a trigger interval such as ``every="1 minute"``
a job runs until it is stopped; without one it processes the available data and returns its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotarn.plans.indexing.loading import summarise_indices
from biotarn.sources.lake import Lake
from biotarn.sources.store import get_or_create_store, read_documents
from biotarn.sources.versioned import VersionedTable
from biotarn.streaming import blocklist, loading, monitors
from biotarn.streaming.batches import read_table_stream


def stream_bulk_files(
    spark: SparkSession, data_dir: str, *, lake: str, every: str | None = None
) -> DataFrame:
    """Load bulk files into the store in ``data_dir`` as they land under the ``lake`` root."""
    store = get_or_create_store(spark, data_dir)
    loading.load_bulk_files(Lake(spark, lake), store, every).awaitTermination()
    return summarise_indices(store.documents())


def follow_register(
    spark: SparkSession, data_dir: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Derive health and questionnaire events from register rows as they arrive."""
    table = VersionedTable(spark, output)
    loading.derive_register_events(
        read_table_stream(spark, data_dir, "register_rows"), table, every
    ).awaitTermination()
    return loading.read_register_events(table)


def follow_datasets(
    spark: SparkSession, data_dir: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Track each dataset's event and subject counts as documents are loaded."""
    table = VersionedTable(spark, output)
    monitors.track_datasets(
        read_table_stream(spark, data_dir, "index_docs"), table, every
    ).awaitTermination()
    return table.read()


def follow_repeat_subjects(
    spark: SparkSession, data_dir: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Track when a second distinct event date was loaded for each subject."""
    table = VersionedTable(spark, output)
    monitors.track_repeat_subjects(
        read_table_stream(spark, data_dir, "index_docs"), table, every
    ).awaitTermination()
    return table.read()


def follow_load_activity(
    spark: SparkSession, data_dir: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Track daily ingestion metrics."""
    table = VersionedTable(spark, output)
    monitors.track_load_activity(
        read_table_stream(spark, data_dir, "index_docs"), table, every
    ).awaitTermination()
    return table.read()


def follow_refusals(
    spark: SparkSession, data_dir: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Track subjects who refused consent, with counts of the events to withhold, as forms arrive."""
    table = VersionedTable(spark, output)
    event_counts = blocklist.count_events_per_subject(read_documents(spark, data_dir))
    blocklist.track_refusals(
        read_table_stream(spark, data_dir, "consents"), event_counts, table, every
    ).awaitTermination()
    return table.read()
