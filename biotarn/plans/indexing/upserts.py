"""Upsert events by natural key, so that reloading a dataset replaces its events instead of duplicating them.

The key consists of the index, the dataset and the visit code, falling back to the sample id.
Events without a complete key cannot be merged and are written to the catalog's ``keyless`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.model.indices import DATASET, EVENTS, SUBJECT, events, in_view
from biotarn.operators.joins import lookup_join
from biotarn.operators.ranking import latest_per_key
from biotarn.plans.indexing.loading import (
    as_documents,
    extend_mappings,
    assign_pair_ids,
)
from biotarn.runtime.scratch import materialize
from biotarn.sources.bulk import STATUS_LOADED, pair_lines
from biotarn.sources.store import IndexStore

EVENT_KEY = ["index_name", "dataset_filename", "event_key"]

_DOCUMENT_COLUMNS = ["doc_id", "index_name", "loaded_at", "body", "file_path", "new_id"]


def _with_event_key(documents: DataFrame) -> DataFrame:
    event_rows = events(documents, DATASET, SUBJECT, "pat_code", "data_id")
    return event_rows.withColumn("event_key", F.coalesce("pat_code", "data_id")).drop(
        "pat_code", "data_id"
    )


def _has_key() -> Column:
    return F.col("dataset_filename").isNotNull() & F.col("event_key").isNotNull()


def _find_events_without_key(
    keyed_events: DataFrame, *location_columns: str
) -> DataFrame:
    return keyed_events.filter(~_has_key()).select(
        "doc_id",
        "index_name",
        "body",
        F.concat_ws(":", *location_columns).alias("place"),
    )


def import_deduplicated_events(store: IndexStore, index_docs: DataFrame) -> None:
    """Import indexed documents, deduplicating events by key and keeping the most recently loaded."""
    keyed_events = _with_event_key(index_docs)
    latest_events = latest_per_key(
        keyed_events.filter(_has_key()), EVENT_KEY, ["doc_id"]
    ).select(*index_docs.columns)
    documents = latest_events.unionByName(index_docs.filter(~in_view(EVENTS)))
    store.commit(
        store.catalog.next_version(),
        add=documents,
        keyless=_find_events_without_key(keyed_events),
    )


def upsert_events(store: IndexStore, bulk_lines: DataFrame) -> DataFrame:
    """Upsert the events in ``bulk_lines`` into the store, rewriting only the affected indices.

    Incoming events take precedence over stored ones, and later files, lines or loads over earlier
    ones. Returns all stored events with the ``outcome`` of this merge: inserted, replaced or kept.
    """
    version = store.catalog.next_version()
    pending_pairs = materialize(
        assign_pair_ids(pair_lines(bulk_lines)).filter(
            (F.col("status") == STATUS_LOADED) & in_view(EVENTS)
        )
    )
    affected_indices = pending_pairs.select("index_name").distinct()
    incoming = as_documents(pending_pairs, store.next_doc_id()).withColumn(
        "place", F.struct("file_path", "pair_no")
    )
    existing = lookup_join(
        store.documents(), affected_indices, "index_name", "left_semi"
    )
    combined = existing.select(*_DOCUMENT_COLUMNS).unionByName(
        incoming.select(*_DOCUMENT_COLUMNS, "place"), allowMissingColumns=True
    )
    keyed_events = _with_event_key(combined)

    n_incoming = F.count("place")
    outcome = (
        F.when(n_incoming == F.count("*"), "inserted")
        .when(n_incoming > 0, "replaced")
        .alias("outcome")
    )
    merged = materialize(
        latest_per_key(
            keyed_events.filter(_has_key()), EVENT_KEY, ["place", "doc_id"], outcome
        )
    )
    mapping_updates = (
        {"mappings": extend_mappings(store, incoming)}
        if store.catalog.has("mappings")
        else {}
    )
    store.commit(
        version,
        empty=affected_indices,
        add=merged,
        keyless=_find_events_without_key(keyed_events, "file_path", "place.pair_no"),
        **mapping_updates,
    )

    changes = merged.filter(F.col("outcome").isNotNull()).select("doc_id", "outcome")
    return (
        _with_event_key(store.documents())
        .join(changes, "doc_id", "left")
        .select(
            *EVENT_KEY,
            SUBJECT,
            "body",
            F.coalesce("outcome", F.lit("kept")).alias("outcome"),
        )
    )
