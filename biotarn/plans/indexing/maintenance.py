"""Delete, deduplicate and export indexed documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotarn.functions.json_text import digest, is_object
from biotarn.model.consent import get_opted_out_subjects
from biotarn.model.indices import SUBJECT
from biotarn.operators.fields import with_fields
from biotarn.operators.joins import lookup_join
from biotarn.operators.search import Search, filter_matching, exclude_matching
from biotarn.runtime.scratch import materialize
from biotarn.sources import bulk
from biotarn.sources.lake import Lake
from biotarn.sources.store import IndexStore
from biotarn.sources.versioned import VersionedTable

_RowFilter = Callable[[DataFrame], DataFrame]


def _delete_from_indices(
    store: IndexStore, hits: _RowFilter, keep_filter: _RowFilter, **restated: DataFrame
) -> DataFrame:
    """Rewrite the indices with rows matching ``hits`` in one commit, retaining the rows selected by ``keep_filter``.

    Emptied indices stay registered, and the ``restated`` reports are overwritten in the same commit.
    Returns every index with its document count before and after the deletion.
    """
    version = store.catalog.next_version()
    docs_before = store.documents()
    sizes_before = store.sizes()
    affected_indices = materialize(hits(docs_before).select("index_name").distinct())
    retained_docs = keep_filter(
        lookup_join(docs_before, affected_indices, "index_name", "left_semi")
    )
    store.commit(
        version,
        empty=affected_indices,
        add=retained_docs,
        restated=restated,
        **restated,
    )

    docs_by_index = store.documents().groupBy("index_name")
    return (
        store.indices()
        .join(
            sizes_before.withColumnRenamed("n_docs", "n_before"), "index_name", "left"
        )
        .join(
            docs_by_index.agg(
                F.count("*").alias("n_after"), F.min("doc_id").alias("first_doc_id")
            ),
            "index_name",
            "left",
        )
        .fillna({"n_before": 0, "n_after": 0})
        .withColumn("n_deleted", F.col("n_before") - F.col("n_after"))
        .select("index_name", "n_before", "n_deleted", "n_after", "first_doc_id")
    )


def delete_documents(store: IndexStore, *searches: Search) -> DataFrame:
    """Delete the documents matching any of the searches."""
    return _delete_from_indices(
        store,
        lambda df: filter_matching(df, *searches),
        lambda df: exclude_matching(df, *searches),
    )


def deduplicate_documents(store: IndexStore) -> DataFrame:
    """Deduplicate each index by document body, keeping the last loaded copy so the latest descriptor is unchanged."""

    def count_by_digest(documents: DataFrame) -> DataFrame:
        grouped = documents.groupBy("index_name", digest("body"))
        return grouped.agg(
            F.count("*").alias("copies"), F.max("doc_id").alias("doc_id")
        )

    return _delete_from_indices(
        store,
        lambda df: count_by_digest(df).filter(F.col("copies") > 1),
        lambda df: df.join(count_by_digest(df).select("doc_id"), "doc_id", "left_semi"),
    )


def _exclude_lines_with_subjects(report: DataFrame, subjects: DataFrame) -> DataFrame:
    """Drop rows containing any of the subject IDs. Matches on tokens because rejected lines may not be valid JSON."""
    text = F.concat_ws(
        " ", *[name for name in report.columns if name in ("action_line", "body")]
    )
    tokens = report.select(
        digest(text).alias("text"),
        F.explode(F.split(text, r"[^\p{L}\p{N}_-]+")).alias(SUBJECT),
    )
    matched_digests = (
        lookup_join(tokens, subjects, SUBJECT, "left_semi").select("text").distinct()
    )
    return lookup_join(
        report.withColumn("text", digest(text)), matched_digests, "text", "left_anti"
    ).select(*report.columns)


def delete_opted_out_subjects(store: IndexStore, consents: DataFrame) -> DataFrame:
    """Delete all indexed and quarantined documents of subjects whose effective consent form is an opt-out."""
    opted_out_subjects = materialize(get_opted_out_subjects(consents))
    return _delete_from_indices(
        store,
        lambda df: lookup_join(
            with_fields(df, SUBJECT), opted_out_subjects, SUBJECT, "left_semi"
        ),
        lambda df: lookup_join(
            with_fields(df, SUBJECT), opted_out_subjects, SUBJECT, "left_anti"
        ),
        **{
            name: _exclude_lines_with_subjects(report, opted_out_subjects)
            for name, report in store.set_aside().items()
        },
    )


def export_documents(index_docs: DataFrame, exports: VersionedTable) -> None:
    """Export all documents as bulk files to a new version, which replaces the previous export only once complete."""
    pairs = index_docs.filter(is_object("body")).select(
        bulk.format_pair(F.col("index_name"), F.col("body"))
    )
    with exports.writing(exports.next_version(), "bulk") as output_dir:
        pairs.write.options(**bulk.WRITE_OPTIONS).text(output_dir)


def read_export(exports: VersionedTable) -> DataFrame:
    """Read the current export's action/document pairs as a search server would receive them."""
    export_lake = Lake(exports.spark, exports.location("bulk"))
    pairs = bulk.read_pairs(export_lake, bulk.find_bulk_files(export_lake))
    return pairs.select(
        bulk.parse_index_name("action_line").alias("index_name"),
        "action_line",
        F.col("body").alias("document_line"),
    )
