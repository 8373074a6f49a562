"""End-to-end pipeline: build the gold layer from raw files, load it and count subjects per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotarn.functions.paths import GOLD
from biotarn.model.indices import DATASET, SUBJECT, events
from biotarn.plans.curation.build import RawData, build
from biotarn.plans.indexing.loading import append_documents
from biotarn.sources.bulk import find_bulk_files, read_pairs
from biotarn.sources.lake import Lake
from biotarn.sources.store import IndexStore
from biotarn.sources.versioned import VersionedTable


class DocumentCountMismatchError(RuntimeError):
    """Raised when the store's document count differs from the number of documents the build wrote."""


def count_subjects_per_dataset(index_docs: DataFrame) -> DataFrame:
    """Count each dataset's events, subjects, and subjects that also appear in another dataset."""
    dataset_subjects = (
        events(index_docs, DATASET, SUBJECT)
        .filter(F.col("dataset_filename").isNotNull())
        .groupBy("dataset_filename", SUBJECT)
        .agg(F.count("*").alias("n_events"))
    )
    # Events are pre-aggregated, so a subject's window partition has at most one row per dataset.
    n_datasets = F.count(SUBJECT).over(Window.partitionBy(SUBJECT))
    return (
        dataset_subjects.withColumn("is_shared", n_datasets > 1)
        .groupBy("dataset_filename")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count(SUBJECT).alias("n_subjects"),
            F.count_if("is_shared").alias("n_shared_subjects"),
        )
    )


def _total(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("n_docs")).first()[0] or 0


def build_and_load(
    lake: Lake, manifest: DataFrame, raw: RawData, store: IndexStore
) -> DataFrame:
    """Build the lake, load it into an empty store and return the result of :func:`count_subjects_per_dataset`.

    Each stage commits a record on completion, so a rerun resumes after the last completed stage.
    """
    build_report = VersionedTable(lake.spark, f"{lake.root}/reports/build")
    if build_report.next_version() == 0:
        build_report.commit(0, rows=build(lake, manifest, raw))

    if store.catalog.has("build"):
        n_loaded = store.documents().count()
    elif store.is_new():
        append_documents(
            store,
            read_pairs(lake, find_bulk_files(lake, GOLD)),
            build=build_report.read(),
        )
        # Reuse the document counts that the store just computed from its files.
        n_loaded = _total(store.sizes())
    else:
        raise ValueError(f"the store at {store.path} is not empty; reload it instead")

    n_written = _total(build_report.read())
    if n_written != n_loaded:
        raise DocumentCountMismatchError(
            f"{n_written} documents were written to {lake.root}, but {n_loaded} were loaded"
        )
    return count_subjects_per_dataset(store.documents())
