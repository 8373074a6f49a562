"""Load bulk files into the index store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotarn.model.indices import SUBJECT
from biotarn.model.manifest import get_target_indices
from biotarn.operators.fields import with_fields
from biotarn.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    with_membership_flag,
)
from biotarn.plans.indexing.mappings import (
    FIELD_KEY,
    map_fields,
    warn_about_default_mappings,
)
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import run_concurrently
from biotarn.sources.bulk import (
    STATUS_LOADED,
    validate_pairs,
    find_bulk_files,
    read_pairs,
)
from biotarn.sources.lake import Lake
from biotarn.sources.store import IndexStore

UNKNOWN_INDEX = "unknown_index"
ID_LANES = 1024


def assign_pair_ids(pairs: DataFrame) -> DataFrame:
    """Validate the pairs and assign each valid one a deterministic ``new_id`` hashed from its position and content."""
    digest = F.sha2(
        F.concat_ws("\n", "file_path", "pair_no", "index_name", "body"), 256
    )
    return validate_pairs(pairs).withColumn(
        "new_id", F.when(F.col("status") == STATUS_LOADED, F.left(digest, F.lit(32)))
    )


def as_documents(pairs: DataFrame, first_id: int) -> DataFrame:
    """Return valid pairs with a load timestamp and a ``doc_id`` (``first_id`` or above) increasing within each file.

    Files are hashed into buckets with interleaved IDs, which avoids a global running total over all files.
    """
    valid_pairs = pairs.filter(F.col("status") == STATUS_LOADED)
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(ID_LANES))
    file_spans = valid_pairs.groupBy("file_path").agg(
        (F.max("pair_no") + 1).alias("span")
    )
    offset = F.sum("span").over(
        Window.partitionBy(bucket).orderBy("file_path")
    ) - F.col("span")
    file_offsets = materialize(file_spans.select("file_path", offset.alias("before")))
    doc_id = first_id + (F.col("before") + F.col("pair_no")) * ID_LANES + bucket
    return lookup_join(valid_pairs, file_offsets, "file_path").withColumns(
        {"doc_id": doc_id, "loaded_at": F.localtimestamp()}
    )


def _get_rejected_pairs(pairs: DataFrame) -> DataFrame:
    rejected = pairs.filter(F.col("status") != STATUS_LOADED)
    log_findings(
        rejected.withColumn(
            "problem", F.format_string("pairs refused as %s", "status")
        ),
        "file_path",
    )
    line_no = F.col("pair_no") * 2 - 1
    return rejected.select(
        "file_path",
        line_no.alias("line_no"),
        "status",
        "index_name",
        "action_line",
        "body",
    )


def extend_mappings(store: IndexStore, new_docs: DataFrame) -> DataFrame:
    """Return the store's mappings extended with any fields that first appear in ``new_docs``."""
    if not store.catalog.has("mappings"):
        new_docs = new_docs.unionByName(store.documents(), allowMissingColumns=True)
    existing = store.mappings()
    return existing.unionByName(
        map_fields(new_docs, *store.typing()).join(existing, FIELD_KEY, "left_anti")
    )


def rebuild_store_mappings(
    store: IndexStore, manifest: DataFrame, mapping_rules: DataFrame
) -> DataFrame:
    """Rebuild all field mappings from the manifest's templates, and save the templates for later appends."""
    version = store.catalog.next_version()
    templates = materialize(get_target_indices(manifest).drop("n_targets"))
    mappings = map_fields(store.documents(), templates, mapping_rules)
    store.catalog.commit(
        version, mappings=mappings, templates=templates, rules=mapping_rules
    )
    return store.mappings()


def append_documents(
    store: IndexStore,
    pairs: DataFrame,
    new_in: int | None = None,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Append valid pairs to their target indices, quarantine invalid ones and return all pairs.

    Documents are not deduplicated by content, and new fields are added to the mappings. Pairs already
    loaded from the same file and position are skipped, so reruns are idempotent. If the pairs are known
    to be new, pass the next version as ``new_in`` to skip that check. Any ``extra_tables`` are written
    in the same commit.

    Document bodies are materialized once and shuffled once before being written to the store.
    """
    version = store.catalog.next_version() if new_in is None else new_in
    pairs = materialize(assign_pair_ids(pairs))
    documents = as_documents(pairs, store.next_doc_id())
    if new_in is None and not store.is_new():
        existing_ids = materialize(
            pairs.select("new_id").join(
                store.documents().select("new_id"), "new_id", "left_semi"
            )
        )
        documents = size_aware_lookup_join(
            documents, existing_ids, "new_id", "left_anti", texts=["new_id"]
        )
    load, rejected = run_concurrently(
        store.spark,
        [lambda: store.write_load(documents), lambda: _get_rejected_pairs(pairs)],
    )
    store.commit(
        version,
        add=load,
        quarantine=rejected,
        mappings=extend_mappings(store, load.documents),
        **extra_tables,
    )
    return pairs.select(
        "file_path", "pair_no", "index_name", "status", "body", "new_id"
    )


def summarise_indices(documents: DataFrame) -> DataFrame:
    """Count the documents, source bulk files, subjects and body bytes in each index."""
    return (
        with_fields(documents, SUBJECT)
        .withColumn("body_bytes", F.octet_length("body"))
        .groupBy("index_name")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("file_path").alias("n_files"),
            F.count_distinct(SUBJECT).alias("n_subjects"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )


def reload(
    lake: Lake, manifest: DataFrame, mapping_rules: DataFrame, store: IndexStore
) -> DataFrame:
    """Overwrite the manifest's indices with the lake's bulk files in a single commit.

    Indices outside the manifest are left unchanged, and pairs that target them are rejected. Returns
    every index with its document count before and after the reload.
    """
    version = store.catalog.next_version()
    sizes_before = store.sizes()
    target_indices = materialize(
        get_target_indices(manifest).select("index_name", "mapping_template")
    )
    warn_about_default_mappings(target_indices)

    pairs = assign_pair_ids(read_pairs(lake, find_bulk_files(lake)))
    pairs = with_membership_flag(pairs, target_indices, "index_name", "in_manifest")
    has_unknown_index = (F.col("status") == STATUS_LOADED) & ~F.col("in_manifest")
    pairs = materialize(
        pairs.withColumn(
            "status",
            F.when(has_unknown_index, UNKNOWN_INDEX).otherwise(F.col("status")),
        )
    )
    documents = as_documents(pairs, store.next_doc_id())
    unchanged_mappings = store.mappings().join(
        target_indices, "index_name", "left_anti"
    )
    mappings = unchanged_mappings.unionByName(
        map_fields(documents, target_indices, mapping_rules)
    )
    mapping_tables = {
        "mappings": mappings,
        "templates": target_indices,
        "rules": mapping_rules,
    }
    store.commit(
        version,
        empty=target_indices,
        declare=target_indices,
        add=documents,
        quarantine=_get_rejected_pairs(pairs),
        **mapping_tables,
    )

    return (
        with_membership_flag(
            store.indices(), target_indices, "index_name", "in_manifest"
        )
        .join(
            sizes_before.withColumnRenamed("n_docs", "docs_before"),
            "index_name",
            "left",
        )
        .join(summarise_indices(store.documents()), "index_name", "left")
        .select(
            "index_name",
            "in_manifest",
            "docs_before",
            F.col("n_docs").alias("docs_after"),
            F.when(F.col("in_manifest"), F.col("n_files")).alias("n_files"),
            "n_subjects",
        )
        .fillna(0)
    )
