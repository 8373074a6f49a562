"""The index store: named collections of JSON documents, stored as Parquet.

Each load writes its documents once, to its own directory under ``documents/``. A small
versioned catalog tracks the indices and their live files. Appending to, truncating or
replacing an index therefore never rewrites the others, and every change is atomic.

Most indices are tiny, so partitioning by index would create millions of small files. Instead, small
indices of the same kind share a file, while large ones span as many files as needed.

Frequently queried keys are also extracted into columns, so most queries avoid reading the body.
Documents that may contain arrays or nested objects are flagged and clustered, so nested queries skip the rest.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from biotarn.model.indices import DATASET, SUBJECT, index_kind
from biotarn.operators.fields import (
    NESTED_FLAG_COLUMN,
    extracted,
    may_be_nested,
    with_fields,
)
from biotarn.operators.joins import lookup_join, with_membership_flag
from biotarn.runtime import filesystem
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import apply_defaults, empty_dataframe
from biotarn.sources.tables import SCHEMAS, read_table, table_path
from biotarn.sources.versioned import VersionedTable

EXTRACTED_KEYS = (DATASET, SUBJECT, "event_type", "event_date")

DOCUMENTS_SCHEMA = "doc_id bigint, index_name string, loaded_at timestamp_ntz, body string, file_path string, new_id string"
INDICES_SCHEMA = "index_name string, mapping_template string"
QUARANTINE_SCHEMA = "file_path string, line_no bigint, status string, index_name string, action_line string, body string"
MAPPINGS_SCHEMA = """
    index_name string, field string, detected_type string, mapping_template string, rule_no int, field_type string"""

_CATALOG_SCHEMA = "load string, index_name string, file string, n_docs bigint, last_doc_id bigint, is_live boolean"


class StagedLoad(NamedTuple):
    """Written ``documents`` that become visible only once a commit adds their ``contents`` to the catalog."""

    documents: DataFrame
    contents: DataFrame


class IndexStore:
    """An index store rooted at ``path``, empty until the first commit."""

    def __init__(self, spark: SparkSession, path: str):
        apply_defaults(spark)
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.catalog = VersionedTable(spark, posixpath.join(self.path, "catalog"))
        self._documents = posixpath.join(self.path, "documents")
        self._loads_by_version: dict[str, list[Row]] = {}

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> IndexStore:
        """Return the store for the table directory ``data_dir``."""
        return cls(spark, posixpath.join(data_dir, "store"))

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not self.catalog.has("contents")

    def indices(self) -> DataFrame:
        """Return all indices, including empty ones, with their mapping templates."""
        return self.catalog.read("indices", INDICES_SCHEMA)

    def sizes(self) -> DataFrame:
        """Return ``n_docs`` for each non-empty index, from the per-file counts recorded at write time."""
        return (
            self._contents()
            .filter("is_live")
            .groupBy("index_name")
            .agg(F.sum("n_docs").alias("n_docs"))
        )

    def mappings(self) -> DataFrame:
        """Return each field's search type, which is fixed from its first load until its index is reloaded."""
        return self.catalog.read("mappings", MAPPINGS_SCHEMA)

    def typing(self) -> tuple[DataFrame, DataFrame]:
        """Return the templates of existing and future indices, and the rules that assign types to new fields."""
        return self.catalog.read("templates", INDICES_SCHEMA), self.catalog.read(
            "rules", SCHEMAS["mapping_rules"]
        )

    def quarantine(self) -> DataFrame:
        """Return the action/document pairs rejected by any load, with their source file and first line number."""
        return self.catalog.read_all("quarantine", QUARANTINE_SCHEMA).distinct()

    def set_aside(self) -> dict[str, DataFrame]:
        """Return the reports that contain the ``body`` of unindexed documents, keyed by report name."""
        return {
            name: self.catalog.read_all(name)
            for name in ("quarantine", "keyless")
            if self.catalog.has(name)
        }

    def documents(self) -> DataFrame:
        """Return the live documents of all indices, the input to every discovery query."""
        contents, live_loads = self._snapshot()
        fully_live = self._read([f"load={row.load}" for row in live_loads if row.whole])
        partially_live = self._read(
            [f"load={row.load}" for row in live_loads if not row.whole]
        )
        remaining_docs = lookup_join(
            partially_live,
            contents.filter(~F.col("is_live")),
            ["load", "index_name"],
            "left_anti",
        )
        return fully_live.unionByName(remaining_docs).drop("load")

    def read_index(self, name: str) -> DataFrame:
        """Read the documents of one index, scanning only the files that contain it."""
        matches_index = F.col("index_name") == name
        files = (
            self._contents()
            .filter(matches_index & F.col("is_live"))
            .select("file")
            .collect()
        )
        return (
            self._read([row.file for row in files]).filter(matches_index).drop("load")
        )

    def next_doc_id(self) -> int:
        """Return an ID greater than that of every live document."""
        _, live_loads = self._snapshot()
        return max((row.last_doc_id for row in live_loads), default=0) + 1

    def write_load(self, documents: DataFrame) -> StagedLoad:
        """Stage documents as a new load and compute its per-file counts, ready for :meth:`commit`."""
        load_dir = f"load=l{uuid.uuid4().hex}"
        empty_df = empty_dataframe(self.spark, DOCUMENTS_SCHEMA)
        conformed = empty_df.unionByName(documents, allowMissingColumns=True).select(
            *empty_df.columns
        )
        clustered = (
            conformed.withColumn("index_kind", index_kind())
            .repartitionByRange("index_kind", "index_name", "doc_id")
            .transform(
                with_fields,
                *EXTRACTED_KEYS,
                names=[extracted(key) for key in EXTRACTED_KEYS],
            )
            .withColumn(NESTED_FLAG_COLUMN, may_be_nested())
            .sortWithinPartitions(
                "index_kind", NESTED_FLAG_COLUMN, "index_name", "doc_id"
            )
        )
        with filesystem.publishing(
            self.spark, f"{self._documents}/{load_dir}"
        ) as staging_dir:
            clustered.write.partitionBy("index_kind").parquet(staging_dir)
        written = self._read([load_dir])
        relative_path = F.concat(
            F.lit(f"{load_dir}/index_kind="),
            "index_kind",
            F.lit("/"),
            "_metadata.file_name",
        )
        contents = written.groupBy(
            "load", "index_name", relative_path.alias("file")
        ).agg(
            F.count("*").alias("n_docs"),
            F.max("doc_id").alias("last_doc_id"),
            F.lit(True).alias("is_live"),
        )
        return StagedLoad(written, materialize(contents))

    def commit(
        self,
        version: int,
        *,
        add: DataFrame | StagedLoad | None = None,
        empty: DataFrame | None = None,
        declare: DataFrame | None = None,
        restated: Collection[str] = (),
        **reports: DataFrame,
    ) -> None:
        """Atomically commit changes as ``version`` of the catalog.

        The distinct indices in ``empty`` are truncated but stay registered. Those in ``declare``
        are registered with the given template. The documents in ``add`` are appended, creating their
        indices as needed. ``reports``, such as ``quarantine``, are stored with the commit; those
        named in ``restated`` replace the corresponding reports from earlier commits.
        """
        indices, (contents, live_loads) = self.indices(), self._snapshot()
        contents = contents.filter(F.col("load").isin([row.load for row in live_loads]))
        if declare is not None:
            indices = indices.join(declare, "index_name", "left_anti").unionByName(
                declare.select(*indices.columns)
            )
        if empty is not None:
            flagged = with_membership_flag(contents, empty, "index_name", "goes")
            contents = flagged.withColumn(
                "is_live", F.col("is_live") & ~F.col("goes")
            ).drop("goes")
        if add is not None:
            new_contents = (
                add if isinstance(add, StagedLoad) else self.write_load(add)
            ).contents
            contents = contents.unionByName(new_contents)
            new_indices = (
                new_contents.select("index_name")
                .distinct()
                .join(indices, "index_name", "left_anti")
            )
            indices = indices.unionByName(new_indices, allowMissingColumns=True)
        contents_update = (
            {} if add is None and empty is None else {"contents": contents}
        )
        self.catalog.commit(
            version, restated=restated, indices=indices, **contents_update, **reports
        )

    def import_documents(self, index_docs: DataFrame) -> IndexStore:
        """Import documents that already have IDs and load timestamps."""
        self.commit(self.catalog.next_version(), add=index_docs)
        return self

    def compact(self) -> list[str]:
        """Rewrite all documents as one load and return the directories referenced only by earlier versions.

        Deleted documents are purged only by removing those directories, once no reader has such a version open.
        """
        version = self.catalog.next_version()
        old_load_dirs = filesystem.child_names(self.spark, self._documents, "load=*")
        reports = self.set_aside()
        self.commit(
            version,
            empty=self.indices(),
            add=self.documents(),
            restated=reports,
            **reports,
        )
        old_report_dirs = [
            report_dir for name in reports for report_dir in self.catalog.unused(name)
        ]
        return [
            f"{self._documents}/{load_dir}" for load_dir in old_load_dirs
        ] + old_report_dirs

    def _contents(self) -> DataFrame:
        return self.catalog.read("contents", _CATALOG_SCHEMA)

    def _snapshot(self) -> tuple[DataFrame, list[Row]]:
        """Return the latest catalog contents and one row per live load (at most one per commit since compaction)."""
        if self.is_new():
            return empty_dataframe(self.spark, _CATALOG_SCHEMA), []
        version_path = self.catalog.location("contents")
        contents = self.spark.read.schema(_CATALOG_SCHEMA).parquet(version_path)
        if version_path not in self._loads_by_version:
            loads = contents.groupBy("load").agg(
                F.bool_or("is_live").alias("used"),
                F.bool_and("is_live").alias("whole"),
                F.max("last_doc_id").alias("last_doc_id"),
            )
            self._loads_by_version = {version_path: loads.filter("used").collect()}
        return contents, self._loads_by_version[version_path]

    def _read(self, paths: list[str]) -> DataFrame:
        string_cols = [*map(extracted, EXTRACTED_KEYS), "load", "index_kind"]
        schema = ", ".join(
            [
                DOCUMENTS_SCHEMA,
                f"{NESTED_FLAG_COLUMN} boolean",
                *[f"{name} string" for name in string_cols],
            ]
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        full_paths = [f"{self._documents}/{path}" for path in paths]
        return self.spark.read.load(
            full_paths, "parquet", schema, basePath=self._documents
        )


def get_or_create_store(spark: SparkSession, data_dir: str) -> IndexStore:
    """Open the store in ``data_dir`` for writing. A new store is seeded from the ``index_docs`` table, if present."""
    store = IndexStore.of_tables(spark, data_dir)
    if store.is_new() and filesystem.exists(spark, table_path(data_dir, "index_docs")):
        store.import_documents(read_table(spark, data_dir, "index_docs"))
    return store


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read indexed documents from the store in ``data_dir``, or from the ``index_docs`` table if there is no store."""
    store = IndexStore.of_tables(spark, data_dir)
    if store.is_new():
        return read_table(spark, data_dir, "index_docs")
    return store.documents().drop("file_path", "new_id")
