"""Shared logic for publishing curated metadata: to silver per dataset, and to gold per target.

Each output type has a publish log, ``records/<name>``, that lists its completed files with their row
counts and input fingerprints. The log is the single source of truth for completion: a file is written
if it has no log entry, its inputs have changed, or it is missing from the lake.
An existing file with no log entry is untracked, meaning it was written externally. It is added to the
log unmodified, and is only overwritten when its dataset later changes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.json_text import encode_object
from biotarn.functions.paths import GOLD, SILVER
from biotarn.model.indices import DATASET, DATATYPE
from biotarn.model.manifest import targets
from biotarn.operators.digests import digest_by, with_fingerprint
from biotarn.operators.fields import column_name
from biotarn.operators.joins import lookup_join, with_membership_flag
from biotarn.runtime.reporting import log_findings
from biotarn.runtime.scratch import materialize, materialize_partitioned
from biotarn.runtime.session import empty_dataframe, run_concurrently
from biotarn.sources.bulk import count_pairs, format_pair
from biotarn.sources.delimited import TAB, format_line
from biotarn.sources.lake import Lake
from biotarn.sources.versioned import VersionedTable

_PUBLISH_LOG_SCHEMA = (
    "file_path string, fingerprint string, n_rows bigint, staged array<string>"
)
_COMMITTED = "placed"

# Pending file states: needs writing, exists without a log entry (untracked), or is logged but no longer expected.
_STALE = "stale"
_FOREIGN = "foreign"
_UNWANTED = "unwanted"


@dataclass(frozen=True)
class Output:
    """The files of one output type and how to generate their contents.

    ``files`` lists each expected ``file_path`` with its ``fingerprint``, its ``index_name`` (gold only) and
    ``content_key``, the join key to its rows. ``rows`` takes the stale files and returns at least their rows.
    ``order`` is the sort order within a file. Rows are serialized as ``line`` in silver and ``body`` in gold.
    """

    name: str
    files: DataFrame
    rows: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    line: Column
    body: Column
    header: str | None = None


def text_document(cells: Mapping[str, str]) -> Column:
    """Encode a document body with every value as a JSON string or null, as required for codes and IDs."""
    return encode_object(
        {header: F.col(name).cast("string") for name, header in cells.items()}
    )


@dataclass(frozen=True)
class TableProduct:
    """Metadata published as one tab-separated silver file per dataset and one gold document per row.

    ``headers`` maps the curated columns to their names in silver and gold. ``order`` lists additional
    columns to sort the file by. ``kind`` is the kind of manifest target that receives the documents.
    ``prepare`` adds any columns that ``encode`` needs beyond the curated ones.
    """

    name: str
    kind: str
    silver_path: Callable[[], Column]
    headers: Mapping[str, str]
    order: Sequence[str]
    encode: Callable[[Mapping[str, str]], Column] = text_document
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def output(
        self, datasets: DataFrame, curate: Callable[[DataFrame], DataFrame]
    ) -> Output:
        """Build the output for fingerprinted datasets. ``curate`` returns the rows for the datasets passed to it."""
        source_columns = F.col("file_path").alias("content_key"), "fingerprint"
        silver = datasets.select(self.silver_path().alias("file_path"), *source_columns)
        gold = targets(datasets).filter(F.col("kind") == self.kind)
        gold = gold.select(
            F.col("gold_file").alias("file_path"), *source_columns, "index_name"
        )

        def build_rows(stale_files: DataFrame) -> DataFrame:
            pending = datasets.join(
                stale_files.select(F.col("content_key").alias("file_path")),
                "file_path",
                "left_semi",
            )
            return curate(pending).withColumn("content_key", F.col("dataset_filename"))

        return self._output(
            silver.unionByName(gold, allowMissingColumns=True), build_rows
        )

    def single_output(
        self, rows: DataFrame, project: str, gold_path: str, index_name: str
    ) -> Output:
        """Build an output with all of a project's ``rows`` in one silver and one gold file, without a manifest."""
        rows = materialize(rows.withColumn("content_key", F.lit(project)))
        digest_row = digest_by(rows, "content_key").first()
        fingerprint = F.lit(
            f"{index_name} {digest_row.digest if digest_row else 0}"
        ).alias("fingerprint")
        project_df = rows.sparkSession.range(1).withColumns(
            {"project": F.lit(project), "dataset": F.lit(None)}
        )
        destinations = F.stack(
            F.lit(2),
            self.silver_path(),
            F.lit(None),
            F.lit(gold_path),
            F.lit(index_name),
        )
        files = project_df.select(
            destinations.alias("file_path", "index_name"),
            F.col("project").alias("content_key"),
            fingerprint,
        )
        return self._output(materialize(files), lambda _: rows)

    def _output(
        self, files: DataFrame, build_rows: Callable[[DataFrame], DataFrame]
    ) -> Output:
        format_args = (
            format_line(self.headers, TAB),
            self.encode(self.headers),
            TAB.join(self.headers.values()),
        )
        return Output(
            self.name,
            files,
            lambda stale_files: self.prepare(build_rows(stale_files)),
            self.order,
            *format_args,
        )


def with_provenance_headers(*names: str) -> dict[str, str]:
    """Map event columns to their headers, appending the two provenance columns that identify the raw source file."""
    return {column_name(header): header for header in (*names, DATASET, DATATYPE)}


def _union_outputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [rows.withColumn("output", F.lit(name)) for name, rows in tables.items()],
    )


@dataclass(frozen=True)
class _PendingFiles:
    """An output's pending ``files`` and their distinct ``states``, based on the log ``recorded`` before ``version``."""

    output: Output
    version: int
    recorded: DataFrame
    files: DataFrame
    states: Collection[str]

    def that_are(self, *states: str) -> DataFrame:
        return self.files.filter(F.col("state").isin(*states))


class Publisher:
    """Publishes silver and gold files idempotently: repeated or resumed runs skip completed files."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def publish(self, *outputs: Output, exhaustive: bool = False) -> DataFrame:
        """Write missing or stale files, and return ``n_rows`` for every ``file_path`` in the publish logs.

        If ``exhaustive`` is set, logged files that these outputs no longer include are superseded.
        """
        is_empty_lake = not any(
            map(self.lake.has, ("/records", f"/lake/{SILVER}", f"/lake/{GOLD}"))
        )
        self._place_recorded(outputs)
        changesets = (
            map(self._unwritten, outputs)
            if is_empty_lake
            else self._settle(outputs, exhaustive)
        )
        pending = [
            changeset
            for changeset in changesets
            if _STALE in changeset.states or _FOREIGN in changeset.states
        ]
        with self.lake.draft() as staging_dir:
            run_concurrently(
                self.lake.spark,
                [
                    partial(self._update, changeset, staging_dir)
                    for changeset in pending
                ],
            )
            self._place_recorded(outputs)
        return self._rows_of(map(self._record, outputs)).select("file_path", "n_rows")

    def publish_rows(
        self, product: TableProduct, datasets: DataFrame, rows: DataFrame
    ) -> None:
        """Publish rows that are already curated and materialized, skipping datasets with no rows."""
        digests = materialize(
            digest_by(
                rows.withColumnRenamed("dataset_filename", "file_path"), "file_path"
            )
        )
        non_empty_datasets = with_fingerprint(datasets.join(digests, "file_path"))
        self.publish(product.output(non_empty_datasets, lambda _: rows))

    def report(self, name: str, findings: DataFrame) -> None:
        """Commit ``(problem, path, detail)`` rows as a new version of ``reports/<name>``, and log them."""
        table = VersionedTable(self.lake.spark, f"{self.lake.root}/reports/{name}")
        table.commit(
            table.next_version(), rows=findings.select("problem", "path", "detail")
        )
        log_findings(table.read("rows", "problem string, path string"), "path")

    def _record(self, output: Output) -> VersionedTable:
        return VersionedTable(
            self.lake.spark, f"{self.lake.root}/records/{output.name}"
        )

    def _rows_of(self, logs: Iterable[VersionedTable]) -> DataFrame:
        spark = self.lake.spark
        paths = [log.location("rows") for log in logs if log.has("rows")]
        return (
            spark.read.load(paths, "parquet", _PUBLISH_LOG_SCHEMA)
            if paths
            else empty_dataframe(spark, _PUBLISH_LOG_SCHEMA)
        )

    def _place_recorded(self, outputs: Sequence[Output]) -> None:
        """Commit the staged files in the publish logs. Logging them first lets the next run finish an interrupted commit."""
        logs = map(self._record, outputs)
        if uncommitted_logs := [
            log for log in logs if log.has("rows") and not log.has_receipt(_COMMITTED)
        ]:
            self.lake.place(
                self._rows_of(uncommitted_logs).filter("staged IS NOT NULL")
            )
            for log in uncommitted_logs:
                log.commit(log.next_version(), _COMMITTED)

    def _unwritten(self, output: Output) -> _PendingFiles:
        """Mark all of an output's files as stale. Used for an empty lake, where no lookups are needed."""
        files = output.files.withColumn("state", F.lit(_STALE))
        return _PendingFiles(
            output,
            0,
            empty_dataframe(self.lake.spark, _PUBLISH_LOG_SCHEMA),
            files,
            [_STALE],
        )

    def _settle(
        self, outputs: Sequence[Output], exhaustive: bool
    ) -> list[_PendingFiles]:
        """Return the pending files in an existing lake, first superseding obsolete files if ``exhaustive`` is set."""
        changesets = self._judged(outputs)
        cleanup_changesets = [
            changeset
            for changeset in changesets
            if exhaustive and _UNWANTED in changeset.states
        ]
        if not cleanup_changesets:
            return changesets
        # A path can move between output types, so supersede all obsolete files before rechecking which files exist.
        run_concurrently(
            self.lake.spark,
            [partial(self._supersede, changeset) for changeset in cleanup_changesets],
        )
        return self._judged(outputs)

    def _supersede(self, changeset: _PendingFiles) -> None:
        self.lake.place(
            changeset.that_are(_UNWANTED).withColumn(
                "staged", F.array().cast("array<string>")
            )
        )
        retained_entries = changeset.recorded.join(
            changeset.output.files, "file_path", "left_semi"
        )
        self._record(changeset.output).commit(
            changeset.version, _COMMITTED, rows=retained_entries
        )

    def _judged(self, outputs: Sequence[Output]) -> list[_PendingFiles]:
        """Classify the files of all outputs by comparing them with the publish logs and the lake in one pass."""
        logs = {output.name: self._record(output) for output in outputs}
        versions = {name: log.next_version() for name, log in logs.items()}
        log_entries = {
            name: log.read("rows", _PUBLISH_LOG_SCHEMA) for name, log in logs.items()
        }
        expected_files = materialize(
            _union_outputs({output.name: output.files for output in outputs})
        )
        logged_files = _union_outputs(log_entries).withColumnRenamed(
            "fingerprint", "made_from"
        )
        existing_paths = self.lake.locate(expected_files).select("file_path").distinct()
        file_status = with_membership_flag(
            expected_files, existing_paths, "file_path", "is_there"
        ).withColumn("is_wanted", F.lit(True))
        file_status = file_status.join(logged_files, ["output", "file_path"], "full")
        is_up_to_date = F.col("made_from").eqNullSafe(F.col("fingerprint")) & F.expr(
            "is_there OR n_rows <=> 0"
        )
        state = (
            F.when(F.col("is_wanted").isNull(), _UNWANTED)
            .when(F.col("is_there") & F.col("made_from").isNull(), _FOREIGN)
            .when(~is_up_to_date, _STALE)
        )
        pending_files = materialize_partitioned(
            file_status.select(*expected_files.columns, state.alias("state")).dropna(
                subset="state"
            ),
            "output",
        )
        states = dict(
            pending_files.groupBy("output").agg(F.collect_set("state")).collect()
        )

        def build_changeset(output: Output) -> _PendingFiles:
            name = output.name
            files = pending_files.filter(F.col("output") == name)
            return _PendingFiles(
                output, versions[name], log_entries[name], files, states.get(name, [])
            )

        return [build_changeset(output) for output in outputs]

    def _update(self, changeset: _PendingFiles, staging_dir: str) -> None:
        output = changeset.output
        stale_files = changeset.that_are(_STALE)
        completed_entries = changeset.recorded.drop("staged").join(
            changeset.that_are(_STALE, _FOREIGN), "file_path", "left_anti"
        )
        if _FOREIGN in changeset.states:
            untracked_files = changeset.that_are(_FOREIGN)
            counts = count_pairs(
                self.lake,
                self.lake.locate(untracked_files.filter("index_name IS NOT NULL")),
            )
            untracked_entries = untracked_files.join(
                counts, "file_path", "left"
            ).select("file_path", "fingerprint", "n_pairs")
            completed_entries = completed_entries.union(untracked_entries)
        staged_entries = stale_files.join(
            self._stage(output, stale_files, staging_dir), "file_path", "left"
        ).select(
            "file_path",
            "fingerprint",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("staged", F.array()).alias("staged"),
        )
        self._record(output).commit(
            changeset.version,
            rows=staged_entries.unionByName(
                completed_entries, allowMissingColumns=True
            ),
        )

    def _stage(
        self, output: Output, stale_files: DataFrame, staging_dir: str
    ) -> DataFrame:
        """Stage silver and gold from the same rows in one shuffle, so a correction follows its original row in both."""
        rows = lookup_join(
            output.rows(stale_files),
            stale_files.select("file_path", "index_name", "content_key"),
            "content_key",
            "inner",
        )
        is_silver = F.col("index_name").isNull()
        text = F.when(is_silver, output.line).otherwise(
            format_pair(F.col("index_name"), output.body)
        )
        return self.lake.stage(
            staging_dir,
            rows,
            output.order,
            text,
            F.when(is_silver, F.lit(output.header).cast("string")),
        )
