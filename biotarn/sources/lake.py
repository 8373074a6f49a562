"""File system data lake with distributed file listing, splitting and writing.

A lake path such as ``/lake/2_silver/x1/data_1/events.tsv`` refers to a single file or a directory of
part files under the root. *Stored files* DataFrames hold that logical ``file_path``, the physical
``stored`` path of the file or part, and its ``size``. The listing is never collected into one process.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, count, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.functions.paths import PART_PATH_PATTERN
from biotarn.runtime import filesystem
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import apply_defaults, spread, get_task_count
from biotarn.runtime.tasks import map_partitions, map_rows, rows_of
from biotarn.sources.stored import COMPRESSED_FILE_PATTERN, StorageRoot

SPLIT_BYTES = 2**23
PART_BYTES = 2**27
ROWS_PER_BLOCK = 4096
END_OF_FILE = 2**62

STORED_FILES_SCHEMA = "file_path string, stored string, size bigint"

# Maximum directories listed per input directory in each pass, before the remainder is repartitioned.
_LISTING_STEPS = (8, 256, math.inf)


def plan_splits(stored_files: DataFrame) -> DataFrame:
    """Split stored files into byte ranges ``[start, end)`` and distribute them across partitions."""
    max_start = F.when(F.col("stored").rlike(COMPRESSED_FILE_PATTERN), 0).otherwise(
        F.greatest(F.col("size") - 1, F.lit(0))
    )
    splits = stored_files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(SPLIT_BYTES)))
    )
    end = F.when(
        F.col("start") + SPLIT_BYTES <= max_start, F.col("start") + SPLIT_BYTES
    ).otherwise(END_OF_FILE)
    return spread(
        splits.select("file_path", "stored", "start", end.alias("end")),
        "stored",
        "start",
    )


def _stage(
    root: StorageRoot, draft: str, part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    partition_id = TaskContext.get().partitionId()
    part_counter = count()
    for (path, header), rows in groupby(
        chain.from_iterable(map(rows_of, batches)), lambda row: row[:2]
    ):
        parts = root.stage(
            draft, path, header or b"", (row[2] for row in rows), part_bytes
        )
        yield [
            (path, partition_id, next(part_counter), staged_path, n_rows)
            for staged_path, n_rows in parts
        ]


class Lake:
    """A data lake under ``root``, on any PyArrow-supported file system with atomic renames."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.files = StorageRoot(self.root)

    def has(self, folder: str) -> bool:
        """Return whether a directory, such as ``/lake/3_gold``, exists."""
        return filesystem.exists(self.spark, self.root + folder)

    def list_files(self, zone: str | None = None) -> DataFrame:
        """Recursively list the stored files under the root or in a zone, including empty and hidden files.

        A missing zone is treated as empty. A missing root raises an error, so that a mistyped
        path is not mistaken for an empty lake.
        """
        if not self.has(""):
            raise FileNotFoundError(f"there is no lake at {self.root}")
        storage = self.files

        def expand_entry(max_dirs: float, path: str, size: int | None):
            return storage.walk(path, max_dirs) if size is None else [(path, size)]

        start_path = F.lit(f"/lake/{zone}" if zone else "")
        entries = self.spark.range(1, numPartitions=1).select(
            start_path, F.lit(None).cast("bigint")
        )
        for step, max_dirs in enumerate(_LISTING_STEPS):
            partitioned = spread(entries, "stored") if step else entries
            entries = map_rows(
                partitioned,
                partial(expand_entry, max_dirs),
                "stored string, size bigint",
            )
        return entries.select(
            F.regexp_replace("stored", PART_PATH_PATTERN, "/$1").alias("file_path"),
            "stored",
            "size",
        )

    def locate(self, requested: DataFrame) -> DataFrame:
        """Return the stored files for each existing ``file_path`` in ``requested``, listing only those paths."""
        storage = self.files
        paths = spread(requested.select("file_path").dropna().distinct(), "file_path")
        return map_rows(
            paths,
            lambda path: [(path, *part) for part in storage.parts(path)],
            STORED_FILES_SCHEMA,
        )

    def contents(self, stored_files: DataFrame) -> DataFrame:
        """Read non-splittable files in full as ``(file_path, file_bytes)`` rows."""
        storage = self.files

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
            for path, stored_path in chain.from_iterable(map(rows_of, batches)):
                yield [(path, storage.content(stored_path).to_pybytes())]

        partitioned = spread(stored_files.select("file_path", "stored"), "stored")
        return map_partitions(
            partitioned, read_files, "file_path string, file_bytes binary"
        )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new hidden directory for :meth:`stage`. It is kept on failure so a later run can publish its files."""
        with filesystem.draft_folder(
            self.spark, self.root, keep_on_failure=True
        ) as folder:
            yield folder.removeprefix(self.root)

    def stage(
        self,
        draft: str,
        rows: DataFrame,
        order: Sequence[str],
        text: Column,
        header: Column,
    ) -> DataFrame:
        """Stage each row's ``text`` as a line of its ``file_path``; return ``n_rows`` and ``staged`` parts per file.

        ``order`` lists the sort columns within a file and must end with a row number. Blocks of rows are
        range-partitioned, so small files usually stay in one part and large ones split into consecutive
        parts, each starting with ``header`` unless it is null. Only parts from successful tasks are returned.
        """
        block_id = F.floor(F.col(order[-1]) / ROWS_PER_BLOCK)
        partitioned = rows.repartitionByRange(
            get_task_count(self.spark), "file_path", *order[:-1], block_id
        )
        lines = partitioned.sortWithinPartitions("file_path", *order).select(
            "file_path",
            *[F.concat(line, F.lit("\n")).cast("binary") for line in (header, text)],
        )
        schema = (
            "file_path string, task int, serial bigint, staged string, n_rows bigint"
        )
        parts = map_partitions(
            lines.toDF("path", "header", "text"),
            partial(_stage, self.files, draft, PART_BYTES),
            schema,
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("task", "serial", "staged"))
        )
        return parts.groupBy("file_path").agg(
            F.sum("n_rows").alias("n_rows"), sorted_parts["staged"].alias("staged")
        )

    def place(self, staged_files: DataFrame) -> None:
        """Publish each file's ``staged`` parts to its ``file_path``. Idempotent and atomic per file.

        Existing files are moved to a new ``_superseded-<id>`` directory under the root, never overwritten.
        """
        storage = self.files
        archive_dir = f"/_superseded-{uuid.uuid4().hex}"

        def publish_file(path: str, parts: list[str]) -> list[tuple]:
            storage.place(path, parts, archive_dir)
            return []

        published = map_rows(
            spread(staged_files.select("file_path", "staged"), "file_path"),
            publish_file,
            "file_path string",
        )
        published.write.format("noop").mode("append").save()

    def write(
        self, rows: DataFrame, order: Sequence[str], text: Column, header: Column
    ) -> None:
        """Write files with :meth:`stage`, then publish them with :meth:`place`."""
        with self.draft() as draft:
            self.place(materialize(self.stage(draft, rows, order, text, header)))
