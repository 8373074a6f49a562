"""Versioned Parquet tables with atomic commits.

Each commit writes a ``version-<n>`` directory with one or more named tables (parts), such as new rows
and rejected rows. Earlier versions are retained, so a reader or an interrupted job always finds a complete one.

Each version has a small manifest, ``contents.json``, that locates the current data of every table, so
readers never scan the history. Tables that are updated by key are hash-bucketed, and a commit
rewrites only the affected buckets.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biotarn.runtime import filesystem
from biotarn.runtime.session import empty_dataframe, run_concurrently, get_task_count

_VERSION_PREFIX = "version-"
_CONTENTS_FILE = "contents.json"


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: rows are hashed by ``keys`` into ``count`` buckets; ``touched`` lists the affected ones."""

    keys: Sequence[str]
    count: int
    touched: Collection[int] = ()

    def number(self) -> Column:
        """Return an expression for a row's bucket id."""
        return (
            F.pmod(F.xxhash64(*self.keys), F.lit(self.count))
            .cast("int")
            .alias("bucket")
        )


class VersionedTable:
    """A versioned table stored under ``path``. If two jobs commit the same version, the second fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self._known: tuple[int, dict] | None = None

    def _folder(self, version: int, *subpaths: str) -> str:
        return posixpath.join(self.path, f"{_VERSION_PREFIX}{version:010d}", *subpaths)

    def _newest(self) -> tuple[int, dict]:
        """Return the latest version (-1 if there is none) and its manifest.

        The directory is listed once; later calls only probe for the next version. For each table,
        ``parts`` holds the ``runs`` of consecutive versions that wrote it or, if it is bucketed, the
        version of each of its non-empty ``buckets``.
        """
        if self._known is None:
            latest_dir = max(
                filesystem.child_names(self.spark, self.path, f"{_VERSION_PREFIX}*"),
                default=f"{_VERSION_PREFIX}-1",
            )
            version = int(latest_dir.removeprefix(_VERSION_PREFIX))
            manifest = None
        else:
            version, manifest = self._known
        while filesystem.exists(self.spark, self._folder(version + 1)):
            version, manifest = version + 1, None
        if version < 0:
            manifest = {"receipt": None, "parts": {}}
        elif manifest is None:
            manifest = json.loads(
                filesystem.read_file(self.spark, self._folder(version, _CONTENTS_FILE))
            )
        self._known = version, manifest
        return self._known

    def _entry(self, part: str) -> dict:
        return self._newest()[1]["parts"].get(part, {})

    def _load(
        self, part: str, paths: list[str], schema: StructType | str | None
    ) -> DataFrame:
        if schema is None:
            if not self.has(part):
                raise FileNotFoundError(f"{self.path} has no table {part} yet")
            schema = self._entry(part)["schema"]
        return (
            self.spark.read.load(paths, "parquet", schema)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def next_version(self) -> int:
        """Return the next commit's version number. Call this before reading the data the commit depends on."""
        return self._newest()[0] + 1

    def read(
        self,
        part: str = "rows",
        schema: StructType | str | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read the current ``part``, optionally pruned to the affected ``buckets``.

        If ``schema`` is given, a part that was never written reads as empty.
        """
        entry = self._entry(part)
        if "buckets" not in entry:
            return self._load(part, [self.location(part)] if entry else [], schema)
        bucket_ids = (
            entry["buckets"].keys() & map(str, buckets.touched)
            if buckets
            else entry["buckets"]
        )
        return self._load(
            part,
            [
                self._folder(entry["buckets"][n], part, f"bucket={n}")
                for n in bucket_ids
            ],
            schema,
        )

    def read_all(self, part: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the union of all versions of an append-only ``part``."""
        entry = self._entry(part)
        versions = [
            version
            for first, last in entry.get("runs", [])
            for version in range(first, last + 1)
        ]
        return self._load(
            part, [self._folder(version, part) for version in versions], schema
        )

    def touched_by(self, changes: DataFrame, keys: Sequence[str]) -> Buckets:
        """Return the buckets affected by ``changes``. The initial bucket count is the session's task count."""
        bucket_spec = Buckets(
            keys, self._newest()[1].get("n_buckets") or get_task_count(self.spark)
        )
        bucket_rows = changes.select(bucket_spec.number()).distinct().collect()
        return Buckets(keys, bucket_spec.count, [row.bucket for row in bucket_rows])

    def has(self, part: str) -> bool:
        """Return whether any version contains ``part``."""
        return bool(self._entry(part))

    def has_receipt(self, receipt: str) -> bool:
        """Return whether the latest commit used ``receipt`` as its idempotency key."""
        return self._newest()[1]["receipt"] == receipt

    def location(self, part: str) -> str:
        """Return the directory of the latest version of ``part``."""
        if not self.has(part):
            raise FileNotFoundError(f"{self.path} has no {part} yet")
        return self._folder(self._entry(part)["runs"][-1][1], part)

    def unused(self, part: str) -> list[str]:
        """List the obsolete directories of ``part`` that predate its last overwrite."""
        old_versions = range(self._entry(part)["runs"][0][0] if self.has(part) else 0)
        return [
            path
            for version in old_versions
            if filesystem.exists(self.spark, path := self._folder(version, part))
        ]

    @contextmanager
    def writing(self, version: int, part: str) -> Iterator[str]:
        """Yield a staging directory for files of any format, and commit it as ``part`` of ``version`` on success."""
        with self._committing(version, None) as (staging_dir, manifest):
            yield posixpath.join(staging_dir, part)
            manifest["parts"][part] = {"runs": [[version, version]]}

    def commit(
        self,
        version: int,
        receipt: str | None = None,
        restated: Collection[str] = (),
        **parts: DataFrame | tuple[DataFrame, Buckets],
    ) -> None:
        """Atomically write the named tables as ``version``.

        ``receipt`` is an idempotency key that lets a retried job detect that it has already committed.
        A DataFrame paired with :class:`Buckets` overwrites only those buckets. Tables in ``restated``
        are overwritten, so :meth:`read_all` no longer includes their earlier versions.
        """
        with self._committing(version, receipt) as (staging_dir, manifest):

            def write_part(
                part: str, df: DataFrame, buckets: Buckets | None = None
            ) -> None:
                entry = manifest["parts"].setdefault(part, {})
                part_dir = posixpath.join(staging_dir, part)
                entry["schema"] = df.schema.toNullable().toDDL()
                if buckets:
                    manifest["n_buckets"] = buckets.count
                    unchanged = {
                        n: v
                        for n, v in entry.get("buckets", {}).items()
                        if int(n) not in buckets.touched
                    }
                    entry["buckets"] = unchanged | dict.fromkeys(
                        self._write_buckets(df, buckets, part_dir), version
                    )
                    return
                df.write.options(**filesystem.NO_CHECKSUM_FILE_OPTIONS).parquet(
                    part_dir
                )
                runs = entry["runs"] = [] if part in restated else entry.get("runs", [])
                runs.append(
                    [
                        (
                            runs.pop()[0]
                            if runs and runs[-1][1] == version - 1
                            else version
                        ),
                        version,
                    ]
                )

            write_args = {
                part: data if isinstance(data, tuple) else (data,)
                for part, data in parts.items()
            }
            run_concurrently(
                self.spark,
                [partial(write_part, part, *args) for part, args in write_args.items()],
            )

    def _write_buckets(
        self, df: DataFrame, buckets: Buckets, part_dir: str
    ) -> list[str]:
        bucketed_df = df.select("*", buckets.number()).repartitionById(
            buckets.count, "bucket"
        )
        bucketed_df.write.options(**filesystem.NO_CHECKSUM_FILE_OPTIONS).partitionBy(
            "bucket"
        ).parquet(part_dir)
        return [
            name.removeprefix("bucket=")
            for name in filesystem.child_names(self.spark, part_dir, "bucket=*")
        ]

    @contextmanager
    def _committing(
        self, version: int, receipt: str | None
    ) -> Iterator[tuple[str, dict]]:
        manifest = deepcopy(self._newest()[1]) | {"receipt": receipt}
        with filesystem.publishing(self.spark, self._folder(version)) as staging_dir:
            yield staging_dir, manifest
            filesystem.write_new_file(
                self.spark,
                posixpath.join(staging_dir, _CONTENTS_FILE),
                json.dumps(manifest).encode(),
            )
