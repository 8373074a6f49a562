"""File system operations that Spark's readers and writers do not provide.

Existing files are never overwritten. Output is staged under a hidden name and published with a
single atomic rename, so readers never see partial output, even if a job fails midway.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Writer options that disable Hadoop's checksum sidecar files in local and mounted folders.
# Checksum files double the file count and make a text file unreadable after a manual edit.
NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system's scheme and host."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _list_children(spark: SparkSession, folder: str, pattern: str):
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly under ``folder`` that match a glob, or an empty list if it does not exist."""
    return sorted(
        child.getPath().getName() for child in _list_children(spark, folder, pattern)
    )


def has_child(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any name directly under ``folder`` matches a glob."""
    return len(_list_children(spark, folder, pattern)) > 0


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if ``target`` already exists."""
    filesystem, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    renamed = not filesystem.exists(target_path) and filesystem.rename(
        source_path, target_path
    )
    # Race condition: if the target is created after the check, rename moves the source into it and reports success.
    if not renamed or exists(spark, posixpath.join(target, posixpath.basename(source))):
        raise FileExistsError(f"could not create {target}: has another job written it?")


@contextmanager
def draft_folder(
    spark: SparkSession, parent: str, keep_on_failure: bool = False
) -> Iterator[str]:
    """Yield a hidden staging path under ``parent``, deleted on exit unless the block fails with ``keep_on_failure``."""
    staging_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve(spark, staging_path)
    skip_cleanup = keep_on_failure
    try:
        yield staging_path
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            filesystem.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to write to, and rename it to ``path`` when the block succeeds.

    The staging folder is deleted if the block fails.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    with draft_folder(
        spark, posixpath.dirname(qualify_path(spark, path))
    ) as staging_path:
        yield staging_path
        rename_folder(spark, staging_path, path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder under ``parent`` that is removed when the application ends."""
    path = posixpath.join(parent, f"intermediate-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path
