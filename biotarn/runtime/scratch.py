"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from biotarn.runtime import filesystem
from biotarn.runtime.reporting import log
from biotarn.runtime.session import is_local, run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar(
    "folder of the enclosing scratch scope", default=None
)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="biotarn-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output path."""
    path = posixpath.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    log.info("writing to %s", path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder, deleted when the enclosing :func:`scratch_scope` or application ends."""
    if scope_folder := _scope.get():
        return posixpath.join(scope_folder, uuid.uuid4().hex)
    return filesystem.create_temp_folder(spark, get_shared_folder(spark))


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").options(**filesystem.NO_CHECKSUM_FILE_OPTIONS).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a :func:`new_scratch_path` and read them back, so they are computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


def materialize_partitioned(rows: DataFrame, label: str) -> DataFrame:
    """:func:`materialize`, partitioned by the low-cardinality string column ``label`` to enable partition pruning."""
    folder = new_scratch_path(rows.sparkSession)
    rows.write.mode("append").options(
        **filesystem.NO_CHECKSUM_FILE_OPTIONS
    ).partitionBy(label).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute``, then delete the intermediate tables it created."""
    folder = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), folder)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, rows) for rows in tables]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of :func:`materialize` for variants, whose numeric types Parquet may change."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that streaming micro-batches do not fill the shared folder."""
    with filesystem.draft_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
