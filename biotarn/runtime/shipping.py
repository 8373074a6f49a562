"""Distribute this library to executors that do not have it installed."""

from __future__ import annotations

import io
import posixpath
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from biotarn.runtime import filesystem
from biotarn.runtime.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]

_lock = Lock()
_shipped_app_ids: set[str] = set()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. Call this before building a plan that runs its Python code there."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId not in _shipped_app_ids:
            path = posixpath.join(
                filesystem.create_temp_folder(spark, get_shared_folder(spark)),
                "biotarn-modules.zip",
            )
            filesystem.write_new_file(spark, path, _build_package_archive())
            context.addPyFile(filesystem.qualify_path(spark, path))
            _shipped_app_ids.add(context.applicationId)
