"""Helpers for writing input files, inspecting job output and injecting job failures."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from biotarn.runtime import filesystem
from biotarn.sources.lake import Lake


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(name: str) -> Iterator[None]:
    """Inject and expect a failure just before a fully written folder is published to a path containing ``name``."""
    original_rename = filesystem.rename_folder

    def rename_or_fail(spark, source: str, target: str) -> None:
        if name in target:
            # Leave the staging folder orphaned, since a killed job cannot clean it up.
            original_rename(spark, source, source[:-4] + "dead")
            raise Stopped(target)
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(filesystem, "rename_folder", rename_or_fail)
        yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)


@contextmanager
def stopped_before_placing(name: str) -> Iterator[None]:
    """Inject and expect a failure after publishing all staged files except those whose path contains ``name``."""

    def place_or_fail(lake: Lake, staged_df, original_place=Lake.place) -> None:
        is_excluded = F.col("file_path").contains(name)
        original_place(lake, staged_df.filter(~is_excluded))
        if not staged_df.filter(is_excluded).isEmpty():
            raise Stopped(name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Lake, "place", place_or_fail)
        yield


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write ``files``, keyed by path relative to ``root``, and return the root path."""
    for path, content in files.items():
        file = root / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def make_bulk_text(index_name: str, *documents: dict) -> str:
    """Return bulk NDJSON text with an index action line before each document."""
    return "".join(
        f'{{"index":{{"_index":"{index_name}"}}}}\n{json.dumps(document)}\n'
        for document in documents
    )


def parts(root: Path, pattern: str = "*") -> list[Path]:
    """Return the published files that match ``pattern`` or are under a matching folder, sorted by path."""
    files = {
        file
        for match in root.glob(pattern)
        for file in [match, *match.rglob("*")]
        if file.is_file()
    }
    return sorted(
        file
        for file in files
        if not re.search(r"/_(draft|superseded)-|\.crc$|/_SUCCESS$", str(file))
    )


def lines(root: Path, pattern: str) -> list[str]:
    """Return the lines of the published files selected by :func:`parts`."""
    return [
        line
        for file in parts(root, pattern)
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def get_modification_times(root: Path) -> dict[Path, int]:
    """Return the modification time of each published file, in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in parts(root)}
