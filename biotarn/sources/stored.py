"""Executor-side access to lake files through PyArrow.

Spark's built-in sources list an entire tree in one process and skip empty files and names that start
with an underscore or a dot, and its writers generate their own file names. The lake needs to read and
write every file at its exact path.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from biotarn.functions.paths import PART_NAME, PART_PATH_PATTERN

COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_INTERNAL_PATH_PATTERN = re.compile(
    r"/_(draft|superseded)-[0-9a-f]{32}(/|$)|/_SUCCESS$|/\.[^/]+\.crc$"
)
_BYTE_ORDER_MARK = "\ufeff".encode()
_BUFFER_BYTES = 2**16


class StorageRoot:
    """File operations under a root directory qualified by Spark. All paths are relative to that root."""

    def __init__(self, folder: str):
        scheme, _, rest = folder.partition(":")
        self._uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"

    @cached_property
    def _mounted(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    @property
    def _files(self) -> fs.FileSystem:
        return self._mounted[0]

    def _full(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path} leads out of the lake")
        return posixpath.join(self._mounted[1], path.lstrip("/")).rstrip("/")

    def _kind(self, path: str) -> fs.FileType:
        return self._files.get_file_info(self._full(path)).type

    def walk(
        self, folder: str, max_dirs: float = float("inf")
    ) -> Iterator[tuple[str, int | None]]:
        """Recursively yield each file's path and size, skipping staged, archived, checksum and marker files.

        After listing ``max_dirs`` directories, yield the unvisited directories with a size of ``None``.
        """
        pending_dirs, n_listed = deque([folder]), 0
        while pending_dirs and n_listed < max_dirs:
            parent = pending_dirs.popleft()
            n_listed = n_listed + 1
            for entry in self._files.get_file_info(
                fs.FileSelector(self._full(parent), allow_not_found=True)
            ):
                if _INTERNAL_PATH_PATTERN.search(path := f"{parent}/{entry.base_name}"):
                    continue
                if entry.is_file:
                    yield path, entry.size
                else:
                    pending_dirs.append(path)
        yield from ((path, None) for path in pending_dirs)

    def parts(self, path: str) -> list[tuple[str, int]]:
        """Return the path and size of a single file or each of its part files, or an empty list if it is missing."""
        entry = self._files.get_file_info(self._full(path))
        if entry.type != fs.FileType.Directory:
            return [(path, entry.size)] if entry.is_file else []
        return [
            (part, size)
            for part, size in self.walk(path)
            if re.search(PART_PATH_PATTERN, f"/{part}")
        ]

    def content(self, path: str) -> pa.Buffer:
        """Read an entire file into a buffer, using a memory map on local file systems."""
        opener = (
            pa.memory_map
            if isinstance(self._files, fs.LocalFileSystem)
            else self._files.open_input_file
        )
        with opener(self._full(path)) as file:
            return file.read_buffer()

    def lines(self, path: str, start: int = 0) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, line)`` for each line starting at or after byte ``start``, keeping line endings."""
        if start:
            stream = self._files.open_input_file(self._full(path))
            stream.seek(start - 1)
        else:
            stream = self._files.open_input_stream(
                self._full(path),
                "detect" if re.search(COMPRESSED_FILE_PATTERN, path) else None,
            )
        with io.BufferedReader(stream, _BUFFER_BYTES) as file:
            offset = start and start - 1 + len(file.readline())
            for line in file:
                yield offset, line if offset else line.removeprefix(_BYTE_ORDER_MARK)
                offset += len(line)

    def create(self, path: str) -> pa.NativeFile:
        """Open a file for writing, inferring compression from its extension."""
        self._files.create_dir(posixpath.dirname(self._full(path)))
        compression = "detect" if re.search(COMPRESSED_FILE_PATTERN, path) else None
        return self._files.open_output_stream(
            self._full(path), compression, _BUFFER_BYTES
        )

    def stage(
        self,
        staging_dir: str,
        path: str,
        header: bytes,
        rows: Iterable[bytes],
        part_bytes: int,
    ) -> Iterator[tuple[str, int]]:
        """Write the rows for ``path`` to new part files in ``staging_dir``, yielding each part's path and row count."""
        rows = iter(rows)
        for first_row in rows:
            staged_path = (
                f"{staging_dir}/{uuid.uuid4().hex}{posixpath.splitext(path)[1]}"
            )
            n_rows = 0
            n_bytes = 0
            with io.BufferedWriter(self.create(staged_path), _BUFFER_BYTES) as file:
                file.write(header)
                for n_rows, row in enumerate(chain([first_row], rows), 1):
                    if (n_bytes := n_bytes + file.write(row)) >= part_bytes:
                        break
            yield staged_path, n_rows

    def place(self, path: str, staged_paths: Sequence[str], archive_dir: str) -> None:
        """Publish ``staged_paths`` to ``path`` with one atomic rename, or remove ``path`` if there are none.

        Any existing file is moved under ``archive_dir``. Retries are safe and run only the unfinished steps.
        """
        name = posixpath.basename(path)
        source_path = staged_paths[0] if staged_paths else None
        if len(staged_paths) > 1:
            source_path = f"{staged_paths[0]}.parts"
            for part_no, part in enumerate(staged_paths, 1):
                self._move(part, f"{source_path}/{PART_NAME % (part_no, name)}")
        if source_path and self._kind(source_path) == fs.FileType.NotFound:
            return
        if self._kind(path) == fs.FileType.Directory and len(self.parts(path)) < len(
            list(self.walk(path))
        ):
            raise IsADirectoryError(f"{path} is a folder of other files")
        self._move(path, f"{archive_dir}/{path.lstrip('/')}")
        if source_path:
            self._move(source_path, path)

    def _move(self, source: str, target: str) -> None:
        if self._kind(source) != fs.FileType.NotFound:
            self._files.create_dir(posixpath.dirname(self._full(target)))
            self._files.move(self._full(source), self._full(target))
