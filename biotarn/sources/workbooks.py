"""Parse XLSX workbooks into rows of string cells.

A workbook is a non-splittable zip archive, so each one is read by a single task. Python only
extracts the raw values from the XML; all further processing happens in Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from biotarn.runtime.session import spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "file_path string, sheet string, row_no bigint, cells array<string>, error string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 2000
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    text = "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    """Return a cell's text or raw numeric string, or None for empty, boolean and error cells."""
    cell_type = cell.get("t")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is"))) or None
    if not raw_value or cell_type in ("b", "e"):
        return None
    return (shared_strings[int(raw_value)] or None) if cell_type == "s" else raw_value


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    values, column_no = {}, 0
    for cell in row.iterfind("{*}c"):
        if address := cell.get("r"):
            letters = _CELL_ADDRESS.fullmatch(address)[1]
            column_no = sum(
                26**i * (ord(letter) - ord("A") + 1)
                for i, letter in enumerate(reversed(letters))
            )
        else:
            column_no += 1
        values[column_no] = _parse_cell_value(cell, shared_strings)
    return [values.get(number) for number in range(1, max(values, default=0) + 1)]


def _iter_workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    with ZipFile(io.BytesIO(content)) as archive:
        relationships = _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        )
        parts = {
            r.get("Id"): posixpath.normpath(posixpath.join("/xl", r.get("Target")))[1:]
            for r in relationships
        }
        string_parts = [
            name
            for name in archive.namelist()
            if name.lower() == "xl/sharedstrings.xml"
        ]
        shared_strings = [
            _extract_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            (relationship_id,) = (
                value for key, value in sheet.items() if key.endswith("}id")
            )
            row_no = 0
            for row in _iter_elements(archive, parts[relationship_id], "row"):
                row_no = int(row.get("r", row_no + 1))
                yield sheet.get("name"), row_no, _parse_row_cells(row, shared_strings)


def _parse_workbook(path: str, content: bytes) -> list[pa.RecordBatch]:
    """Parse a workbook into record batches, buffering all rows so that a corrupt file returns only an error row."""
    batches, rows = [], []
    try:
        for sheet, row_no, cells in _iter_workbook_rows(content):
            rows.append(
                {"file_path": path, "sheet": sheet, "row_no": row_no, "cells": cells}
            )
            if len(rows) == _ROWS_PER_BATCH:
                batches.append(pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA))
                rows = []
        return [*batches, pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)]
    except MemoryError:
        raise
    except Exception as error:
        error_row = {"file_path": path, "error": f"{type(error).__name__}: {error}"}
        return [pa.RecordBatch.from_pylist([error_row], _ARROW_SCHEMA)]


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"]):
            yield from _parse_workbook(path.as_py(), content.as_py())


def parse_workbooks(workbook_files: DataFrame) -> DataFrame:
    """Parse every sheet of the ``(file_path, file_bytes)`` workbooks into rows.

    Cells keep their column position, and missing cells are null. An unreadable workbook produces a
    single row with ``error`` set; that column is null on all other rows.
    """
    return spread(
        workbook_files.select("file_path", "file_bytes"), "file_path"
    ).mapInArrow(_parse_workbook_batches, SCHEMA)
