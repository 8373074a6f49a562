"""Read and write tab- and semicolon-delimited files with a header, ``NA`` for null, ISO dates and doubled quotes.

Each file is parsed independently. Any line ending terminates a row, and a quote is special only
at the start of a cell. Files are read in parallel splits, falling back to a single task when a
quoted cell crosses a split boundary.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.functions.cells import MISSING, quoted_col
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import spread
from biotarn.runtime.tasks import map_rows
from biotarn.sources.lake import END_OF_FILE, Lake, plan_splits
from biotarn.sources.stored import StorageRoot

TAB = "\t"
SEMICOLON = ";"

_UNCLOSED_QUOTE_ERROR = "a quoted cell is never closed"
_SPLIT_COUNTS_SCHEMA = "file_path string, stored string, start bigint, end bigint, n_rows bigint, error string"


@dataclass(frozen=True)
class FileLayout:
    """Layout of a delimited file. ``headers`` maps each column to its header; the column name is also accepted."""

    separator: str
    headers: Mapping[str, str]
    optional: Collection[str] = ()


class ReadResult(NamedTuple):
    """Parsed ``rows`` from readable files, plus the ``file_path`` and ``error`` of each ``unreadable`` file."""

    rows: DataFrame
    unreadable: DataFrame


def format_line(columns: Iterable[str], separator: str) -> Column:
    """Format a row's ``columns`` as one delimited line."""
    dialect = {"sep": separator, "escape": '"', "nullValue": MISSING}
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.to_csv(
        F.struct(*[quoted_col(name).cast("string") for name in columns]),
        dialect | whitespace_options,
    )


def write_delimited(
    lake: Lake, rows: DataFrame, separator: str, columns: Sequence[str]
) -> None:
    """Write the ``columns`` of each row to its ``file_path``, ordered by ``row_no``."""
    lake.write(
        rows,
        ["row_no"],
        format_line(columns, separator),
        F.lit(separator.join(columns)),
    )


def _read_records(
    root: StorageRoot, separator: str, stored: str, start: int, end: int
) -> Iterator[list[str]]:
    """Yield the records in a split, skipping blank lines. The split must end on a record boundary."""
    csv.field_size_limit(2**31 - 1)
    split_lines = takewhile(
        lambda offset_line: offset_line[0] < end, root.lines(stored, start)
    )
    lines = (
        part.decode(errors="replace")
        for _, line in split_lines
        for part in line.splitlines(keepends=True)
    )
    # Append a blank sentinel line: it parses as an empty record unless a quoted cell is still open.
    for record in csv.reader(chain(lines, ["\n"]), delimiter=separator):
        if record:
            yield record
    if record:
        raise csv.Error(_UNCLOSED_QUOTE_ERROR)


def _get_column_positions(
    root: StorageRoot, layout: FileLayout, stored: str
) -> list[int | None]:
    """Return each layout column's position in the file header, or ``None`` for a missing optional column."""
    cells = [
        cell.strip(" ")
        for cell in next(
            _read_records(root, layout.separator, stored, 0, END_OF_FILE), []
        )
    ]
    positions = {
        name: next(
            (
                cells.index(candidate)
                for candidate in (header, name)
                if candidate in cells
            ),
            None,
        )
        for name, header in layout.headers.items()
    }
    if missing := [
        layout.headers[name]
        for name, pos in positions.items()
        if pos is None and name not in layout.optional
    ]:
        raise csv.Error(f"it lacks the declared columns {', '.join(missing)}")
    return list(positions.values())


def _count_rows(
    root: StorageRoot,
    layout: FileLayout,
    file_path: str,
    stored: str,
    start: int,
    end: int,
) -> Iterator[tuple]:
    try:
        _get_column_positions(root, layout, stored)
        result = (
            sum(1 for _ in _read_records(root, layout.separator, stored, start, end))
            - (start == 0),
            None,
        )
    except csv.Error as error:
        result = None, str(error)
    yield file_path, stored, start, end, *result


def _read(
    root: StorageRoot,
    layout: FileLayout,
    file_path: str,
    stored: str,
    start: int,
    end: int,
    before: int,
) -> Iterator[tuple]:
    positions = [
        END_OF_FILE if pos is None else pos
        for pos in _get_column_positions(root, layout, stored)
    ]
    records = islice(
        _read_records(root, layout.separator, stored, start, end), start == 0, None
    )
    for row_no, record in enumerate(records, before + 1):
        num_cells = len(record)
        yield file_path, row_no, *[
            record[pos] or None if pos < num_cells else None for pos in positions
        ]


def read_delimited(
    lake: Lake, stored_files: DataFrame, layout: FileLayout
) -> ReadResult:
    """Read delimited files into ``file_path``, a 1-based ``row_no`` and raw string columns.

    Columns are resolved against each file's header, so files may order them differently or have extras.
    A file with a missing required column or an unclosed quote yields no rows and is reported as unreadable.
    A first pass counts the rows in each split, so that the second can assign row numbers without a shuffle.
    """
    count_split_rows = partial(
        map_rows,
        work=partial(_count_rows, lake.files, layout),
        schema=_SPLIT_COUNTS_SCHEMA,
    )
    ends_mid_cell = F.col("error").eqNullSafe(_UNCLOSED_QUOTE_ERROR) & (
        F.col("end") < END_OF_FILE
    )
    split_counts = count_split_rows(plan_splits(stored_files)).withColumn(
        "whole", F.max(ends_mid_cell).over(Window.partitionBy("stored"))
    )
    split_counts = materialize(split_counts)
    unsplittable_files = split_counts.filter("whole AND start = 0").select(
        "file_path", "stored", "start", F.lit(END_OF_FILE)
    )
    row_counts = (
        split_counts.filter("NOT whole")
        .drop("whole")
        .union(count_split_rows(spread(unsplittable_files, "stored")))
    )

    file_window = Window.partitionBy("file_path")
    before = F.sum("n_rows").over(file_window.orderBy("stored", "start")) - F.col(
        "n_rows"
    )
    valid_splits = row_counts.withColumns(
        {"before": before, "error": F.min("error").over(file_window)}
    ).filter("error IS NULL")
    schema = ", ".join(
        [
            "file_path string, row_no bigint",
            *[f"`{name}` string" for name in layout.headers],
        ]
    )
    rows = map_rows(
        spread(valid_splits.drop("n_rows", "error"), "stored", "start"),
        partial(_read, lake.files, layout),
        schema,
    )
    return ReadResult(
        rows,
        row_counts.groupBy("file_path").agg(F.min("error").alias("error")).dropna(),
    )
