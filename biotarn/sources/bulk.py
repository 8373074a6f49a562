"""Read and format search server bulk files, which alternate action lines and document lines.

Actions and documents are distinguished only by position. Lines ``2k-1`` and ``2k`` form pair ``k``,
so a malformed line invalidates only its own pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.functions import paths
from biotarn.functions.json_text import encode_object, is_object, member
from biotarn.operators.columns import with_columns_once
from biotarn.runtime.session import spread
from biotarn.runtime.tasks import map_rows
from biotarn.sources.lake import Lake, plan_splits
from biotarn.sources.stored import StorageRoot

STATUS_LOADED = "loaded"
STATUS_BAD_ACTION = "bad_action"
STATUS_BAD_DOCUMENT = "bad_document"

WRITE_OPTIONS = {
    "mapreduce.output.basename": f"{paths.BULK_FILE_MARKER}part",
    "maxRecordsPerFile": 100_000,
}

# Fast path: nearly all action lines match this pattern and need no JSON parsing.
_STANDARD_ACTION_PATTERN = r'^\{"index":\{"_index":"([\w.-]+)"\}\}\z'


def build_action_line(index_name: Column) -> Column:
    """Build the action line that adds a document to an index."""
    return encode_object({"index": F.struct(index_name.alias("_index"))})


def format_pair(index_name: Column, body: Column) -> Column:
    """Format an action and its document as a single value, so that writers cannot separate them."""
    single_line_body = F.replace(
        F.replace(body, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    return F.concat(build_action_line(index_name), F.lit("\n"), single_line_body)


def parse_index_name(action_line: Column | str) -> Column:
    """Extract the index name from an action line, or return null if it has none."""
    regex_match = F.get(
        F.regexp_extract_all(action_line, F.lit(_STANDARD_ACTION_PATTERN), 1), 0
    )
    return F.coalesce(regex_match, member(action_line, "index", "_index"))


def filter_bulk_files(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` is a bulk file, excluding notes, drafts and other files."""
    return rows.filter(paths.is_bulk_file("file_path"))


def find_bulk_files(lake: Lake, zone: str | None = None) -> DataFrame:
    """Recursively list the bulk files under the lake root or a zone, regardless of file or folder name prefix."""
    return filter_bulk_files(lake.list_files(zone))


def _count_lines(
    root: StorageRoot, file_path: str, stored: str, start: int, end: int
) -> Iterator[tuple]:
    yield file_path, stored, start, sum(
        1
        for _ in takewhile(
            lambda offset_line: offset_line[0] < end, root.lines(stored, start)
        )
    )


def _count_pairs_per_split(lake: Lake, stored_files: DataFrame) -> DataFrame:
    """Count the pairs starting in each split (``n_pairs``) and flag splits that start mid-pair (``opens_with_body``)."""
    schema = "file_path string, stored string, start bigint, n_lines bigint"
    line_counts = map_rows(
        plan_splits(stored_files), partial(_count_lines, lake.files), schema
    ).repartition("file_path")
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path", "stored").orderBy("start")
    )
    parity = (running_total - F.col("n_lines")) % 2
    return line_counts.withColumns(
        {
            "opens_with_body": parity == 1,
            "n_pairs": F.shiftright(F.col("n_lines") - parity + 1, 1),
        }
    )


def count_pairs(lake: Lake, stored_files: DataFrame) -> DataFrame:
    """Return the number of pairs (``n_pairs``) per ``file_path``."""
    return (
        _count_pairs_per_split(lake, stored_files)
        .groupBy("file_path")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def _read_split(
    root: StorageRoot,
    file_path: str,
    stored: str,
    start: int,
    opens_with_body: bool,
    first: int,
    last: int,
) -> Iterator[tuple]:
    lines = (
        line.removesuffix(b"\n")
        for _, line in islice(root.lines(stored, start), opens_with_body, None)
    )
    for pair_no in range(first, last + 1):
        yield file_path, pair_no, next(lines), next(lines, None)


def read_pairs(lake: Lake, stored_files: DataFrame) -> DataFrame:
    """Read bulk files into one row per pair, with ``file_path``, ``pair_no``, ``action_line`` and ``body``.

    A first pass counts the lines in each split. Each task uses those counts to pair and number its own lines,
    reading one extra line if its last pair crosses the split boundary. This avoids shuffling the lines.
    """
    last = F.sum("n_pairs").over(
        Window.partitionBy("file_path").orderBy("stored", "start")
    )
    pair_range = (last - F.col("n_pairs") + 1).alias("first"), last.alias("last")
    splits = _count_pairs_per_split(lake, stored_files).select(
        "file_path", "stored", "start", "opens_with_body", *pair_range
    )
    schema = "file_path string, pair_no bigint, action_line binary, body binary"
    pairs = map_rows(
        spread(splits, "stored", "start"), partial(_read_split, lake.files), schema
    )
    return pairs.withColumns(
        {name: F.col(name).cast("string") for name in ("action_line", "body")}
    )


def pair_lines(lines: DataFrame) -> DataFrame:
    """Group a DataFrame of numbered lines into pairs, as in :func:`read_pairs`. Either line may be missing."""
    is_action = F.pmod("line_no", F.lit(2)) == 1
    return lines.groupBy(
        "file_path", F.shiftright(F.col("line_no") + 1, 1).alias("pair_no")
    ).agg(
        F.max(F.when(is_action, F.col("line_text"))).alias("action_line"),
        F.max(F.when(~is_action, F.col("line_text"))).alias("body"),
    )


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``index_name`` and ``status`` columns. A valid pair has an index name and a JSON object as its document."""
    status = (
        F.when(F.col("index_name").isNull(), STATUS_BAD_ACTION)
        .when(is_object("body"), STATUS_LOADED)
        .otherwise(STATUS_BAD_DOCUMENT)
    )
    return with_columns_once(
        with_columns_once(pairs, index_name=parse_index_name("action_line")),
        status=status,
    )


def get_valid_pairs(lines: DataFrame) -> DataFrame:
    """Group lines into pairs and return those that pass validation."""
    return (
        validate_pairs(pair_lines(lines))
        .filter(F.col("status") == STATUS_LOADED)
        .drop("status")
    )
