"""Building and parsing lake paths of the form ``/lake/<zone>/<project>[/<dataset>]/<file name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col

BRONZE = "1_bronze"
SILVER = "2_silver"
GOLD = "3_gold"

BULK_FILE_MARKER = "index_"

# A large file is stored as a directory of part files. Each part name repeats the directory name, as in
# ``events.tsv/part-00000002-of-events.tsv``, so that source files are not mistaken for parts.
PART_NAME = "part-%08d-of-%s"
# Matches a file name and its trailing part segments. A part may itself be a directory of parts.
PART_PATH_PATTERN = r"/([^/]+)(?:/(?:part-[0-9]{8}-of-)+\1)+$"


def lake_path(zone: str, name: Column | str) -> Column:
    """Build a file path from the ``project`` and ``dataset`` columns. A null dataset is omitted."""
    directory = F.concat_ws("/", F.lit(f"/lake/{zone}"), "project", "dataset")
    return F.concat(directory, F.lit("/"), quoted_col(name))


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(quoted_col(path), "/", -1)


def _extract_group(path: Column | str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(quoted_col(path), F.lit(pattern), 1), 0)


def extract_zone(path: Column | str) -> Column:
    """Extract the zone (the first directory under ``/lake/``), or null if absent."""
    return _extract_group(path, r"^/lake/([^/]*)/")


def extract_project(path: Column | str) -> Column:
    """Extract the project (the second directory under ``/lake/``), or null if absent."""
    return _extract_group(path, r"^/lake/[^/]*/([^/]*)/")


def extract_dataset(path: Column | str) -> Column:
    """Extract the dataset (the full directory path below the project), or null if absent."""
    return _extract_group(path, r"(?s)^/lake/[^/]*/[^/]*/(.*)/")


def is_bulk_file(path: Column | str) -> Column:
    """Check whether the file name contains the bulk load marker. Directory names are ignored."""
    return file_name(path).contains(BULK_FILE_MARKER)


def replace_extension(name: Column | str, extension: str) -> Column:
    """Replace the extension, starting at the first dot. Names with a missing or empty extension are unchanged."""
    name = quoted_col(name)
    return F.when(
        name.rlike(r"(?s)\.."),
        F.concat(F.substring_index(name, ".", 1), F.lit(extension)),
    ).otherwise(name)


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes. Plus signs are preserved because they do not encode spaces in paths."""
    return F.url_decode(F.replace(quoted_col(text), F.lit("+"), F.lit("%2B")))


def relative_path(uri: Column | str, root: str) -> Column:
    """Convert a file URI to a path relative to the fully qualified ``root``, keeping the leading slash."""
    return F.substr(percent_decode(uri), F.lit(len(root.rstrip("/")) + 1))
