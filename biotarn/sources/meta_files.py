"""Convert hand-written YAML and TOML files to JSON strings that Spark can parse."""

from __future__ import annotations

import datetime
import json
import math
import tomllib
from collections.abc import Callable, Iterator
from functools import cache, partial

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.runtime.session import spread
from biotarn.runtime.tasks import map_rows

# Prepended to every scalar in a parsed settings file, so a string is never mistaken for a map or a list.
SCALAR_PREFIX = "="

_PARSED_SCHEMA = "file_path string, body string, error string"


@cache
def _yaml_loader(parses_keys: bool) -> type:
    """Build a safe loader that allows invalid dates and keeps keys like ``no:`` as strings unless ``parses_keys``."""

    class Loader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        def construct_mapping(self, node, deep=False):
            self.flatten_mapping(node)
            construct_key = (
                self.construct_object if parses_keys else self.construct_scalar
            )
            return {
                _as_text(construct_key(key)): self.construct_object(value, deep)
                for key, value in node.value
            }

    Loader.add_constructor("tag:yaml.org,2002:timestamp", Loader.construct_scalar)
    Loader.add_constructor("tag:yaml.org,2002:value", Loader.construct_scalar)
    return Loader


def _to_json_compatible(value):
    """Recursively convert values that JSON cannot represent, such as dates and infinity, to strings."""
    if isinstance(value, dict):
        return {key: _to_json_compatible(child) for key, child in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_compatible(item) for item in value]
    if isinstance(value, datetime.date | datetime.time):
        return value.isoformat()
    is_json_scalar = (
        value is None
        or isinstance(value, str | int)
        or (isinstance(value, float) and math.isfinite(value))
    )
    return value if is_json_scalar else str(value)


def _as_text(scalar) -> str:
    json_value = _to_json_compatible(scalar)
    if isinstance(json_value, dict | list):
        raise TypeError("a key must be a scalar")
    return json_value if isinstance(json_value, str) else json.dumps(json_value)


def _prefix_scalars(value):
    if isinstance(value, dict):
        return {key: _prefix_scalars(child) for key, child in value.items()}
    if isinstance(value, list | tuple):
        return [_prefix_scalars(item) for item in value]
    return None if value is None else SCALAR_PREFIX + _as_text(value)


def _parse_meta_content(path: str, text: str):
    return _to_json_compatible(
        tomllib.loads(text)
        if path.endswith(".toml")
        else yaml.load(text, _yaml_loader(False))
    )


def _parse_settings_content(path: str, text: str):
    return _prefix_scalars(
        json.loads(text)
        if path.endswith(".json")
        else yaml.load(text, _yaml_loader(True))
    )


def _parse(
    content_of: Callable[[str, str], object], path: str, text: str | None
) -> Iterator[tuple]:
    try:
        content = content_of(path, (text or "").removeprefix("\ufeff"))
        if not isinstance(content, dict) or not content:
            raise ValueError("the file holds no keys")
        result = json.dumps(content, separators=(",", ":")), None
    except (
        yaml.YAMLError,
        ValueError,
        TypeError,
        LookupError,
        AttributeError,
        RecursionError,
    ) as error:
        result = None, f"{type(error).__name__}: {error}"
    yield path, *result


def file_format(path: str = "file_path") -> Column:
    """Return ``toml`` for paths ending in ``.toml``, otherwise ``yaml``."""
    return F.when(F.col(path).endswith(".toml"), "toml").otherwise("yaml")


def parse_meta_files(meta_files: DataFrame) -> DataFrame:
    """Parse each ``(file_path, file_text)`` row into a JSON ``body``, or an ``error`` if the file is invalid.

    A file is valid if it parses to a map with at least one key.
    """
    files = spread(meta_files.select("file_path", "file_text"), "file_path")
    return map_rows(files, partial(_parse, _parse_meta_content), _PARSED_SCHEMA)


def parse_settings_files(settings_files: DataFrame) -> DataFrame:
    """Parse YAML settings and JSON templates like :func:`parse_meta_files`, keeping key order and prefixing scalars."""
    files = spread(settings_files.select("file_path", "file_text"), "file_path")
    return map_rows(files, partial(_parse, _parse_settings_content), _PARSED_SCHEMA)
