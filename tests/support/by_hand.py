"""Simple, unoptimized Python reference implementations of the lake's rules, for results SQL cannot express."""

from __future__ import annotations

import datetime
import json
import math
import re
import tomllib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import yaml

from tests.support.tables import load

RAW_TABLES = {
    "register": "register_rows",
    "olink": "protein_rows",
    "metabolon": "sheet_rows",
}


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def clean(cell: str | None) -> str | None:
    trimmed = (cell or "").strip(" ")
    return None if trimmed in ("", "NA") else trimmed


def number(text: str | None) -> float | None:
    if re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or ""
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def reading(text: str | None) -> float | None:
    return None if number(text) in (8888, 9999) else number(text)


def day(text: object) -> datetime.date | None:
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(text))
            else None
        )
    except ValueError:
        return None


def add_days(start: datetime.date | None, days: int | None) -> datetime.date | None:
    try:
        return (
            None if start is None or days is None else start + datetime.timedelta(days)
        )
    except OverflowError:
        return None


def gap_days(visit: dict) -> int | None:
    sample_date = day(visit["pdatum"])
    questionnaire_date = day(visit["q_date"])
    return (
        (questionnaire_date - sample_date).days
        if sample_date and questionnaire_date
        else None
    )


def read_cleaned_rows(data_dir: str, table: str) -> list[dict]:
    """Return register or protein rows in file order, with every cell cleaned."""
    rows = sorted(
        load(data_dir, table), key=lambda row: (row["file_path"], row["row_no"])
    )
    return [row | {name: clean(row[name]) for name in list(row)[2:]} for row in rows]


def sheets(data_dir: str) -> dict[tuple[str, str], tuple[list, list[dict]]]:
    """Map each (file path, sheet) to its cleaned header and its data rows keyed by column name."""
    parsed_sheets = defaultdict(lambda: ([], []))
    for key, rows in group_by(
        load(data_dir, "sheet_rows"), lambda row: (row["file_path"], row["sheet"])
    ).items():
        header = [
            clean(cell) for row in rows if row["row_no"] == 1 for cell in row["cells"]
        ]
        padded_rows = [
            row["cells"] + [None] * len(header) for row in rows if row["row_no"] != 1
        ]
        parsed_sheets[key] = header, [
            {name: clean(row[header.index(name)]) for name in header}
            for row in padded_rows
        ]
    return parsed_sheets


def lake_path(zone: str, dataset: dict, file_name: str | None) -> str | None:
    folders = [
        part
        for part in (zone, dataset["project"], dataset["dataset"])
        if part is not None
    ]
    return None if file_name is None else "/".join(["/lake", *folders, file_name])


def datasets(data_dir: str) -> list[dict]:
    """Return manifest rows with their bronze ``path`` and lowercase ``source``, dropping incomplete targets."""
    return [
        row
        | {
            "path": lake_path("1_bronze", row, row["file_name"]),
            "source": (row["data_type"] or "").lower(),
            "targets": [
                target | {"gold_path": lake_path("3_gold", row, target["index_file"])}
                for target in row["targets"] or []
                if target
                and None
                not in (target["kind"], target["index_file"], target["index_id"])
            ],
        }
        for row in load(data_dir, "manifest")
    ]


def get_delivered_datasets(data_dir: str, *sources: str) -> list[dict]:
    paths_by_source = {
        source: {row["file_path"] for row in load(data_dir, RAW_TABLES[source])}
        for source in sources
    }
    return [
        row
        for row in datasets(data_dir)
        if row["path"] in paths_by_source.get(row["source"], ())
    ]


def read_meta_files(data_dir: str) -> dict[str, dict | None]:
    """Map each metadata file path to its parsed content, or None if it is not a valid, non-empty mapping."""

    def parse(path: str, text: str) -> dict | None:
        try:
            content = (
                tomllib.loads(text) if path.endswith(".toml") else yaml.safe_load(text)
            )
        except (yaml.YAMLError, tomllib.TOMLDecodeError):
            return None
        return content if isinstance(content, dict) and content else None

    return {
        row["file_path"]: parse(row["file_path"], row["file_text"])
        for row in load(data_dir, "meta_files")
    }


def as_text(value: object) -> str | None:
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def iter_scalars(value: object, path: tuple = ()) -> Iterator[tuple[tuple, object]]:
    """Yield (path, scalar) for each non-null scalar, where the path holds dict keys and 1-based list positions."""
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value, 1)
        ):
            yield from iter_scalars(child, (*path, key))
    elif value is not None:
        yield path, value


def flat_descriptor(content: dict, bronze_path: str | None) -> dict:
    dataset_fields = (
        content["dataset"] if isinstance(content.get("dataset"), dict) else {}
    )
    flat = {}
    for key, value in (
        content | {"dataset": dataset_fields | {"filename": bronze_path}}
    ).items():
        if isinstance(value, dict):
            flat |= {
                f"{key}.{child_key}": child_value
                for child_key, child_value in value.items()
            }
        elif isinstance(value, list):
            flat |= {
                f"{key}{n if len(value) > 1 else ''}": item
                for n, item in enumerate(value, 1)
            }
        else:
            flat[key] = value
    return flat


def variables(content: dict) -> Iterator[dict]:
    """Yield a data dictionary's variables, exploded to one record per alias."""
    for key, variable in content.items():
        if re.fullmatch("var[0-9]+", key) and isinstance(variable, dict):
            if any(value is not None for value in variable.values()):
                aliases = variable.get("aliases")
                for alias in (
                    (aliases or [None]) if isinstance(aliases, list) else [aliases]
                ):
                    yield variable | {"aliases": alias}


def iter_built_targets(data_dir: str) -> Iterator[tuple[dict, dict, list]]:
    """Yield (dataset, target, subject IDs) for delivered datasets, with one ID or None per target document."""
    visits = group_by(
        read_cleaned_rows(data_dir, "register_rows"), lambda row: row["file_path"]
    )
    proteins = group_by(
        read_cleaned_rows(data_dir, "protein_rows"), lambda row: row["file_path"]
    )
    members = group_by(load(data_dir, "project_members"), lambda row: row["project"])
    workbooks = sheets(data_dir)
    metadata_by_path = read_meta_files(data_dir)
    for dataset in get_delivered_datasets(data_dir, *RAW_TABLES):
        path = dataset["path"]
        if dataset["source"] == "register":
            subject_ids = [row["subject_id"] for row in visits[path]]
            ids_by_kind = {
                "health_events": subject_ids,
                "questionnaire_events": subject_ids,
            }
        else:
            individuals = [row["individual"] for row in members[dataset["project"]]]
            member_ids = [
                None if n is None else "p" + str(n).rjust(7, "0") for n in individuals
            ]
            panel = {
                (row["olink_id"], row["uniprot"], row["assay"], row["panel"])
                for row in proteins[path]
            }
            analytes = (
                panel
                if dataset["source"] == "olink"
                else workbooks[path, "Chemical Annotation"][1]
            )
            ids_by_kind = {
                "events": member_ids * len(dataset["sample_sets"] or []),
                "analytes": [None] * len(analytes),
            }
        for target in dataset["targets"]:
            content = metadata_by_path.get(target["meta_file"])
            metadata_ids_by_kind = (
                {"dataset": [None], "vardict": [None for _ in variables(content)]}
                if content
                else {}
            )
            yield dataset, target, (ids_by_kind | metadata_ids_by_kind).get(
                target["kind"], []
            )


def documents(data_dir: str, index_suffix: str = "") -> list[dict]:
    """Return indexed documents in load order, with parsed ``fields`` (empty unless the body is a JSON object)."""

    def parse_fields(body: str) -> dict:
        try:
            content = json.loads(body)
        except ValueError:
            return {}
        return content if isinstance(content, dict) else {}

    rows = sorted(load(data_dir, "index_docs"), key=lambda row: row["doc_id"])
    return [
        row | {"fields": parse_fields(row["body"])}
        for row in rows
        if row["index_name"].endswith(index_suffix)
    ]
