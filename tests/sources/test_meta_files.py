"""Tests for parsing hand-written metadata files, using synthetic examples of common YAML pitfalls."""

from __future__ import annotations

import json

from biotarn.sources.meta_files import parse_meta_files
from biotarn.sources.tables import SCHEMAS
from tests.support.odd_lake import INVALID_META_CONTENTS
from tests.support.tables import collect_records


def _parse(spark, texts, extension):
    files_df = spark.createDataFrame(
        [(f"{n}.{extension}", text) for n, text in enumerate(texts)],
        SCHEMAS["meta_files"],
    )
    rows_by_path = {
        row["file_path"]: row for row in collect_records(parse_meta_files(files_df))
    }
    assert all(
        (row["body"] is None) != (row["error"] is None) for row in rows_by_path.values()
    )
    return [
        json.loads(rows_by_path[f"{n}.{extension}"]["body"] or "null")
        for n in range(len(texts))
    ]


def test_yaml_keys_and_dates_are_preserved_as_strings(spark):
    expected = {
        "no: 1\r\n010: 2\r\n~: 3": {"no": 1, "010": 2, "~": 3},
        "a: 2024-02-30\nb: '007'\nc: |\n  text\n": {
            "a": "2024-02-30",
            "b": "007",
            "c": "text\n",
        },
        "\ufeffa: &base {x: 1}\nb: {<<: *base, y: .inf}": {
            "a": {"x": 1},
            "b": {"x": 1, "y": "inf"},
        },
    }
    assert _parse(spark, list(expected), "yaml") == list(expected.values())


def test_toml_dates_are_converted_to_iso_strings(spark):
    assert _parse(spark, ["[a.1]\nday = 1801-05-06", "a: 1"], "toml") == [
        {"a": {"1": {"day": "1801-05-06"}}},
        None,
    ]


def test_malformed_files_do_not_fail_the_batch(spark):
    adversarial = [
        "a: !!python/object/apply:os.getcwd []",
        "a: &loop [*loop]",
        "? [1]\n: 2",
        "a: \x00",
        "a: 1\n---\nb: 2",
    ]
    texts = [
        *INVALID_META_CONTENTS,
        *adversarial,
        "a: !!int ''",
        "a: !!map text",
        "a: 1",
    ]
    assert _parse(spark, texts, "yaml") == [None] * (len(texts) - 1) + [{"a": 1}]
