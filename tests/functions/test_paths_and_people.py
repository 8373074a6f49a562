"""Tests for file paths, subject ids, labels and body measurements."""

from __future__ import annotations

from pyspark.sql import functions as F

from biotarn.functions import paths, people


def test_replace_extension_splits_at_first_dot(evaluate):
    expected = {
        "run.v2.XLSX": "run.DOCX",
        "run": "run",
        "run.": "run.",
        ".csv": ".DOCX",
    }
    assert (
        evaluate(lambda name: paths.replace_extension(name, ".DOCX"), expected)
        == expected
    )


def test_relative_path_percent_decodes_and_preserves_plus_signs(evaluate):
    expected = {"file:/my%20root/lake/ML+CDT%201.XLSX": "/lake/ML+CDT 1.XLSX"}
    assert (
        evaluate(lambda uri: paths.relative_path(uri, "file:/my root/"), expected)
        == expected
    )


def test_format_subject_id_pads_without_truncating(evaluate):
    expected = {42: "p0000042", 123456789: "p123456789", None: None}
    assert evaluate(people.format_subject_id, expected) == expected


def test_cyclic_label_uses_one_based_positions(evaluate):
    expected = {1: "case", 2: "control", 2**40 + 1: "case"}
    assert (
        evaluate(
            lambda position: people.cyclic_label(position, ["case", "control"]),
            expected,
        )
        == expected
    )


def test_body_mass_index_is_null_for_zero_height(evaluate):
    expected = {200.0: 20.0, 0.0: None, None: None}
    assert (
        evaluate(lambda height: people.body_mass_index(F.lit(80.0), height), expected)
        == expected
    )
