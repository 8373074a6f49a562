"""Tests for landing, unpacking and validating delivered files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from biotarn.model import register
from biotarn.plans.intake import landing, queries
from biotarn.plans.intake.register import merge_updates, with_validation_errors
from biotarn.plans.intake.workbooks import unpack_new_workbooks
from biotarn.sources.lake import Lake
from biotarn.sources.tables import SCHEMAS, read_table, read_tables
from biotarn.sources.versioned import VersionedTable
from tests.support import by_hand
from tests.support.files import lines, write_files, stopped_before_placing
from tests.support.odd_lake import EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS
from tests.support.tables import assert_same_rows, load, collect_records
from tests.support.xlsx import build_workbook


def _make_protein_rows(spark, *files_and_samples):
    rows = [
        (f"/lake/1_bronze/x1/{file}.csv", n, sample, *[None] * 8)
        for n, (file, sample) in enumerate(files_and_samples)
    ]
    return spark.createDataFrame(rows, SCHEMAS["protein_rows"])


def _read_samples_by_file(lake):
    return landing.read_proteins(lake).rows.select(
        F.regexp_extract("file_path", r"(\w+)\.csv", 1), "sample_id"
    )


def test_landing_never_overwrites_existing_files(spark, tmp_path):
    existing_files = {
        "/lake/1_bronze/x1/plain.csv": "SampleID;OlinkID;UniProt;Assay;Panel\nfirst;;;;\n"
    }
    lake = Lake(spark, write_files(tmp_path, existing_files))
    landing.land_proteins(lake, _make_protein_rows(spark, ("a", "fi;rst")))
    landing.land_proteins(
        lake,
        _make_protein_rows(
            spark, ("a", "second"), ("b", "second"), ("plain", "second")
        ),
    )

    assert_same_rows(
        _read_samples_by_file(lake),
        [("plain", "first"), ("a", "fi;rst"), ("b", "second")],
    )
    header = "sample_id;olink_id;uniprot;assay;panel;plate_id;qc_warning;lod;npx"
    assert lines(tmp_path, "lake/1_bronze/x1/a.csv") == [header, '"fi;rst"' + ";NA" * 8]


def test_interrupted_landing_can_be_retried(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with stopped_before_placing("a.csv"):
        landing.land_proteins(lake, _make_protein_rows(spark, ("a", "lost")))
    landing.land_proteins(lake, _make_protein_rows(spark, ("a", "landed")))
    assert_same_rows(_read_samples_by_file(lake), [("a", "landed")])


@pytest.mark.parametrize("inline", [False, True])
def test_workbook_cells_round_trip(spark, tmp_path, inline):
    sheets = {
        "A & <B>": {
            1: ["id", None, " padded "],
            2: EDGE_CASE_STRINGS,
            7: [None] * 26 + EDGE_CASE_NUMBERS,
        },
        "No header": {3: ["1.50", "x"]},
        "Empty": {},
    }
    files_df = spark.createDataFrame(
        [("/in/a b+c.XLSX", build_workbook(sheets, inline))], SCHEMAS["workbook_files"]
    )
    expected = [
        (
            "/in/a b+c.XLSX",
            sheet,
            row_no,
            column_no,
            dict(enumerate(rows.get(1, []), 1)).get(column_no),
            value,
        )
        for sheet, rows in sheets.items()
        for row_no, cells in rows.items()
        for column_no, value in enumerate(cells, 1)
        if value and row_no > 1
    ]
    assert_same_rows(
        unpack_new_workbooks(files_df, VersionedTable(spark, str(tmp_path))), expected
    )


def test_only_unreadable_workbooks_are_quarantined_and_retried(spark, tmp_path):
    def ingest(**contents):
        files_df = spark.createDataFrame(
            list(contents.items()), SCHEMAS["workbook_files"]
        )
        return unpack_new_workbooks(files_df, table).select("file_path", "value")

    table = VersionedTable(spark, str(tmp_path))
    first, second = (
        build_workbook({"Sheet": {2: [text]}}) for text in ("first", "second")
    )
    # Both workbooks are synthetic; the one named "cut" is deliberately truncated.
    assert_same_rows(ingest(whole=first, cut=first[:-40]), [("whole", "first")])
    assert_same_rows(
        table.read("quarantine"), [("cut", "BadZipFile: File is not a zip file")]
    )
    assert_same_rows(
        ingest(whole=second, cut=second), [("whole", "first"), ("cut", "second")]
    )


def test_every_delivered_workbook_is_unpacked_or_quarantined(spark, data_dir, tmp_path):
    unpacked_df = (
        queries.unpack_workbooks(spark, data_dir, output=str(tmp_path))
        .select("file_path")
        .distinct()
    )
    quarantine_df = (
        VersionedTable(spark, str(tmp_path)).read("quarantine").select("file_path")
    )
    assert not unpacked_df.isEmpty()
    assert_same_rows(
        unpacked_df.union(quarantine_df),
        [(row["file_path"],) for row in load(data_dir, "workbook_files")],
    )


def test_meta_file_validation_matches_python_reference(spark, data_dir):
    contents = by_hand.read_meta_files(data_dir)
    ref_counts = Counter(
        target["meta_file"]
        for row in by_hand.datasets(data_dir)
        for target in row["targets"]
        if target["meta_file"]
    )
    expected = []
    for path in {*contents, *ref_counts}:
        content = contents.get(path)
        status = (
            ("ok" if ref_counts[path] else "unused")
            if content
            else "unreadable" if path in contents else "missing"
        )
        expected.append(
            (
                path,
                "toml" if path.endswith(".toml") else "yaml",
                ref_counts[path],
                status,
                content and sorted(content),
            )
        )
    assert_same_rows(queries.validate_meta_files(spark, data_dir), expected)


def test_invalid_rows_are_quarantined_unchanged_and_valid_rows_are_cast(
    spark, small_lake, tmp_path
):
    errors_df = queries.validate_register(spark, small_lake, output=f"{tmp_path}/out")
    invalid_row_nos = {error["row_no"] for error in collect_records(errors_df)}
    rows = load(small_lake, "register_rows")
    quarantine_df, valid_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name in ("quarantine", "valid")
    )
    assert_same_rows(
        quarantine_df.drop("faults"),
        [row for row in rows if row["row_no"] in invalid_row_nos],
    )
    assert_same_rows(
        valid_df.select("row_no"),
        [(row["row_no"],) for row in rows if row["row_no"] not in invalid_row_nos],
    )
    assert dict(valid_df.dtypes[2:]) == register.COLUMNS


def test_error_lists_missing_register_columns(spark, small_lake):
    register_df, subjects_df = read_tables(
        spark, small_lake, "register_rows", "subjects"
    )
    with pytest.raises(ValueError, match="lacks the declared columns pdatum, hdl"):
        with_validation_errors(register_df.drop("pdatum", "hdl"), subjects_df)


def test_inventory_includes_empty_hidden_nested_and_non_lake_files(spark, tmp_path):
    expected = [
        (
            "/lake/3_gold/x 1+/data_1/index_a%20.ndjson",
            "3_gold",
            "x 1+",
            "data_1",
            "index_a%20.ndjson",
            True,
        ),
        (
            "/lake/1_bronze/x1/a/b/c/d/_notes",
            "1_bronze",
            "x1",
            "a/b/c/d",
            "_notes",
            False,
        ),
        (
            "/lake/1_bronze/index_å/Index_.tsv",
            "1_bronze",
            "index_å",
            None,
            "Index_.tsv",
            False,
        ),
        ("/lake/.readme", None, None, None, ".readme", False),
        ("/other/x1/old_index_1", None, None, None, "old_index_1", True),
    ]
    assert_same_rows(
        queries.list_lake_files(
            spark, write_files(tmp_path / "a root", {row[0]: "" for row in expected})
        ),
        expected,
    )
