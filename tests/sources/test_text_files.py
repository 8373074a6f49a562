"""Tests for split reads and multi-part writes of delimited and bulk files. Corrupt inputs are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from biotarn.sources import bulk
from biotarn.sources import lake as lake_module
from biotarn.sources.delimited import (
    SEMICOLON,
    TAB,
    FileLayout,
    read_delimited,
    write_delimited,
)
from biotarn.sources.lake import Lake
from tests.support import by_hand
from tests.support.files import make_bulk_text, parts, write_files
from tests.support.odd_lake import EDGE_CASE_STRINGS
from tests.support.plans import count_shuffles_with_column
from tests.support.tables import assert_same_rows

HEADERS = {"a": "A", "b": "B"}


@pytest.fixture
def tiny_splits(monkeypatch):
    monkeypatch.setattr(lake_module, "SPLIT_BYTES", 37)


def _read(spark, root, separator=SEMICOLON, optional=()):
    lake = Lake(spark, root)
    return read_delimited(
        lake, lake.list_files(), FileLayout(separator, HEADERS, optional)
    )


@pytest.mark.parametrize("split_bytes", [5, 37, 2**23])
def test_parsed_rows_are_independent_of_split_size_and_other_files(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(lake_module, "SPLIT_BYTES", split_bytes)
    files = {
        "/long.csv": (
            "\ufeffB;extra;A\r\n" + '"b;1";x; a\r\n' * 30,
            [(" a", "b;1")] * 30,
        ),
        "/_short.csv": ("a;B\nonly\n", [("only", None)]),
        "/header_only.csv": ("A;B\n", []),
        "/mixed.csv": (
            "A;B\r\n1;P\n2;Q\r\n\n3;R\r4;S",
            [("1", "P"), ("2", "Q"), ("3", "R"), ("4", "S")],
        ),
        "/stray.csv": (
            'A;B\n5" plate;x\n' + "next;row\n" * 9,
            [('5" plate', "x"), *[("next", "row")] * 9],
        ),
        "/feeds.csv": (
            "A;B\r\n" + '"two\n\nlong;lines";"say ""hi"""\n' * 3,
            [("two\n\nlong;lines", 'say "hi"')] * 3,
        ),
        "/packed.csv.gz": (gzip.compress(b"A;B\n" + b"1;2\n" * 20), [("1", "2")] * 20),
    }
    rows_df, errors_df = _read(
        spark,
        write_files(tmp_path, {path: content for path, (content, _) in files.items()}),
    )
    assert_same_rows(
        rows_df,
        [
            (path, n, *row)
            for path, (_, rows) in files.items()
            for n, row in enumerate(rows, 1)
        ],
    )
    assert errors_df.isEmpty()


def test_file_with_stray_quote_is_still_splittable(spark, tmp_path, tiny_splits):
    rows_df, _ = _read(
        spark,
        write_files(tmp_path, {"/stray.csv": 'A;B\n5" plate;x\n' + "next;row\n" * 200}),
    )
    assert rows_df.select(F.spark_partition_id()).distinct().count() > 1


def test_unreadable_files_are_reported_without_blocking_valid_files(
    spark, tmp_path, tiny_splits
):
    root = write_files(
        tmp_path,
        {
            "/poor.csv": "A;C\n1;2\n",
            "/open.csv": 'A;B\n"1;2\n' + "3;4\n" * 20,
            "/good.csv": "A;B\n1;2",
        },
    )
    rows_df, errors_df = _read(spark, root)
    assert_same_rows(rows_df, [("/good.csv", 1, "1", "2")])
    expected = [
        ("/poor.csv", "it lacks the declared columns B"),
        ("/open.csv", "a quoted cell is never closed"),
    ]
    assert_same_rows(errors_df, expected)
    assert_same_rows(
        _read(spark, root, optional=["b"]).rows.drop("row_no"),
        [("/good.csv", "1", "2"), ("/poor.csv", "1", None)],
    )


def test_missing_lake_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        bulk.find_bulk_files(Lake(spark, f"{tmp_path}/nowhere"))


@pytest.mark.parametrize("separator", [TAB, SEMICOLON])
def test_multipart_write_round_trips_edge_case_cells_and_paths(
    spark, tmp_path, monkeypatch, separator
):
    monkeypatch.setattr(lake_module, "ROWS_PER_BLOCK", 5)
    texts = [
        text
        for text in map(
            by_hand.clean, [*EDGE_CASE_STRINGS, "nul\x00", "\x00", 'ends"', "ends\\"]
        )
        if text
    ] * 3
    paths = [
        "/lake/x 1+/a=b/c/å%20#?.tsv",
        "/lake/007/_[a]{b}*:.tsv",
        "/.else/where.gz",
    ]
    rows = [
        (path, n, text, texts[-n]) for path in paths for n, text in enumerate(texts, 1)
    ]
    df = spark.createDataFrame(rows, ["file_path", "row_no", *HEADERS])
    write_delimited(Lake(spark, f"{tmp_path}/a root"), df, separator, list(HEADERS))

    assert len(parts(tmp_path)) > len(paths) and all(
        (tmp_path / f"a root{path}").exists() for path in paths
    )
    assert_same_rows(_read(spark, f"{tmp_path}/a root", separator).rows, rows)


def test_place_is_idempotent_archives_replaced_files_and_rejects_invalid_targets(
    spark, tmp_path
):
    files = Lake(
        spark,
        write_files(
            tmp_path,
            {"/x/a": "old", "/new/1": "first", "/new/2": "second", "/new/3": "other"},
        ),
    ).files
    for _ in range(2):
        files.place("/x/a", ["/new/1", "/new/2"], "/archive")
    assert [part.read_text() for part in parts(tmp_path, "x/a")] == ["first", "second"]
    assert (tmp_path / "archive/x/a").read_text() == "old"
    with pytest.raises(ValueError, match="leads out"):
        files.place("/../a", ["/new/3"], "/archive")
    with pytest.raises(IsADirectoryError):
        files.place("/archive", ["/new/3"], "/elsewhere")


def test_bulk_lines_are_paired_across_splits_without_shuffling_lines(
    spark, tmp_path, tiny_splits
):
    # Every seventh document is blank, and the last action line has no document.
    bodies = {
        n: "" if n % 7 == 0 else f'{{"index":{{"_index":"decoy"}},"n":{n}}}'
        for n in range(1, 101)
    }
    text = "".join(
        f'{{ "index": {{"_index": "i{n}"}} }}\n{body}\n' for n, body in bodies.items()
    )
    lake = Lake(
        spark,
        write_files(tmp_path, {"/index_1.ndjson": text + "{}", "/index_empty": ""}),
    )

    expected = [
        (n, f"i{n}", body, "loaded" if body else "bad_document")
        for n, body in bodies.items()
    ]
    pairs_df = bulk.validate_pairs(
        bulk.read_pairs(lake, bulk.find_bulk_files(lake))
    ).select("pair_no", "index_name", "body", "status")
    assert count_shuffles_with_column(pairs_df, "body") == 0
    assert_same_rows(pairs_df, [*expected, (101, None, None, "bad_action")])


def test_bulk_files_are_identified_by_file_name_marker(spark, tmp_path):
    bulk_paths = [
        "/_pilot/index_e",
        "/x1/_index_x",
        "/x1/.index_x",
        "/x2/index_part-00001.ndjson",
        "/a/b/c/d/e/f/old_index_",
    ]
    ignored_paths = ["/index_folder/notes.txt", "/x1/.index_x.crc", "/x1/Index_e"]
    lake = Lake(
        spark,
        write_files(
            tmp_path, dict.fromkeys(bulk_paths + ignored_paths, make_bulk_text("a", {}))
        ),
    )
    assert_same_rows(
        bulk.read_pairs(lake, bulk.find_bulk_files(lake)).select("file_path"),
        zip(bulk_paths),
    )


def test_file_rollover_keeps_action_and_document_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake_module, "PART_BYTES", 100)
    documents_df = spark.range(1, 41).withColumns(
        {
            "file_path": F.lit("/lake/3_gold/x1/index_a.ndjson"),
            "index_name": F.lit('a "b"'),
            "body": F.format_string('{"n":%d}', "id"),
        }
    )
    lake = Lake(spark, str(tmp_path))
    lake.write(
        documents_df,
        ["id"],
        bulk.format_pair(F.col("index_name"), F.col("body")),
        F.lit(None),
    )
    pairs_df = bulk.validate_pairs(bulk.read_pairs(lake, bulk.find_bulk_files(lake)))
    assert len(parts(tmp_path)) >= 14
    assert_same_rows(
        pairs_df.select("pair_no", "file_path", "index_name", "body"), documents_df
    )
