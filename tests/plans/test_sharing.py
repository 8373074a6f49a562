"""Tests for consent, subsetting and data masking, checked against plain Python reference results."""

from __future__ import annotations

import datetime
import itertools
import statistics

import pytest
from pyspark.sql import functions as F

from biotarn.model import assays, register
from biotarn.plain_sql import build_statement
from biotarn.plans.intake.landing import read_proteins, read_registers
from biotarn.plans.sharing import disguise, queries, releases, subsets
from biotarn.sources.lake import Lake
from biotarn.sources.tables import read_table
from biotarn.sources.versioned import VersionedTable
from tests.support import by_hand
from tests.support.files import get_modification_times
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_records,
)


def test_consent_merge_is_order_independent_and_idempotent(spark, odd_lake, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    forms_df = read_table(spark, odd_lake, "consents")
    is_recent = F.col("received_at") > "2023-04-01"
    for batch_df in (forms_df.filter(is_recent), forms_df.filter(~is_recent), forms_df):
        index_df = releases.merge_consent_forms(table, batch_df)

    assert_matches_sql(
        index_df, odd_lake, build_statement("biotarn.plans.sharing", "consent_index")
    )
    assert table.next_version() == 2
    n_merged = sum(row["n_forms"] for row in collect_records(index_df))
    assert (
        n_merged + table.read_all("quarantine").count() == forms_df.distinct().count()
    )


def test_release_output_includes_document_bodies(spark, odd_lake, tmp_path):
    released_ids = {
        row["doc_id"]
        for row in collect_records(
            queries.exclude_opt_outs(spark, odd_lake, output=f"{tmp_path}/out")
        )
    }
    expected = [
        (row["doc_id"], row["body"])
        for row in load(odd_lake, "index_docs")
        if row["doc_id"] in released_ids
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "body"), expected
    )


def test_protein_subsets_contain_selected_samples_and_controls_in_order(
    spark, data_dir, tmp_path
):
    report = collect_records(
        queries.subset_long_assay(spark, data_dir, output=str(tmp_path), size=5)
    )
    rows_by_file = by_hand.group_by(
        by_hand.read_cleaned_rows(data_dir, "protein_rows"),
        lambda row: row["file_path"],
    )
    assert sorted(row["dataset_filename"] for row in report) == sorted(
        dataset["path"] for dataset in by_hand.get_delivered_datasets(data_dir, "olink")
    )

    expected = []
    for path, n_study, n_selected, selected_ids, n_selected_rows, n_control_rows in map(
        dict.values, report
    ):
        rows_with_id = [row for row in rows_by_file[path] if row["sample_id"]]
        study_ids = {
            row["sample_id"]
            for row in rows_with_id
            if not row["sample_id"].startswith("CONTROL")
        }
        subset_rows = [
            row
            for row in rows_with_id
            if row["sample_id"] in selected_ids or row["sample_id"] not in study_ids
        ]
        assert selected_ids == sorted(study_ids.intersection(selected_ids))
        assert (n_study, n_selected, len(selected_ids)) == (
            len(study_ids),
            min(5, len(study_ids)),
            n_selected,
        )
        assert (n_selected_rows, n_control_rows) == (
            sum(row["sample_id"] in selected_ids for row in subset_rows),
            len(subset_rows) - n_selected_rows,
        )
        expected += [
            (path, row_no, row["sample_id"], row["npx"])
            for row_no, row in enumerate(subset_rows, 1)
        ]
    written_rows = collect_records(
        read_proteins(
            Lake(spark, str(tmp_path)), read_table(spark, data_dir, "protein_rows")
        ).rows
    )
    actual = [
        (row["file_path"], row["row_no"], row["sample_id"], by_hand.clean(row["npx"]))
        for row in written_rows
    ]
    assert_same_rows(actual, expected)


def test_workbook_subsets_are_consistent_across_sheets(spark, data_dir):
    report = collect_records(queries.subset_wide_assay(spark, data_dir, size=5))
    sheets = by_hand.sheets(data_dir)
    delivered_paths = [
        dataset["path"]
        for dataset in by_hand.get_delivered_datasets(data_dir, "metabolon")
    ]
    assert sorted(row["dataset_filename"] for row in report) == sorted(delivered_paths)

    for (
        path,
        selected_ids,
        n_selected,
        n_qc,
        n_sample_rows,
        n_annotation_rows,
        n_matrix_columns,
    ) in map(dict.values, report):
        samples = [
            (row.get(assays.SAMPLE_NAME), row.get("GROUP_NAME"))
            for row in sheets[path, assays.SAMPLE_SHEET][1]
        ]
        study_ids = {
            name for name, group in samples if name and group and "Block" in group
        }
        control_ids = {
            name for name, group in samples if name and group and "Block" not in group
        }
        assert selected_ids == sorted(study_ids.intersection(selected_ids))
        assert (n_selected, len(selected_ids), n_qc) == (
            min(5, len(study_ids)),
            n_selected,
            len(control_ids),
        )

        sample_rows = [
            row
            for sheet in (assays.SAMPLE_SHEET, *assays.MATRIX_SHEETS)
            for row in sheets[path, sheet][1]
        ]
        analyte_ids = set(subsets.LISTED_ANALYTES)
        assert n_sample_rows == sum(
            row.get(assays.SAMPLE_NAME) in {*selected_ids, *control_ids}
            for row in sample_rows
        )
        assert n_annotation_rows == sum(
            row.get("CHEM_ID") in analyte_ids
            for row in sheets[path, assays.ANNOTATION_SHEET][1]
        )
        assert n_matrix_columns == sum(
            len(analyte_ids & set(sheets[path, sheet][0]))
            for sheet in assays.MATRIX_SHEETS
        )


@pytest.mark.parametrize("cut", [queries.subset_long_assay, queries.subset_wide_assay])
def test_existing_subset_is_not_overwritten(spark, small_lake, tmp_path, cut):
    first_report = collect_records(cut(spark, small_lake, output=str(tmp_path), size=3))
    mtimes = get_modification_times(tmp_path)
    assert_same_rows(cut(spark, small_lake, output=str(tmp_path), size=6), first_report)
    assert mtimes and get_modification_times(tmp_path) == mtimes


def test_jitter_preserves_signed_date_gap(spark, data_dir):
    result = collect_records(queries.jitter_visit_dates(spark, data_dir))
    shifts = {(row["file_path"], row["row_no"]): row["shift_days"] for row in result}
    expected = []
    for visit in by_hand.read_cleaned_rows(data_dir, "register_rows"):
        key = (visit["file_path"], visit["row_no"])
        sample_date = by_hand.day(visit["pdatum"])
        gap = by_hand.gap_days(visit)
        shifted_date = by_hand.add_days(sample_date, shifts[key])
        expected.append(
            (
                *key,
                sample_date,
                gap,
                shifts[key],
                shifted_date,
                by_hand.add_days(shifted_date, gap),
            )
        )
    assert_same_rows(result, expected)


def test_jitter_is_uniform_and_independent_of_partitioning(spark, medium_lake):
    register_df = read_table(spark, medium_lake, "register_rows")
    jittered_rows = collect_records(disguise.jitter_dates(register_df, 365))
    assert_same_rows(
        disguise.jitter_dates(register_df.repartition(7), 365), jittered_rows
    )
    shifts = [row["shift_days"] for row in jittered_rows]
    assert (min(shifts), max(shifts)) == (-365, 365)
    assert statistics.quantiles(shifts) == pytest.approx([-183, 0, 183], abs=20)


def test_assemble_register_joins_rows_to_slots_by_position(spark, data_dir, tmp_path):
    result = collect_records(
        queries.assemble_register(spark, data_dir, output=str(tmp_path))
    )
    dates_by_slot = {(row["delproj"], row["slot"]): row["pdatum"] for row in result}
    subjects = sorted(load(data_dir, "subjects"), key=lambda row: row["subject_id"])
    slots = {
        "VIP": itertools.product(subjects, (40, 50, 60)),
        "MO": [(subject, 50) for subject in subjects],
        "MA": [(subject, 50) for subject in subjects if subject["sex"] == "f"],
    }
    rows_by_cohort = by_hand.group_by(
        by_hand.read_cleaned_rows(data_dir, "register_rows"), lambda row: row["delproj"]
    )

    expected = []
    for cohort in slots:
        for slot, ((subject, age), row) in enumerate(
            zip(slots[cohort], rows_by_cohort[cohort]), 1
        ):
            sample_date = (
                subject[f"vip{age}_date"]
                if cohort == "VIP"
                else dates_by_slot[cohort, slot]
            )
            assert (
                cohort == "VIP"
                or 0
                <= (sample_date - datetime.date(1805, 1, 1)).days
                < {"MO": 365, "MA": 1825}[cohort]
            )
            height = subject["height"]
            weight = subject[f"vip{age}_weight"]
            gap = by_hand.gap_days(row)
            attributes = (
                subject["sex"],
                height,
                weight,
                weight / (height / 100) ** 2 if height and weight else None,
            )
            readings = by_hand.number(row["skol"]), by_hand.number(row["blods0"])
            dates = gap, sample_date, by_hand.add_days(sample_date, gap)
            expected.append(
                (
                    cohort,
                    slot,
                    subject["subject_id"],
                    row["pat_code"],
                    *attributes,
                    *readings,
                    *dates,
                )
            )
    assert_same_rows(result, expected)

    columns = [name for name in result[0] if name in register.COLUMNS]
    written_df = register.typed_rows(read_registers(Lake(spark, str(tmp_path))).rows)
    sorted_rows = sorted(
        result, key=lambda row: (list(slots).index(row["delproj"]), row["slot"])
    )
    assert_same_rows(
        written_df.select("row_no", *columns),
        [[n, *map(row.get, columns)] for n, row in enumerate(sorted_rows, 1)],
    )


def test_one_new_form_rewrites_one_index_bucket(spark, small_lake, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    forms_df = read_table(spark, small_lake, "consents")
    files_before = set(releases.merge_consent_forms(table, forms_df).inputFiles())
    new_form_df = spark.createDataFrame(
        [(-1, "p0000001", "refusal", None, datetime.datetime(2030, 1, 1))],
        forms_df.schema,
    )
    merged_df = releases.merge_consent_forms(table, new_form_df)
    assert (
        len(files_before) > 2 and len(files_before - set(merged_df.inputFiles())) == 1
    )
    assert len(list(tmp_path.glob("version-*1/*/bucket=*"))) == 2
    assert_same_rows(
        merged_df.filter("subject_id = 'p0000001'").select("consent_id"), [(-1,)]
    )
