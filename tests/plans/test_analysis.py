"""Tests that compare approximations with exact results and evaluate predictions on held-out data."""

from __future__ import annotations

import bisect
import itertools
import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from biotarn.model.register import MEASURES
from biotarn.plain_sql import build_statement
from biotarn.plans.analysis import case_scores, queries, sketches, waist
from biotarn.sources.tables import read_table, read_tables
from biotarn.sources.versioned import VersionedTable
from tests.support import by_hand
from tests.support.tables import assert_same_rows, collect_records, run_sql


def _assert_subject_counts(result_df, data_dir):
    subjects_by_group = {}
    for event in (row["fields"] for row in by_hand.documents(data_dir, "events")):
        datatype = event.get("dataset.datatype")
        event_date = by_hand.day(event.get("event_date"))
        if None not in (event.get("subject_id"), datatype, event_date):
            for period in (f"{event_date.year:04d}", "all"):
                subjects_by_group.setdefault((datatype.lower(), period), []).append(
                    event["subject_id"]
                )
    assert_same_rows(
        result_df.drop("approx_subjects"),
        [(*key, len(ids)) for key, ids in subjects_by_group.items()],
    )
    for row in collect_records(result_df):
        exact_count = len(set(subjects_by_group[row["datatype"], row["period"]]))
        assert row["approx_subjects"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_subject_counts_are_within_tolerance(spark, data_dir):
    _assert_subject_counts(queries.approx_subject_counts(spark, data_dir), data_dir)


def test_sketch_updates_handle_added_unchanged_and_deleted_documents(
    spark, small_lake, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    documents_df = read_table(spark, small_lake, "index_docs")
    extra_df = documents_df.withColumn("doc_id", F.col("doc_id") + 10**9)
    for snapshots in [
        documents_df.filter("doc_id < 500"),
        documents_df,
        documents_df,
    ], [documents_df.union(extra_df), extra_df]:
        for snapshot_df in snapshots:
            sketches.update_subject_sketches(table, snapshot_df)
        _assert_subject_counts(sketches.estimate_subjects(table), small_lake)


def test_term_overlap_is_within_tolerance_for_all_term_pairs(spark, data_dir):
    rows = [
        row
        for row in by_hand.documents(data_dir)
        if row["fields"].get("dataset.filename")
    ]
    descriptors = {
        row["fields"]["dataset.filename"]: row["fields"]
        for row in rows
        if row["index_name"] == "datasets"
    }
    subjects_by_term = {}
    for event in (
        row["fields"] for row in rows if row["index_name"].endswith("events")
    ):
        for key, term in descriptors.get(event["dataset.filename"], {}).items():
            if re.fullmatch("subject_terms[0-9]*", key) and None not in (
                term,
                event.get("subject_id"),
            ):
                subjects_by_term.setdefault(term, set()).add(event["subject_id"])

    estimates = [
        tuple(row.values())
        for row in collect_records(queries.approx_term_overlap(spark, data_dir))
    ]
    assert sorted((a, b) for a, b, _ in estimates) == list(
        itertools.combinations(sorted(subjects_by_term), 2)
    )
    for a, b, overlap in estimates:
        assert (
            abs(overlap - len(subjects_by_term[a] & subjects_by_term[b]))
            <= 0.03 * len(subjects_by_term[a] | subjects_by_term[b]) + 2
        )


def test_term_overlap_is_within_tolerance_above_sketch_capacity(spark):
    def make_dataset(name, start, end):
        descriptor = json.dumps({"dataset.filename": name, "subject_terms": name})
        event_body = F.format_string(
            f'{{"dataset.filename":"{name}","subject_id":"p%d"}}', "id"
        )
        events_df = spark.range(start, end).select("id", F.lit("events"), event_body)
        return spark.createDataFrame(
            [(0, "datasets", descriptor)], ["doc_id", "index_name", "body"]
        ).union(events_df)

    (row,) = collect_records(
        sketches.estimate_term_overlap(
            make_dataset("a", 0, 150_000).union(make_dataset("b", 100_000, 200_000))
        )
    )
    assert row["approx_shared"] == pytest.approx(50_000, abs=0.03 * 200_000)


@pytest.mark.parametrize("data_dir", ["medium_lake", "odd_lake"], indirect=True)
def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings = {}
    for visit, measure in itertools.product(
        by_hand.read_cleaned_rows(data_dir, "register_rows"), MEASURES
    ):
        if (value := by_hand.reading(visit[measure])) is not None:
            bisect.insort(readings.setdefault((visit["delproj"], measure), []), value)

    result_df = queries.approx_measurement_percentiles(spark, data_dir)
    exact_stats = [
        (*key, len(values), values[0], values[-1]) for key, values in readings.items()
    ]
    assert_same_rows(result_df.drop(*sketches.PERCENTILES), exact_stats)
    for row, (name, quantile) in itertools.product(
        collect_records(result_df), sketches.PERCENTILES.items()
    ):
        values = readings[row["delproj"], row["measure"]]
        ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
        assert (
            min(abs(rank - quantile * len(values)) for rank in ranks)
            <= 0.01 * len(values) + 1
        )


def _read_visit_measurements(data_dir):
    def parse_positive(text):
        return value if (value := by_hand.reading(text)) and value > 0 else None

    return {
        (row["file_path"], row["row_no"]): [
            1,
            row["sex"] == "m",
            *map(parse_positive, (row[name] for name in waist.MEASURES)),
        ]
        for row in by_hand.read_cleaned_rows(data_dir, "register_rows")
        if row["sex"] in ("m", "f")
        and parse_positive(row["height"])
        and parse_positive(row["weight"])
    }


def test_estimates_waist_for_every_visit_with_sex_height_and_weight(spark, data_dir):
    result_df = queries.estimate_waist(spark, data_dir)
    assert_same_rows(
        result_df.drop("midja_estimate"),
        [(*key, row[-1]) for key, row in _read_visit_measurements(data_dir).items()],
    )
    assert np.isfinite(
        [row["midja_estimate"] for row in collect_records(result_df)]
    ).all()


def test_held_out_waist_error_is_close_to_least_squares_baseline(spark, medium_lake):
    visits = _read_visit_measurements(medium_lake)
    labeled_rows = [
        row
        for row in collect_records(queries.estimate_waist(spark, medium_lake))
        if row["midja"]
    ]
    matrix = np.array(
        [visits[row["file_path"], row["row_no"]] for row in labeled_rows], dtype=float
    )
    best_squared_error = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=None)[1][
        0
    ]
    assert (
        sum((row["midja"] - row["midja_estimate"]) ** 2 for row in labeled_rows)
        <= 1.05**2 * best_squared_error
    )


def test_waist_estimate_ignores_subjects_own_waist_measurements(spark, small_lake):
    visits_df = read_table(spark, small_lake, "register_rows")
    is_subject = F.trim("subject_id") == "p0000007"
    modified_df = visits_df.withColumn(
        "midja", F.when(is_subject, "190").otherwise(F.col("midja"))
    )
    subject_rows_df = visits_df.filter(is_subject).select("row_no")
    before_df, after_df = (
        waist.estimate_waists(df).join(subject_rows_df, "row_no").drop("midja")
        for df in (visits_df, modified_df)
    )
    assert before_df.count() > 0
    assert_same_rows(after_df, before_df)


def test_scores_every_project_member_sample(spark, data_dir):
    protein_values_sql = build_statement(
        "biotarn.plans.curation", "subject_protein_values"
    )
    _, samples = run_sql(
        data_dir,
        f"SELECT DISTINCT file_path, data_id, subject_id, case_control = 'case' FROM ({protein_values_sql})",
    )
    scored_rows = collect_records(queries.case_control_scores(spark, data_dir))
    assert all(0 <= row.pop("score") <= 1 for row in scored_rows)
    assert_same_rows(scored_rows, samples)


def test_held_out_case_control_scores_meet_auc_threshold(spark, medium_lake):
    rows_by_label = by_hand.group_by(
        collect_records(queries.case_control_scores(spark, medium_lake)),
        lambda row: row["is_case"],
    )
    cases, controls = (
        [row["score"] for row in rows_by_label[is_case]] for is_case in (True, False)
    )
    assert (np.sign(np.subtract.outer(cases, controls)).mean() + 1) / 2 >= 0.7


def test_out_of_fold_weights_have_no_label_leakage(spark):
    separable_rows = [
        ("OID1", 3, is_case, 2.0 if is_case else -2.0) for is_case in (True, False) * 10
    ]
    weights_df = case_scores.compute_out_of_fold_weights(
        spark.createDataFrame(separable_rows, ["olink_id", "fold", "is_case", "level"])
    )
    assert {
        row["fold"] for row in collect_records(weights_df) if row["weight"] > 0
    } == set(range(case_scores.FOLDS)) - {3}


def _scale_columns(df, factor, *names):
    scaled_columns = {name: F.col(name).try_cast("double") * factor for name in names}
    return df.withColumns(
        {
            name: F.when(F.col(name).rlike(r"^-?\d{1,3}\.\d+$"), value).cast("string")
            for name, value in scaled_columns.items()
        }
    )


def test_scores_and_estimates_do_not_depend_on_units(spark, medium_lake):
    manifest_df, members_df, proteins_df, visits_df = read_tables(
        spark,
        medium_lake,
        "manifest",
        "project_members",
        "protein_rows",
        "register_rows",
    )

    def predict_with_scale(factor):
        scores_df = case_scores.score_samples(
            manifest_df, members_df, _scale_columns(proteins_df, factor, "npx")
        ).sort(*case_scores.SAMPLE_KEY)
        waists_df = waist.estimate_waists(
            _scale_columns(visits_df, factor, *waist.MEASURES)
        ).sort("row_no")
        return [row["score"] for row in collect_records(scores_df)], [
            row["midja_estimate"] / factor for row in collect_records(waists_df)
        ]

    for baseline, scaled in zip(predict_with_scale(1), predict_with_scale(1e7)):
        assert len(set(baseline)) > 100 and scaled == pytest.approx(baseline)
