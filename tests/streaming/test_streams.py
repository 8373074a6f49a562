"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException

from biotarn.runtime.session import ROCKSDB_STATE
from biotarn.sources.store import IndexStore
from biotarn.sources.tables import SCHEMAS
from biotarn.sources.versioned import VersionedTable
from biotarn.streaming import queries
from tests.support.files import (
    Stopped,
    make_bulk_text,
    write_files,
    stopped_before_publishing,
)
from tests.support.tables import assert_same_rows


def _make_timestamp(day):
    return datetime.datetime(2024, 1, day, 12)


def _make_event(subject_id, event_date, load_day, index_name="a--events"):
    body = json.dumps(
        {"subject_id": subject_id, "event_date": event_date, "dataset.filename": "f"}
    )
    return {
        "index_name": index_name,
        "loaded_at": _make_timestamp(load_day),
        "body": body,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    def append_rows(table, *rows):
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )

    return append_rows


@pytest.fixture
def follow(spark, tmp_path):
    return lambda job: job(spark, str(tmp_path), output=f"{tmp_path}/out")


def _run_with_interruptions(run_stream):
    """Fail the stream just before and just after the batch commit, then rerun it to completion."""
    with stopped_before_publishing("version-"):
        run_stream()

    def commit_then_fail(*args, original_commit=VersionedTable.commit, **kwargs):
        original_commit(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        run_stream()
    return run_stream()


def test_subject_count_is_deduplicated_across_batches(deliver, follow, configure):
    configure({"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE})
    deliver(
        "index_docs",
        _make_event("p1", "1801-05-06", 5),
        _make_event("p1", "06.05.1700", 5),
        _make_event(None, None, 5),
    )
    follow(queries.follow_datasets)
    deliver(
        "index_docs",
        _make_event("p1", "1800-01-01", 1),
        _make_event("p2", None, 2),
        _make_event("p3", None, 9, "datasets"),
    )
    _run_with_interruptions(lambda: follow(queries.follow_datasets))
    deliver("index_docs", _make_event("p2", None, 3))
    date_range = datetime.date(1800, 1, 1), datetime.date(1801, 5, 6)
    assert_same_rows(
        follow(queries.follow_datasets), [("f", 6, *date_range, _make_timestamp(5), 2)]
    )


def test_late_documents_are_counted_by_load_date(deliver, follow):
    deliver("index_docs", _make_event("p1", None, 30), _make_event("p1", None, 1))
    follow(queries.follow_load_activity)
    deliver(
        "index_docs",
        _make_event("p1", None, 1, "b--events"),
        _make_event("p1", None, 1, "notes"),
    )
    first_date = _make_timestamp(1).date()
    last_date = _make_timestamp(30).date()
    expected = [
        (first_date, "events", 2, 2, 1),
        (first_date, "other", 1, 1, 1),
        (last_date, "events", 1, 1, 1),
    ]
    assert_same_rows(follow(queries.follow_load_activity), expected)


def test_late_row_corrects_first_repeat_timestamp(deliver, follow):
    days = ["1801-01-01", "1802-01-01", "1803-01-01"]
    deliver(
        "index_docs",
        *[_make_event("p1", day, 10 + n) for n, day in enumerate(days)],
        _make_event("p2", days[0], 7),
    )
    assert_same_rows(
        follow(queries.follow_repeat_subjects), [("p1", 3, _make_timestamp(11))]
    )
    deliver(
        "index_docs",
        _make_event("p1", days[2], 1),
        _make_event("p2", days[0], 8),
        _make_event("p2", days[1], 7),
    )
    result_df = _run_with_interruptions(lambda: follow(queries.follow_repeat_subjects))
    assert_same_rows(
        result_df, [("p1", 3, _make_timestamp(10)), ("p2", 2, _make_timestamp(7))]
    )


def test_only_newer_consent_removes_subject_from_blocklist(deliver, follow):
    def make_row(consent_id, subject_id, decision, decision_day):
        return (
            consent_id,
            subject_id,
            decision,
            _make_timestamp(decision_day),
            _make_timestamp(31),
        )

    deliver("index_docs", _make_event("p1", None, 1), _make_event("p1", None, 1))
    deliver(
        "consents", make_row(1, "p1", " Refusal", 5), make_row(2, "p2", "refusal", 5)
    )
    assert_same_rows(
        follow(queries.follow_refusals),
        [("p1", _make_timestamp(5), 2, 1), ("p2", _make_timestamp(5), 0, 0)],
    )
    deliver(
        "consents",
        make_row(3, "p1", "consent", 4),
        make_row(4, "p2", "consent", 5),
        make_row(5, "p1", "later", 9),
    )
    assert_same_rows(
        _run_with_interruptions(lambda: follow(queries.follow_refusals)),
        [("p1", _make_timestamp(5), 2, 1)],
    )


def test_register_rows_are_written_to_both_event_tables_exactly_once(deliver, follow):
    deliver("register_rows", {"file_path": "f", "row_no": 2, "pdatum": "1801-05-06"})
    follow(queries.follow_register)
    deliver("register_rows", {"file_path": "f", "row_no": 1, "q_date": "soon"})
    events_df = _run_with_interruptions(lambda: follow(queries.follow_register)).select(
        "row_no", "event_type", "event_date"
    )
    undated_rows = [
        (1, "health,sample", None),
        (1, "questionnaire", None),
        (2, "questionnaire", None),
    ]
    assert_same_rows(
        events_df, [(2, "health,sample", datetime.date(1801, 5, 6)), *undated_rows]
    )


def test_bulk_files_are_loaded_once_and_invalid_pairs_quarantined(spark, tmp_path):
    def run_stream():
        return queries.stream_bulk_files(spark, str(tmp_path), lake=f"{tmp_path}/files")

    write_files(
        tmp_path / "files",
        {
            "/_pilot/.index_1.ndjson": make_bulk_text("a", {}, {}),
            "/x1/notes.txt": make_bulk_text("a", {}),
        },
    )
    assert_same_rows(run_stream(), [("a", 2, 1, 0, 4)])
    # This synthetic file is deliberately truncated.
    write_files(
        tmp_path / "files",
        {
            "/x 2/index_2.ndjson": make_bulk_text("a", {"subject_id": "p1"}, {"n": 1})[
                :-3
            ]
        },
    )
    assert_same_rows(_run_with_interruptions(run_stream), [("a", 3, 2, 1, 24)])
    quarantined_df = (
        IndexStore.of_tables(spark, str(tmp_path))
        .quarantine()
        .select("file_path", "line_no", "status")
    )
    assert_same_rows(quarantined_df, [("/x 2/index_2.ndjson", 3, "bad_document")])


def test_single_subject_batch_rewrites_only_its_bucket(deliver, follow):
    deliver(
        "index_docs",
        *[
            _make_event(f"p{n}", day, 1)
            for n in range(40)
            for day in ("1801-01-01", "1802-01-01")
        ],
    )
    files_before = set(follow(queries.follow_repeat_subjects).inputFiles())
    deliver("index_docs", _make_event("p7", "1803-01-01", 2))
    updated_df = follow(queries.follow_repeat_subjects)
    assert (
        len(files_before) > 2 and len(files_before ^ set(updated_df.inputFiles())) == 2
    )
    assert_same_rows(updated_df.groupBy("n_dates").count(), [(2, 39), (3, 1)])
