"""End-to-end tests of the jobs and the pipeline on a sample corpus."""

from __future__ import annotations

import zlib

import duckdb
import pytest

import corpus_pipeline
from biotarn.llm import queries
from biotarn.operators import joins
from biotarn.plain_sql import build_statement
from biotarn.runtime.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, vocabulary
from tests.llm.test_classifiers import LABELS_SCHEMA, generate_texts_with_insults
from tests.support.tables import assert_same_rows, load, collect_records


@pytest.mark.parametrize(
    "name", ["exact_copies", "copied_passage_removal", "shingle_components"]
)
def test_query_matches_reference_sql(spark, medium_lake, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_lake}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_statement("biotarn.llm", name))
        result = getattr(queries, name)(spark, medium_lake)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.92),
        (queries.quality_scores, "quality", 2, 4, 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_lake, job, label, fold, folds, accuracy
):
    result = job(spark, medium_lake)
    true_labels = {row["doc_id"]: row[label] for row in load(medium_lake, "labels")}
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_records(result)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        len(rows) == len(load(medium_lake, "documents"))
        and sum(is_correct) / len(is_correct) >= accuracy
    )


def test_each_stage_processes_previous_output_with_zero_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    vocabulary(queries.PIECE_MODEL)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    long_text = " ".join(f"word{i}" for i in range(50_000))
    texts = [
        *generate_texts_with_insults(300),
        long_text,
        long_text + " ",
        "Once " + long_text,
        *EDGE_CASE_TEXTS,
        "no id",
        "twice",
        "twice",
    ]
    docs = make_corpus(spark, texts, [*range(311), None, 311, 311], ["a", "b"] * 157)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0), None) for doc_id in range(300)], LABELS_SCHEMA
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(collect_records(docs))
    non_toxic_ids, exact_deduped_ids, near_deduped_ids = (
        {row["doc_id"] for row in rows} for rows in stage_outputs[:3]
    )
    assert {*range(312), None} - non_toxic_ids == set(range(0, 300, 5))
    assert non_toxic_ids - exact_deduped_ids == {
        300,
        303,
        304,
        None,
    } and exact_deduped_ids - near_deduped_ids == {302}
    word_counts = {
        source: sum(
            len(row["text"].encode().split())
            for row in stage_outputs[3]
            if row["source"] == source
        )
        for source in "ab"
    }
    assert word_counts["a"] == 3 * sum(
        len(row["text"].encode().split())
        for row in stage_outputs[2]
        if row["source"] == "a"
    )
    assert len(stage_outputs[4]) == len(stage_outputs[3]) and all(
        row["parity"] and row["round_trip"] for row in stage_outputs[4]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    vocabulary(queries.PIECE_MODEL)
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
