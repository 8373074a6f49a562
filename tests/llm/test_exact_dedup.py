"""Streaming deduplication finds exact duplicates across batches and restarts, even when hashes collide."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from biotarn.llm.exact_dedup import (
    find_duplicates,
    find_duplicates_in_files,
    start_dedup_stream,
    read_dedup_state,
)
from tests.llm.support import (
    make_corpus,
    generate_overlapping_texts,
    make_corpus_with_invalid_ids,
)
from tests.support.tables import assert_same_rows


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    for content, members in groups.items():
        _, keep_id = min(members)
        for _, doc_id in members:
            yield doc_id, keep_id, len(members), doc_id == keep_id, sha256(
                content
            ).hexdigest()


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    long_text = "many words " * 200_000
    texts = [
        "ab",
        "a b",
        "a\tb",
        "AB",
        None,
        "",
        "a\xa0b",
        long_text,
        long_text + "\n",
        long_text + "!",
    ]
    result = find_duplicates(make_corpus(spark, texts))
    assert_same_rows(
        result.select("doc_id", "keep_id"), enumerate([1, 1, 1, 3, 4, 4, 6, 8, 8, 9])
    )
    assert_same_rows(result, brute_force_exact_dedup(texts))


def test_restart_restores_state_and_reads_only_new_files(spark, tmp_path):
    texts = generate_overlapping_texts(seed=1)
    input_path = str(tmp_path / "documents")
    state_path = str(tmp_path / "state")
    documents = make_corpus(spark, texts)
    documents.filter("doc_id >= 60").coalesce(2).write.parquet(input_path)
    start_dedup_stream(
        spark, input_path, state_path, files_per_batch=1
    ).awaitTermination()
    documents.filter("doc_id < 60").write.mode("append").parquet(input_path)
    resumed_query = start_dedup_stream(spark, input_path, state_path)
    resumed_query.awaitTermination()
    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 60
    assert (
        "rocksdbCommitFlushLatency"
        in resumed_query.lastProgress.stateOperators[0].customMetrics
    )
    expected = list(brute_force_exact_dedup(texts))
    assert_same_rows(find_duplicates_in_files(spark, input_path, state_path), expected)
    assert_same_rows(
        read_dedup_state(spark, state_path).select("keeper.doc_id"),
        {(row[1],) for row in expected},
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    texts = generate_overlapping_texts(seed=2, n_texts=400)
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents"))
    assert_same_rows(
        find_duplicates_in_files(spark, str(tmp_path / "documents"), digest_bytes=1),
        brute_force_exact_dedup(texts),
    )


def test_handles_invalid_ids_and_empty_input(spark):
    expected = [
        (None, None, 1, True),
        (1, 1, 3, True),
        (1, 1, 3, False),
        (2, 2, 1, True),
        (2, 1, 3, False),
    ]
    assert_same_rows(
        find_duplicates(make_corpus_with_invalid_ids(spark)).drop("text_sha256"),
        expected,
    )
    assert find_duplicates(make_corpus(spark, [])).isEmpty()
