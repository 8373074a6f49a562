"""Substring deduplication by window doubling matches a brute-force comparison of all windows."""

from __future__ import annotations

import random

import pytest

from biotarn.llm.spans import merge_spans
from biotarn.llm.substring_dedup import (
    doubling_lengths,
    extend_windows,
    remove_duplicate_passages,
)
from tests.llm.support import (
    make_corpus,
    generate_overlapping_texts,
    generate_words,
    make_corpus_with_invalid_ids,
)
from tests.support.tables import assert_same_rows


def brute_force_substring_dedup(texts, window):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        spans = merge_spans(
            (i, i + window)
            for i, passage in enumerate(windows)
            if passage in seen_windows
        )
        removed_positions = {i for start, end in spans for i in range(start, end)}
        seen_windows.update(windows)
        cleaned_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), spans, cleaned_bytes.decode()


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(50, 8) == [13, 25, 50]
    assert doubling_lengths(8, 1) == [1, 2, 4, 8]
    assert doubling_lengths(5, 8) == [5]


def test_each_level_only_subdivides_runs_of_previous_level():
    data = " ".join(generate_words(random.Random(0), 3000)).encode()
    level_0, level_1, level_2 = (
        set(next(extend_windows([13, 25, 50], level, 0, data))[1]) for level in range(3)
    )
    assert level_0 < level_1 < level_2 and len(level_0) < 3000 / 10


@pytest.mark.parametrize(("window", "shortest"), [(50, 8), (21, 2), (1, 8)])
def test_removes_duplicate_windows(spark, window, shortest):
    texts = generate_overlapping_texts(seed=window)
    expected = list(brute_force_substring_dedup(texts, window))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, *_ in expected)
    assert_same_rows(
        remove_duplicate_passages(make_corpus(spark, texts), window, shortest), expected
    )


def test_removes_duplicate_at_end_of_long_text_but_keeps_match_shorter_than_window(
    spark,
):
    long_doc_words = generate_words(random.Random(2), 300_000)
    texts = [
        " ".join(words)
        for words in (
            long_doc_words[-50:],
            long_doc_words,
            long_doc_words[1000:1049],
            long_doc_words[210_000:230_000],
        )
    ]
    cleaned = remove_duplicate_passages(make_corpus(spark, texts)).select(
        "doc_id", "n_removed", "text"
    )
    assert_same_rows(
        cleaned,
        [
            (0, 0, texts[0]),
            (1, 50, " ".join(long_doc_words[:-50])),
            (2, 0, texts[2]),
            (3, 20_000, ""),
        ],
    )


def test_handles_invalid_ids_and_empty_input(spark):
    assert_same_rows(
        remove_duplicate_passages(make_corpus_with_invalid_ids(spark), 3).select(
            "doc_id", "text"
        ),
        [(1, "b b b"), (2, "")],
    )
    assert remove_duplicate_passages(make_corpus(spark, [])).isEmpty()
