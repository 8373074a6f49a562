"""Deep-shallow suffix sorting and repeated-byte removal match brute-force implementations."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biotarn.llm.deep_shallow import iter_lcp_intervals, sort_suffixes
from biotarn.llm.spans import merge_spans
from biotarn.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_corpus,
    generate_overlapping_texts,
    generate_words,
    make_corpus_with_invalid_ids,
)
from tests.support.tables import assert_same_rows


def brute_force_suffix_dedup(texts, length):
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for doc_id, data in enumerate(encoded):
        starts = [
            i
            for i in range(len(data) - length + 1)
            if substring_counts[data[i : i + length]] > 1
        ]
        spans = merge_spans((i, i + length) for i in starts)
        removed_positions = {i for start, end in spans for i in range(start, end)}
        yield doc_id, len(data), len(removed_positions), spans, bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab" * 20]), max_size=12).map(
        b"".join
    ),
    st.sampled_from([0, 32]),
)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(text, shallow_depth):
    suffixes = [text[i:] for i in range(len(text) + 1)] * 2
    order, lcp = sort_suffixes(suffixes, shallow_depth)
    sorted_suffixes = sorted(suffixes)
    assert (
        sorted(order) == list(range(len(suffixes)))
        and [suffixes[index] for index in order] == sorted_suffixes
    )
    assert lcp == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


def test_lcp_intervals_are_nested():
    assert sorted(iter_lcp_intervals([3, 5, 5, 0, 2])) == [
        (0, 4, 3),
        (0, 6, 0),
        (1, 4, 5),
        (4, 6, 2),
    ]


@pytest.mark.parametrize(("length", "share_size"), [(60, 512), (100, 6), (1, 512)])
def test_removes_repeats_for_any_partitioning_of_skewed_anchors(
    spark, length, share_size
):
    texts = generate_overlapping_texts(seed=length)
    assert_same_rows(
        remove_repeated_bytes(make_corpus(spark, texts), length, share_size),
        brute_force_suffix_dedup(texts, length),
    )


def test_handles_long_texts_periodic_texts_and_min_length_boundary(spark):
    long_text = " ".join(generate_words(random.Random(1), 30_000))
    texts = [
        long_text,
        "#" + long_text[32_600:33_000] + "#",
        "#" + long_text[70_000:70_399] + "#",
        "=" * 100_000,
        "-" * 400,
        "é" * 201,
    ]
    expected = list(brute_force_suffix_dedup(texts, 400))
    assert [row[2] for row in expected] == [400, 400, 0, 100_000, 0, 402]
    assert_same_rows(remove_repeated_bytes(make_corpus(spark, texts)), expected)


def test_handles_invalid_ids_and_empty_input(spark):
    assert_same_rows(
        remove_repeated_bytes(make_corpus_with_invalid_ids(spark), 5).select(
            "doc_id", "n_removed"
        ),
        [(1, 5), (2, 5)],
    )
    assert remove_repeated_bytes(make_corpus(spark, [])).isEmpty()
