"""DivideSkip and the Jaccard similarity join match a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biotarn.llm.divide_skip import InvertedIndex, merge_skip
from biotarn.llm.jaccard_join import jaccard_join
from tests.llm.support import (
    make_corpus,
    generate_overlapping_texts,
    generate_words,
    make_corpus_with_invalid_ids,
)
from tests.support.tables import assert_same_rows

small_sets = st.sets(st.integers(0, 15), min_size=1)


def brute_force_jaccard_join(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    component_ids, edges = list(range(len(shingle_sets))), []
    representative_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if overlap and Fraction(overlap, union_size) >= Fraction(str(threshold)):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
            if (representative_ids[a], representative_ids[b]) == (a, b):
                edges.append((a, b, overlap, overlap / union_size))
    return (
        list(
            zip(
                range(len(shingle_sets)),
                map(len, shingle_sets),
                component_ids,
                representative_ids,
            )
        ),
        edges,
    )


@settings(database=None, deadline=None)
@given(st.lists(small_sets, min_size=1, max_size=10), st.integers(1, 8), small_sets)
def test_merge_skip_returns_counts_of_candidates_with_min_overlap(
    posting_lists, min_overlap, candidate_ids
):
    end_offsets = np.cumsum([len(doc_ids) for doc_ids in posting_lists]).tolist()
    postings = [doc_id for doc_ids in posting_lists for doc_id in sorted(doc_ids)]
    matches = merge_skip(
        postings,
        list(zip([0, *end_offsets], end_offsets)),
        min_overlap,
        bytearray(doc_id in candidate_ids for doc_id in range(16)),
    )
    counts = [
        (doc_id, sum(doc_id in doc_ids for doc_ids in posting_lists))
        for doc_id in sorted(candidate_ids)
    ]
    assert list(matches) == [
        (doc_id, count) for doc_id, count in counts if count >= min_overlap
    ]


@settings(database=None, deadline=None)
@given(st.lists(small_sets, min_size=1, max_size=20), small_sets, st.integers(1, 10))
def test_divide_skip_finds_sets_with_min_overlap(token_sets, query, min_overlap):
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in token_sets])
    matches = index.search(
        np.array(sorted(query)), min_overlap, bytearray([1] * len(token_sets))
    )
    assert list(matches) == [
        (i, len(tokens & query))
        for i, tokens in enumerate(token_sets)
        if len(tokens & query) >= min_overlap
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "part_shingles"),
    [(4, 0.85, 2**18), (5, 0.8, 1000), (2, 0.5, 3000)],
)
def test_components_are_exact_for_any_partition_size(
    spark, width, threshold, part_shingles
):
    texts = generate_overlapping_texts(seed=width)
    joined = jaccard_join(
        make_corpus(spark, texts), width, threshold, part_shingles=part_shingles
    )
    assert_same_rows(
        joined.documents, brute_force_jaccard_join(texts, width, threshold)[0]
    )


def test_every_link_option_returns_all_edges_between_distinct_sets(spark):
    texts = generate_overlapping_texts(seed=7)
    joined = jaccard_join(
        make_corpus(spark, texts), 3, 0.7, every_link=True, part_shingles=1500
    )
    assert_same_rows(joined.links, brute_force_jaccard_join(texts, 3, 0.7)[1])


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words = [f"w{i}" for i in range(23)]
    long_doc_words = generate_words(random.Random(3), 250_000)
    texts = [
        " ".join(part)
        for part in (words, words[:20], words[4:], long_doc_words, long_doc_words[:-9])
    ] + ["Ä b", "Ä B", "ä b"]
    components = jaccard_join(make_corpus(spark, texts), 4, 0.85).documents.select(
        "doc_id", "component_id"
    )
    assert_same_rows(components, enumerate([0, 0, 2, 3, 3, 5, 5, 7]))


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark):
    base_words = generate_words(random.Random(4), 100)
    texts = [
        " ".join([*base_words[: i % 100], f"own{i}", *base_words[i % 100 :]])
        for i in range(1500)
    ]
    joined = jaccard_join(make_corpus(spark, texts), 4, 0.8, part_shingles=60_000)
    assert_same_rows(joined.documents.select("component_id").distinct(), [(0,)])
    assert joined.links.count() < 2 * len(texts)


def test_handles_invalid_ids_and_empty_input(spark):
    assert_same_rows(
        jaccard_join(make_corpus_with_invalid_ids(spark)).documents,
        [(1, 1, 1, 1), (2, 1, 1, 1)],
    )
    assert jaccard_join(make_corpus(spark, [])).documents.isEmpty()
