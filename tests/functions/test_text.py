"""Tests for tokenization, wildcard matching and edit distance."""

from __future__ import annotations

import itertools

import pytest

from biotarn.functions import text


def _generate_single_edits(word, alphabet):
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1 :]
        yield word[:i] + word[i : i + 2][::-1] + word[i + 2 :]
        for letter in alphabet:
            yield word[:i] + letter + word[i:]
            yield word[:i] + letter + word[i + 1 :]


@pytest.mark.parametrize("query", ["a", "ab", "abc", "ab😀", "abcabc", "ab😀bca"])
def test_bounded_edit_distance_matches_brute_force(spark, query):
    alphabet = sorted({*query, "c"})
    distances = {query: 0}
    for n_edits in range(1, text.max_edit_distance(query) + 1):
        for word in list(distances):
            distances = (
                dict.fromkeys(_generate_single_edits(word, alphabet), n_edits)
                | distances
            )
    words = [
        "".join(word)
        for size in range(len(query) + 3)
        for word in itertools.product(alphabet, repeat=size)
    ]

    df = spark.createDataFrame(zip(words), "word string").select(
        "word", text.bounded_edit_distance("word", query)
    )
    assert dict(df.dropna().collect()) == distances


def test_tokens_are_lowercased_and_split_on_non_word_characters(evaluate):
    expected = {
        "INSULIN-like pro_insulin": ["insulin", "like", "pro_insulin"],
        "FÖRSÖK/2": ["försök", "2"],
        "--": [],
    }
    assert evaluate(text.tokens, expected) == expected


def test_matches_pattern_treats_only_asterisk_as_wildcard(evaluate):
    expected = {
        "a_%.events": True,
        "a_%.\nevents": True,
        "ab%.events": False,
        "a_.events": False,
        "a_%.Events": False,
    }
    assert (
        evaluate(lambda name: text.matches_pattern(name, "a_%.*events"), expected)
        == expected
    )
