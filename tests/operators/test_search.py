"""Tests for search predicates on document fields. The documents and the person's name are fictional."""

from __future__ import annotations

import pytest

from biotarn.operators.search import (
    Search,
    any_word,
    fuzzy,
    filter_matching,
    exclude_matching,
    prefix,
    term,
    word_prefix,
)

BODIES = [
    '{"kind":"sample","path":"/lake/x2/a.csv","code":9440}',
    '{"kind":"s\\u0061mple","path":"\\/lake\\/x20","code":"9440"}',
    '{"kind":"health,sample","PI.1":{"name":"Orn Vell"}}',
    '{"kind":null,"other":"sample"}',
    '{"kind":"sample"',
]


@pytest.mark.parametrize(
    ("search", "found"),
    [
        (Search(), {0, 1, 2, 3, 4}),
        (Search("*-1"), {1}),
        (Search(clauses=[term("kind", "sample")]), {0, 1}),
        (Search(clauses=[term("code", "9440")]), {0, 1}),
        (Search(clauses=[any_word("kind", "SAMPLE")]), {0, 1, 2}),
        (Search(clauses=[prefix("path", "/lake/x2")]), {0, 1}),
        (Search(clauses=[any_word("path", "X2"), word_prefix("kind", "Sam")]), {0}),
        (Search(clauses=[fuzzy("PI.1.name.keyword", "Onr Vel")]), {2}),
        (Search(clauses=[term("absent", "sample")]), set()),
    ],
)
def test_filter_and_exclude_return_complementary_documents(spark, search, found):
    rows = [(doc_id, f"index-{doc_id}", body) for doc_id, body in enumerate(BODIES)]
    documents = spark.createDataFrame(rows, ["doc_id", "index_name", "body"])
    assert {row.doc_id for row in filter_matching(documents, search).collect()} == found
    assert {row.doc_id for row in exclude_matching(documents, search).collect()} == set(
        range(len(BODIES))
    ) - found
