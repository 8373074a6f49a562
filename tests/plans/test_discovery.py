"""Tests that discovery queries read only the data they need. Results are compared with plain SQL elsewhere."""

from __future__ import annotations

import re

import pytest

from biotarn.plain_sql import build_statement
from biotarn.plans.discovery import queries
from biotarn.sources.store import IndexStore
from biotarn.sources.tables import read_table
from tests.support.plans import get_executed_plan, get_physical_plan
from tests.support.tables import assert_matches_sql

KEY_ONLY_QUERIES = [
    "list_datasets",
    "dataset_overlap",
    "repeat_subjects",
    "top_subjects_in_dataset",
]


@pytest.fixture(scope="module")
def with_store(spark, odd_lake, tmp_path_factory):
    """Return a directory with the dirty lake's documents in an index store and no index_docs table."""
    data_dir = str(tmp_path_factory.mktemp("stored"))
    IndexStore.of_tables(spark, data_dir).import_documents(
        read_table(spark, odd_lake, "index_docs")
    )
    return data_dir


@pytest.mark.parametrize(
    "name", [*KEY_ONLY_QUERIES, "term_filter", "wildcard_match", "dataset_catalog"]
)
def test_store_results_match_table_results(spark, odd_lake, with_store, name):
    assert_matches_sql(
        getattr(queries, name)(spark, with_store),
        odd_lake,
        build_statement(queries.__package__, name),
    )


@pytest.mark.parametrize("name", KEY_ONLY_QUERIES)
def test_cohort_queries_on_store_do_not_read_body_column(spark, with_store, name):
    assert "body:string" not in get_physical_plan(
        getattr(queries, name)(spark, with_store)
    )


def test_view_filter_is_pushed_down_and_unused_columns_are_pruned(spark, small_lake):
    plan = get_physical_plan(queries.repeat_subjects(spark, small_lake))
    assert "StringEndsWith(index_name,events)" in plan
    assert "ReadSchema: struct<index_name:string,body:string>" in plan


@pytest.mark.parametrize(
    "query", [queries.term_filter, queries.events_view, queries.sample_reuse]
)
def test_body_is_parsed_once_regardless_of_field_count(spark, small_lake, query):
    assert get_physical_plan(query(spark, small_lake)).count("from_json(") == 1


@pytest.mark.parametrize("query", [queries.dataset_overlap, queries.event_facets])
def test_reused_documents_are_scanned_once(spark, small_lake, query):
    final_plan = get_executed_plan(query(spark, small_lake)).partition("Initial Plan")[
        0
    ]
    assert len(re.findall("Scan parquet", final_plan)) == 1


def test_top_buckets_avoid_global_sort(spark, small_lake):
    assert "TakeOrderedAndProject" in get_physical_plan(
        queries.top_subjects_in_dataset(spark, small_lake)
    )


def test_malformed_queries_fail_fast(spark, small_lake):
    with pytest.raises(ValueError, match="must end in"):
        queries.wildcard_match(spark, small_lake, word="insul")
    with pytest.raises(ValueError, match="field=text"):
        queries.find(spark, small_lake, equals=["plasma"])


@pytest.mark.parametrize("query", [queries.repeat_subjects, queries.select_cohort])
def test_event_queries_on_store_prune_non_event_partitions(spark, with_store, query):
    assert re.search(
        r"PartitionFilters: \[.*index_kind#\d+ = events",
        get_physical_plan(query(spark, with_store)),
    )
