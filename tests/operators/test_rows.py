"""Tests for row numbering, ranking, sampling and joins, including on skewed keys."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from biotarn.operators import joins, ordinals, ranking
from biotarn.operators.columns import union_by_name
from tests.support import by_hand
from tests.support.plans import get_executed_plan, get_physical_plan
from tests.support.tables import assert_same_rows, collect_records


@pytest.mark.parametrize(
    "with_position", [ordinals.with_position, ordinals.with_sorted_position]
)
def test_positions_are_consecutive_from_one_across_blocks_gaps_and_files(
    spark, with_position
):
    rng = random.Random(4)
    row_numbers = [
        -(2**63),
        -1,
        0,
        65535,
        65536,
        2**63 - 1,
        *rng.sample(range(70_000, 900_000), 300),
    ]
    rows = [(rng.choice("aab"), rng.choice("xy"), row_no) for row_no in row_numbers]
    groups = by_hand.group_by(sorted(rows), lambda row: row[0]).values()

    df = spark.createDataFrame(rows, "key string, file string, row_no bigint")
    result = with_position(df, ["key"], ["file", "row_no"], "place").select(
        *df.columns, "place"
    )
    assert_same_rows(
        result,
        [(*row, position) for group in groups for position, row in enumerate(group, 1)],
    )


@pytest.mark.parametrize("n", [2, 1500])
def test_top_n_per_group_for_small_and_large_n(spark, n):
    df = spark.range(4003).withColumn("is_hot", F.col("id") >= 3)
    expected = [(i, False, i + 1) for i in range(min(n, 3))] + [
        (i + 3, True, i + 1) for i in range(n)
    ]
    assert_same_rows(
        ranking.top_n_per_group(df, ["is_hot"], ["id"], n, "place"), expected
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("b", 1, "only")], ["key", "version", "text"]
    )
    latest = ranking.latest_per_key(df, ["key"], ["version"], F.count("*").alias("n"))
    assert_same_rows(latest, [("a", 2, None, 2), ("b", 1, "only", 1)])


def test_sampling_is_uniform_regardless_of_rows_per_item(spark):
    item_col = F.explode(F.lit([0] * 20 + list(range(10)))).alias("item")
    df = spark.range(1000).select(
        F.col("id").alias("file"), F.lit(42).alias("salt"), item_col
    )
    sampled_rows = collect_records(
        ranking.sample_per_group(df, "file", "item", "salt", 3)
    )
    assert set(Counter(row["file"] for row in sampled_rows).values()) == {3}
    assert list(Counter(row["item"] for row in sampled_rows).values()) == pytest.approx(
        [300] * 10, abs=50
    )
    assert_same_rows(
        ranking.sample_per_group(df.repartition(7), "file", "item", "salt", 3),
        sampled_rows,
    )


def test_nearest_day_join_breaks_ties_by_earlier_day_then_lowest_id(spark):
    def make_df(*rows):
        dated_rows = [
            (key, datetime.date(1800, 1, day), doc_id) for key, day, doc_id in rows
        ]
        return spark.createDataFrame(dated_rows, ["key", "day", "doc_id"])

    candidates = make_df(("a", 10, 2), ("a", 10, 1), ("a", 20, 0))
    df = make_df(
        ("a", 1, 11),
        ("a", 15, 12),
        ("a", 16, 13),
        ("a", 20, 14),
        ("a", 31, 15),
        ("b", 10, 16),
    )
    joined = joins.join_nearest_day(df, candidates, "key", "day", "doc_id").select(
        "doc_id", "nearest.doc_id"
    )
    assert_same_rows(
        joined.toDF("row", "match"),
        [(11, 1), (12, 1), (13, 0), (14, 0), (15, 0), (16, None)],
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    joined = joins.lookup_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined)
    assert joined.filter("count = 30000").count() == 30_000


@pytest.mark.parametrize(("limit", "kept"), [(1000, ["a"]), (10, ["a", "b"])])
def test_rows_are_prefiltered_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df, keys_df = (spark.createDataFrame(zip(keys), ["key"]) for keys in ("ab", "aac"))
    assert_same_rows(joins.narrowed_if_cheap(df, keys_df, "key"), zip(kept))


def test_union_fills_missing_columns_and_widens_conflicting_types(spark):
    dfs = [
        spark.sql("SELECT 1 AS n, 7 AS code"),
        spark.sql("SELECT 0.5D AS n, 'S-1' AS code, true AS flag"),
    ]
    assert_same_rows(union_by_name(dfs), [(1.0, "7", None), (0.5, "S-1", True)])


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_size_aware_lookup_join_shuffles_above_broadcast_limit(
    spark, configure, monkeypatch, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(6)
    lookup_df = spark.range(4).withColumn("twice", F.col("id") * 2)
    joined = joins.size_aware_lookup_join(df, lookup_df, "id")
    assert join in get_physical_plan(joined)
    assert_same_rows(joined, [(n, 2 * n if n < 4 else None) for n in range(6)])
    assert_same_rows(
        joins.size_aware_lookup_join(df, lookup_df, "id", "left_anti"), [(4,), (5,)]
    )


def test_prefix_sum_accumulates_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = ordinals.with_exclusive_prefix_sum(
        spark.range(1000), [F.desc("id")], "id", "before"
    )
    assert_same_rows(totals, [(n, sum(range(n + 1, 1000))) for n in range(1000)])
