"""Link sets whose exact Jaccard similarity meets a threshold, without comparing all pairs.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with members sorted by ascending frequency,
similar sets must overlap in their prefixes, so members of many unrelated sets generate no candidates.

Prefix filtering cannot prune large groups of near-duplicates, which have the same prefixes. Each set in such
a group is first compared with one anchor set, and sets connected by that pass are not compared pairwise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.operators.components import connected_components
from biotarn.operators.joins import lookup_join
from biotarn.operators.sets import (
    PAIR_KEY,
    suffix_columns,
    count_shared_members,
    join_both_sides,
)
from biotarn.runtime.scratch import materialize

# Sets form a large group when more than this many share a prefix member.
LARGE_GROUP_THRESHOLD = 64
# Number of hash buckets used to break ties between equally frequent members, which keeps prefixes short.
RARITY_STEPS = 64


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = F.col("size_a") + F.col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _build_prefixes(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each set's prefix, which any similar set must overlap, and per-set prefix statistics.

    The statistics are the set's ``size``, its rarity cutoff (``cut``) and its suffix size (``rest``).
    """
    rarity = F.count("*") * RARITY_STEPS + F.pmod(
        F.xxhash64("member"), F.lit(RARITY_STEPS)
    )
    ranked = materialize(
        lookup_join(
            members, members.groupBy("member").agg(rarity.alias("rarity")), "member"
        )
    )
    rarity_counts = ranked.groupBy("set_id", "rarity").agg(F.count("*").alias("n"))
    set_window = Window.partitionBy("set_id")
    size = F.sum("n").over(set_window)
    suffix_size = size - F.sum("n").over(set_window.orderBy("rarity"))
    prefix_stats = materialize(
        rarity_counts.select(
            "set_id", "rarity", size.alias("size"), suffix_size.alias("rest")
        )
        .filter(
            F.col("rest") * threshold.denominator < F.col("size") * threshold.numerator
        )
        .groupBy("set_id", "size")
        .agg(F.min("rarity").alias("cut"), F.max("rest").alias("rest"))
    )
    prefixes = lookup_join(ranked, prefix_stats, "set_id").filter(
        F.col("rarity") <= F.col("cut")
    )
    return materialize(prefixes.select("set_id", "member")), prefix_stats


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs whose exact similarity meets the threshold. Candidates must be distinct and include set sizes."""
    pair_columns = [*PAIR_KEY, "size_a", "size_b"]
    size_filtered = candidates.filter(
        _meets_threshold(F.least("size_a", "size_b"), threshold)
    ).select(*pair_columns)
    probes = lookup_join(
        suffix_columns(members, "a", "member"), size_filtered, "set_id_a", "inner"
    )
    matches = lookup_join(
        probes,
        suffix_columns(members, "b", "member"),
        ["set_id_b", "member"],
        "left_semi",
    )
    return (
        matches.groupBy(*pair_columns)
        .count()
        .filter(_meets_threshold(F.col("count"), threshold))
        .select(*PAIR_KEY)
    )


def _filter_by_overlap_bound(
    prefix_overlaps: DataFrame, prefix_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs whose prefix overlap plus the maximum possible suffix overlap meets the threshold."""
    suffix_bound = F.when(F.col("cut_a") <= F.col("cut_b"), F.col("rest_a")).otherwise(
        F.col("rest_b")
    )
    return join_both_sides(prefix_overlaps, prefix_stats).filter(
        _meets_threshold(F.col("shared") + suffix_bound, threshold)
    )


def _count_remaining_prefix_overlaps(
    edges: DataFrame, large_groups: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Count prefix overlaps, skipping pairs within each large group's largest connected component."""
    components = connected_components(
        large_groups.select("member", F.col("set_id").alias("node")),
        edges.toDF("a", "b"),
    )
    largest_components = (
        components.groupBy("member", "component")
        .count()
        .groupBy("member")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    in_largest = lookup_join(
        components, largest_components, ["member", "component"], "left_semi"
    )
    in_largest = materialize(in_largest.select(F.col("node").alias("set_id"), "member"))
    remaining = prefixes.join(in_largest, ["set_id", "member"], "left_anti")
    cross_pairs = lookup_join(
        suffix_columns(in_largest, "a", "member"),
        suffix_columns(remaining, "b", "member"),
        "member",
        "inner",
    )
    overlaps = count_shared_members(remaining).union(
        cross_pairs.select(F.least(*PAIR_KEY), F.greatest(*PAIR_KEY), F.lit(1))
    )
    return overlaps.groupBy(*PAIR_KEY).agg(F.sum("shared").alias("shared"))


def find_similarity_edges(
    members: DataFrame,
    threshold: Fraction,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return enough ``(a, b)`` edges between similar sets to give the same components as all similar pairs."""
    prefixes, prefix_stats = _build_prefixes(members, threshold)
    member_stats = prefixes.groupBy("member").agg(
        F.count("*").alias("n_sets"), F.min("set_id").alias("anchor")
    )
    anchors = member_stats.filter(F.col("n_sets") > large_group_threshold)
    if anchors.isEmpty():
        return _verify_candidates(
            _filter_by_overlap_bound(
                count_shared_members(prefixes), prefix_stats, threshold
            ),
            members,
            threshold,
        ).toDF("a", "b")

    large_groups = lookup_join(prefixes, anchors, "member", "inner")
    anchor_pairs = (
        large_groups.filter(F.col("set_id") != F.col("anchor"))
        .select("set_id", "anchor")
        .distinct()
        .toDF(*PAIR_KEY)
    )
    anchor_edges = materialize(
        _verify_candidates(
            join_both_sides(anchor_pairs, prefix_stats), members, threshold
        )
    )
    remaining_edges = _verify_candidates(
        _filter_by_overlap_bound(
            _count_remaining_prefix_overlaps(anchor_edges, large_groups, prefixes),
            prefix_stats,
            threshold,
        ),
        members,
        threshold,
    )
    return anchor_edges.union(remaining_edges).toDF("a", "b")
