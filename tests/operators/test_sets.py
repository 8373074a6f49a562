"""Set operators and connected components match reference results computed with Python sets."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from biotarn.operators import sets
from biotarn.operators.components import connected_components
from biotarn.operators.similarity import find_similarity_edges
from biotarn.runtime.scratch import materialize
from tests.support.plans import measure_max_exchange_rows
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def families():
    """Return random variants of a few base sets, most sharing one common member, plus a superset of them all."""
    rng = random.Random(2)
    base_sets = [rng.sample(range(1, 90), size) for size in (1, 2, 3, 8, 30)]
    variants = [
        {member for member in base if rng.random() < 0.8}
        for base in base_sets
        for _ in range(10)
    ]
    sets_by_id = {
        f"s{n:02d}": members | {rng.choice([0, 0, n])}
        for n, members in enumerate(variants)
    }
    return sets_by_id | {"all": set(range(90))}


@pytest.fixture(scope="module")
def members(spark, families):
    rows = [
        (set_id, member) for set_id, members in families.items() for member in members
    ]
    return materialize(spark.createDataFrame(rows, "set_id string, member int"))


def _iter_set_pairs(families):
    return (
        (a, b, families[a], families[b])
        for a, b in itertools.combinations(sorted(families), 2)
    )


@pytest.mark.parametrize("tile_side", [1, 4, 64])
def test_intersection_sizes_are_exact_for_any_tile_size(families, members, tile_side):
    sizes = sets.count_intersection_sizes(members, tile_side).select(
        "set_id_a", "set_id_b", "size_a", "size_b", "shared"
    )
    assert_same_rows(
        sizes,
        [
            (a, b, len(x), len(y), len(x & y))
            for a, b, x, y in _iter_set_pairs(families)
            if x & y
        ],
    )


def _find_connected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def _find_similar_pairs(families, threshold):
    return [
        (a, b)
        for a, b, x, y in _iter_set_pairs(families)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_edges_equal_similar_pairs_without_hot_keys(families, members, threshold):
    assert_same_rows(
        find_similarity_edges(members, threshold),
        _find_similar_pairs(families, threshold),
    )


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(Fraction(1, 2), 3), (Fraction(3, 4), 1)]
)
def test_edges_preserve_connected_components_with_hot_keys(
    families, members, threshold, crowd
):
    edges = [
        tuple(sorted(edge))
        for edge in find_similarity_edges(members, threshold, crowd).collect()
    ]
    similar_pairs = _find_similar_pairs(families, threshold)
    assert set(edges) <= set(similar_pairs) and _find_connected_components(
        edges
    ) == _find_connected_components(similar_pairs)


def test_near_duplicates_link_to_one_representative_instead_of_all_pairs(spark):
    member_col = F.explode(
        F.array_append(F.sequence(F.lit(-20), F.lit(-1)), F.col("id").cast("int"))
    )
    near_duplicates = spark.range(3000).select(
        F.col("id").alias("set_id"), member_col.alias("member")
    )
    assert_same_rows(
        find_similarity_edges(near_duplicates, Fraction(1, 2)),
        [(n, 0) for n in range(1, 3000)],
    )


def test_equal_sets_share_a_representative(families, members):
    expected = [
        (
            set_id,
            min(other_id for other_id in families if families[other_id] == member_set),
        )
        for set_id, member_set in families.items()
    ]
    assert_same_rows(sets.find_representatives(members), expected)


def test_unions_count_each_member_once(spark, families, members):
    set_ids_by_label = {
        "none": ["unknown"],
        "one": ["s45"],
        "many": [*families][::3],
        "with all": ["s20", "all", "unknown"],
    }
    labels_df = spark.createDataFrame(
        [
            (label, set_id)
            for label in set_ids_by_label
            for set_id in set_ids_by_label[label]
        ],
        ["label", "set_id"],
    )
    unions = {
        label: {member for set_id in set_ids for member in families.get(set_id, ())}
        for label, set_ids in set_ids_by_label.items()
    }
    assert_same_rows(
        sets.count_union_sizes(labels_df, members),
        [
            (label, len(set_ids_by_label[label]), len(unions[label]))
            for label in set_ids_by_label
        ],
    )


def test_unions_do_not_shuffle_each_member_once_per_label(spark, families, members):
    rng = random.Random(4)
    set_ids_by_label = {
        n: rng.sample(sorted(families), 20 if n % 10 else 2) for n in range(300)
    }
    labels_df = spark.createDataFrame(
        [
            (label, set_id)
            for label in set_ids_by_label
            for set_id in set_ids_by_label[label]
        ],
        ["label", "set_id"],
    )
    expected = [
        (n, len(set_ids), len(set().union(*map(families.get, set_ids))))
        for n, set_ids in set_ids_by_label.items()
    ]
    sizes = sets.count_union_sizes(labels_df, members)
    assert_same_rows(sizes, expected)
    assert (
        0
        < measure_max_exchange_rows(sizes, "Shuffle")
        < sum(size for *_, size in expected) / 10
    )


@pytest.mark.parametrize("tasks", ["1", "16"])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, configure, tasks
):
    configure(
        {
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    nodes = [f"{letter}{n}" for letter in "aÖ😀\uff21" for n in range(100)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:-1]
    isolated_node = nodes[-1]
    edges = [
        *itertools.pairwise(chain),
        *[(node, max(star)) for node in star * 2],
        (isolated_node, isolated_node),
        (isolated_node, None),
    ]

    components = connected_components(
        spark.createDataFrame(zip(nodes), ["node"]),
        spark.createDataFrame(edges, ["a", "b"]),
    )
    assert_same_rows(
        components,
        [
            (node, min(group))
            for group in (chain, star, [isolated_node])
            for node in group
        ],
    )
