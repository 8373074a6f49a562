"""Exact set operations over many sets, represented as distinct ``(set_id, member)`` rows.

Both keys can be heavily skewed, so neither a whole set nor all sets of a hot member are collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.operators.joins import lookup_join
from biotarn.runtime.scratch import materialize

TILE_SIDE = 64
PAIR_KEY = ("set_id_a", "set_id_b")

_WORD_BITS = 64


def count_set_sizes(members: DataFrame) -> DataFrame:
    """Return the ``size`` of each ``set_id``."""
    return members.groupBy("set_id").agg(F.count("*").alias("size"))


def suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    """Suffix all column names not in ``exclude`` to mark them as side ``a`` or ``b`` of a pair."""
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in exclude}
    )


def join_both_sides(pairs: DataFrame, per_set: DataFrame) -> DataFrame:
    """Join a lookup table with one row per set to both sides of each pair."""
    return lookup_join(
        lookup_join(pairs, suffix_columns(per_set, "a"), "set_id_a"),
        suffix_columns(per_set, "b"),
        "set_id_b",
    )


def count_shared_members(members: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return the ``shared`` member count for each pair of overlapping sets, with ``set_id_a`` < ``set_id_b``.

    Each member increments a square block of the co-occurrence matrix. For a hot member, the block
    is split into tiles of about ``tile_side`` sets per side, distributed across tasks. Identical
    tiles, such as those of subjects in the same studies, are deduplicated into one weighted tile
    before being exploded, and only cells that belong to the result are generated.
    """
    hot_members = (
        members.groupBy("member")
        .agg(F.ceil(F.count("*") / tile_side).alias("strips"))
        .filter(F.col("strips") > 1)
    )
    num_buckets = F.coalesce("strips", F.lit(1))
    replicated = lookup_join(members, hot_members, "member").select(
        "member",
        "set_id",
        F.pmod(F.xxhash64("set_id"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )

    def collect_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("set_id"))))

    tiles = (
        replicated.groupBy(
            "member", F.least("own", "other"), F.greatest("own", "other")
        )
        .agg(
            collect_ids(F.col("own") <= F.col("other")).alias("down"),
            collect_ids(F.col("own") >= F.col("other")).alias("across"),
        )
        .groupBy("down", "across")
        .agg(F.count("*").alias("weight"))
    )
    cells = (
        tiles.withColumn("diagonal", F.col("down") == F.col("across"))
        .select("weight", "diagonal", "across", F.explode("down").alias("x"))
        .select("weight", "diagonal", "x", F.explode("across").alias("y"))
        .filter(~F.col("diagonal") | (F.col("x") < F.col("y")))
    )
    pairs = cells.groupBy(
        F.least("x", "y").alias("set_id_a"), F.greatest("x", "y").alias("set_id_b")
    )
    return pairs.agg(F.sum("weight").alias("shared"))


def count_intersection_sizes(
    members: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``size_a``, ``size_b`` and ``shared`` for each overlapping pair, with ``set_id_a`` < ``set_id_b``."""
    return join_both_sides(
        count_shared_members(members, tile_side), count_set_sizes(members)
    )


def find_representatives(members: DataFrame) -> DataFrame:
    """Map each ``set_id`` to its ``representative``, the minimum id among sets with identical members.

    Sets are compared by size and an order-independent 128-bit digest.
    """
    digests = members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit("high"), "member")).alias("high"),
        F.bit_xor(F.xxhash64(F.lit("low"), "member")).alias("low"),
    )
    digest_key = ["size", "high", "low"]
    representatives = digests.groupBy(*digest_key).agg(
        F.min("set_id").alias("representative")
    )
    return lookup_join(digests, representatives, digest_key).select(
        "set_id", "representative"
    )


def _assign_label_bits(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each ``label`` a bitmask position (``word``, ``bit``) and compute its ``n_sets`` and ``base``.

    The base is the set, if any, that is larger than the label's other sets combined. Labels are sorted by
    base and then by set count, so that a set's labels pack into few words.
    """
    with_sizes = lookup_join(labels, count_set_sizes(members), "set_id").fillna(
        {"size": 0}
    )
    largest = F.max(F.struct("size", "set_id"))
    label_stats = with_sizes.groupBy("label").agg(
        F.count("*").alias("n_sets"),
        F.when(2 * largest["size"] > F.sum("size"), largest).alias("largest"),
    )
    slots = label_stats.orderBy("largest", F.desc("n_sets"), "label").withColumn(
        "slot", F.monotonically_increasing_id()
    )
    return materialize(slots).select(
        "label",
        "n_sets",
        F.col("largest.set_id").alias("base"),
        F.coalesce("largest.size", F.lit(0)).alias("base_size"),
        F.expr(f"slot DIV {_WORD_BITS}").alias("word"),
        (F.col("slot") % _WORD_BITS).cast("int").alias("bit"),
    )


def _build_member_bitmasks(members: DataFrame, masks: DataFrame) -> DataFrame:
    """Bitwise-OR the label masks of each member's sets into one ``mask`` per ``member``, ``word`` and ``base``."""
    joined = lookup_join(members, masks, "set_id", "inner")
    return joined.groupBy("member", "word", "base").agg(F.bit_or("mask").alias("mask"))


def count_union_sizes(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``n_sets`` and the union size ``n_members`` per ``label``, given distinct ``(label, set_id)`` rows.

    Labels are encoded as bitmasks to avoid generating member-label pairs: one shuffled row covers up to 64
    labels of a set, and a member counts toward every bit that any of its sets has. A base set, one larger
    than the label's other sets combined, contributes only its size, and the others add the members it lacks.
    This avoids replicating a single huge set.
    """
    label_bits = _assign_label_bits(labels, members)
    non_base_sets = lookup_join(labels, label_bits, "label").filter(
        ~F.col("set_id").eqNullSafe(F.col("base"))
    )
    masks = non_base_sets.groupBy("set_id", "word", "base").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")
    )
    masks = materialize(masks)
    without_base, with_base = (
        _build_member_bitmasks(members, masks.filter(condition))
        for condition in ("base IS NULL", "base IS NOT NULL")
    )
    not_in_base = lookup_join(
        with_base,
        members.withColumnRenamed("set_id", "base"),
        ["base", "member"],
        "left_anti",
    )
    mask_counts = (
        without_base.unionByName(not_in_base)
        .groupBy("word", "mask")
        .agg(F.count("*").alias("weight"))
    )
    bit_counts = (
        mask_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy("word", "bit")
        .agg(F.sum("weight").alias("added"))
    )
    return label_bits.join(bit_counts, ["word", "bit"], "left").select(
        "label",
        "n_sets",
        (F.col("base_size") + F.coalesce("added", F.lit(0))).alias("n_members"),
    )
