"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a table with few rows per key.

    Adaptive execution broadcasts ``table`` if its measured size allows, and otherwise splits the
    partitions of hot keys over many tasks. It only splits a join that has a shuffle of its own on
    each side, though, which is not so when a side was just grouped by the same keys. Adding the
    keys' hash as one more join key guarantees those shuffles.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*[F.col(key).cast("string") for key in keys])
    joined = rows.withColumn("_key_hash", key_hash).join(
        table.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def fits_broadcast(table: DataFrame, *texts: str) -> bool:
    """Measure whether a table is small enough to broadcast. ``texts`` are its columns of varying length."""
    (size,) = table.agg(
        F.sum(sum(map(F.octet_length, texts), F.lit(_BYTES_PER_ENTRY)))
    ).first()
    return (size or 0) <= MAX_BROADCAST_BYTES


def size_aware_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    texts: Sequence[str] = (),
) -> DataFrame:
    """A :func:`lookup` in a written table that does not shuffle ``rows`` at all while it :func:`fits_broadcast`.

    Adaptive execution only learns the table's size once the shuffle of the other side is under way.
    """
    if fits_broadcast(table, *texts):
        return rows.join(
            F.broadcast(table), keys if isinstance(keys, str) else list(keys), how
        )
    return lookup_join(rows, table, keys, how)


def narrowed_if_cheap(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Ahead of costly work, drop the rows whose text ``key`` is not in ``wanted``, if its keys fit a broadcast.

    Otherwise all rows stay, since shuffling them would cost more than it saves. So the caller's
    result must not depend on whether they were dropped.
    """
    keys = wanted.select(key).distinct()
    return (
        rows.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys, key)
        else rows
    )


def with_membership_flag(
    rows: DataFrame, known: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the boolean column ``name``: whether ``known``, which has each key once, has the row's key."""
    flags = known.select(key, F.lit(True).alias(name))
    return lookup_join(rows, flags, key).withColumn(name, F.col(name).isNotNull())


def upsert(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``current`` with the keys that ``updates`` touch recomputed by ``combine`` from the rows of both.

    The other rows pass through, and are not shuffled while the updates are small.
    """
    touched = updates.select(*keys).distinct()
    changed = combine(
        current.join(touched, list(keys), "left_semi").unionByName(updates)
    )
    return (
        current.join(touched, list(keys), "left_anti")
        .unionByName(changed)
        .select(*current.columns)
    )


def join_nearest_day(
    rows: DataFrame, candidates: DataFrame, key: str, day: str, tie_break: str
) -> DataFrame:
    """Add the struct ``nearest``: the candidate of the same key that is fewest days away, or null.

    Ties go to the earlier day, then to the least ``tie_break``. Both sides are first reduced to
    one row per key and day, so the calendar bounds a key's timeline however many rows it has.
    """
    offered = candidates.groupBy(key, day).agg(
        F.min_by(F.struct(*candidates.columns), tie_break).alias("candidate")
    )
    timeline = rows.select(key, day).distinct().join(offered, [key, day], "full")

    def last_seen(order):
        so_far = (
            Window.partitionBy(key)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.last("candidate", ignorenulls=True).over(so_far)

    around = timeline.select(
        key,
        day,
        last_seen(F.asc(day)).alias("before"),
        last_seen(F.desc(day)).alias("after"),
    )
    after_is_closer = F.datediff(F.col("after")[day], day) < F.datediff(
        day, F.col("before")[day]
    )
    nearest = F.when(after_is_closer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    return lookup_join(
        rows, around.select(key, day, nearest.alias("nearest")), [key, day]
    )
