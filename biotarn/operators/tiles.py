"""Cogroup queries with the rows they search, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.operators.joins import size_aware_lookup_join
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import spread
from biotarn.runtime.shipping import ship_library

_SIDES = ("_stored", "_asking")


def search_in_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    row_id: str,
    row_weight: Column,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn(corpus, queries)`` per tile, covering each query-corpus pair with the same key once.

    ``row_weight`` is the fraction of a tile's side that one row fills. An oversized side is salted by
    hashing ``row_id`` and the other side is replicated per salt, so no task holds an entire hot key.
    The keys must be numeric.
    """
    ship_library(corpus.sparkSession)
    weights = corpus.select(*keys, row_weight.alias("_stored")).unionByName(
        queries.select(*keys, row_weight.alias("_asking")), allowMissingColumns=True
    )
    salt_counts = materialize(
        weights.groupBy(*keys)
        .agg(*[F.ceil(F.sum(side)).alias(side) for side in _SIDES])
        .dropna()
    )

    def group_by_tile(df: DataFrame, this_side: str, other_side: str):
        salted = size_aware_lookup_join(df, salt_counts, keys, "inner").withColumn(
            this_side, F.pmod(F.xxhash64(row_id), F.col(this_side))
        )
        replicated = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        # Re-alias the columns to avoid ambiguous references in the cogroup when both sides derive from one table.
        aliased = replicated.select(
            *[F.col(name).alias(name) for name in replicated.columns]
        )
        return spread(aliased, *keys, *_SIDES).groupBy(*keys, *_SIDES)

    cogrouped = group_by_tile(corpus, *_SIDES).cogroup(
        group_by_tile(queries, *reversed(_SIDES))
    )
    return cogrouped.applyInArrow(lambda left, right: search_fn(left, right), schema)
