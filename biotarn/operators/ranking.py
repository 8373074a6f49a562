"""Rank-based selection: latest row per key, top N, random sampling and top buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.functions.draws import random_sort_key
from biotarn.runtime.session import get_task_count


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, along with any ``agg_exprs`` computed over all of the key's rows.

    Uses an aggregation instead of a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_winner"), *agg_exprs
    )
    agg_cols = latest_df.columns[len(keys) + 1 :]
    value_cols = [name for name in df.columns if name not in (*keys, *agg_cols)]
    return latest_df.select(
        *keys, *[F.col("_winner")[name].alias(name) for name in value_cols], *agg_cols
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``rank_col``.

    For small ``n``, Spark applies the limit in each task before the shuffle. Above its window
    group limit threshold, a salted first pass reduces each group instead.
    """

    def filter_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = filter_top_n(
            df,
            *keys,
            F.pmod(random_sort_key(*df.columns), F.lit(get_task_count(spark))),
        )
    return filter_top_n(df, *keys)


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of a DataFrame, with their rank in ``rank_col``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def sample_per_group(
    df: DataFrame, group_col: str, item_col: str, salt_col: str, n: int
) -> DataFrame:
    """Sample up to ``n`` distinct items per group without replacement.

    The sample is determined by the group, item and salt values and is independent of row order.
    """
    distinct_df = df.select(group_col, item_col, salt_col).distinct()
    return top_n_per_group(
        distinct_df,
        [group_col],
        [random_sort_key(salt_col, group_col, item_col), item_col],
        n,
        "_place",
    ).select(group_col, item_col)


def top_buckets_per_field(
    df: DataFrame, fields: dict[str, Column], max_buckets: int
) -> DataFrame:
    """Count rows per non-null value of several fields in one pass and keep each field's largest buckets.

    Ties are broken by ascending value. ``other_docs`` is the total count of the field's omitted buckets.
    """
    field_structs = [
        F.struct(F.lit(field).alias("field"), value.alias("bucket"))
        for field, value in fields.items()
    ]
    counts_df = (
        df.select(F.inline(F.array(*field_structs)))
        .filter(F.col("bucket").isNotNull())
        .groupBy("field", "bucket")
        .agg(F.count("*").alias("doc_count"))
    )
    totals_df = counts_df.groupBy("field").agg(F.sum("doc_count").alias("all_docs"))
    top_buckets_df = top_n_per_group(
        counts_df,
        ["field"],
        [F.desc("doc_count"), "bucket"],
        max_buckets,
        "bucket_rank",
    )
    top_doc_count = F.sum("doc_count").over(Window.partitionBy("field"))
    return (
        top_buckets_df.join(totals_df, "field")
        .withColumn("other_docs", F.col("all_docs") - top_doc_count)
        .drop("all_docs")
    )
