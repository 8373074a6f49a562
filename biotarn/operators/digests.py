"""Order-independent row digests for change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col
from biotarn.operators.joins import lookup_join


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, casting to decimal so that hashes can be summed without overflow."""
    # Spark's hash skips nulls, so hash each column's null flag as well.
    hash_inputs = [
        F.to_json(quoted_col(name)) if "<" in data_type else quoted_col(name)
        for name, data_type in df.dtypes
    ]
    return F.xxhash64(
        *hash_inputs, *[quoted_col(name).isNull() for name in df.columns]
    ).cast("decimal(20, 0)")


def digest_by(df: DataFrame, key: str, subtotal_col: str | None = None) -> DataFrame:
    """Compute a ``digest`` per ``key`` by summing row hashes, which allows partial aggregation before the shuffle.

    For pre-aggregated input, ``subtotal_col`` names the column that holds partial sums of :func:`row_hash`.
    """
    return df.groupBy(key).agg(
        F.sum(subtotal_col or row_hash(df)).cast("string").alias("digest")
    )


def with_fingerprint(df: DataFrame, *digest_dfs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a hash of each row and its matching digests.

    Each DataFrame in ``digest_dfs`` is joined on all of its columns except ``digest``.
    """
    joined_df = df
    for i, digest_df in enumerate(digest_dfs):
        join_keys = [name for name in digest_df.columns if name != "digest"]
        joined_df = lookup_join(
            joined_df, digest_df.withColumnRenamed("digest", f"_digest_{i}"), join_keys
        )
    return joined_df.select(
        *df.columns,
        F.md5(F.to_json(F.struct(*sorted(joined_df.columns)))).alias("fingerprint"),
    )
