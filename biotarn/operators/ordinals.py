"""Distributed row numbering within groups of any size.

Laboratory samples are mapped to subjects by their position in a file, so positions must be exact.
A window partitioned by file would sort the whole file in a single task. Instead, each group is split
into ordered blocks, and row numbers within a block are offset by the row count of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.runtime.scratch import materialize

# A block spans 2**16 row numbers and a section spans 2**24 blocks. Even with sparse row numbers, a task
# sums at most the 2**24 block sizes in a section, or the section sizes in a file.
BLOCK_BITS = 16
SECTION_BITS = 24


def _with_offset(
    sizes_df: DataFrame, partition_cols: Sequence[str], order: str, name: str
) -> DataFrame:
    return sizes_df.withColumn(
        name,
        F.sum("_size").over(Window.partitionBy(*partition_cols).orderBy(order))
        - F.col("_size"),
    )


def _number_rows_by_block(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    section_keys = [*keys, "_section"]
    block_keys = [*keys, "_section", "_block"]
    block_sizes_df = _with_offset(
        rows.groupBy(*block_keys).agg(F.count("*").alias("_size")),
        section_keys,
        "_block",
        "_within",
    )
    section_sizes_df = block_sizes_df.groupBy(*section_keys).agg(
        F.max(F.expr("_within + _size")).alias("_size")
    )
    section_offsets_df = _with_offset(section_sizes_df, keys, "_section", "_base").hint(
        "merge"
    )
    offsets_df = block_sizes_df.join(
        section_offsets_df.drop("_size"), section_keys
    ).select(*block_keys, F.expr("_base + _within").alias("_offset"))
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    # Use a sort-merge join, since the rows are already sorted by block. Without the hint, Spark's size
    # estimates would make it broadcast the rows rather than the offsets.
    return (
        rows.withColumn(name, block_row_number)
        .join(offsets_df.hint("merge"), block_keys)
        .withColumn(name, F.col("_offset") + F.col(name))
        .drop("_section", "_block", "_offset")
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with consecutive 1-based row numbers within each group.

    ``order`` must be unique within the group and end in a row or line number, which may have gaps.
    The ``order`` and ``keys`` columns must not contain nulls.
    """
    *leading_cols, row_number_col = order
    section = F.struct(
        *leading_cols, F.shiftright(row_number_col, BLOCK_BITS + SECTION_BITS)
    )
    blocks_df = rows.withColumns(
        {"_section": section, "_block": F.shiftright(row_number_col, BLOCK_BITS)}
    )
    return _number_rows_by_block(blocks_df, keys, order, name)


def with_sorted_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Like :func:`with_position`, but for any unique sort order.

    Blocks are range partitions. Their sampled boundaries vary between runs, so they are
    materialised before counting. The resulting positions do not depend on the boundaries.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    return _number_rows_by_block(
        materialize(partitioned_df).withColumn("_section", F.lit(0)), keys, order, name
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[str | Column], value_col: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the sum of ``value_col`` over all preceding rows. ``order`` must be unique.

    Each range partition is summed independently; only the partition totals go through a global window.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_block").agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        "_block",
        (F.sum("_total").over(Window.orderBy("_block")) - F.col("_total")).alias(
            "_base"
        ),
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums_df = partitioned_df.withColumn(
        name, F.sum(value_col).over(window) - F.col(value_col)
    ).join(offsets_df, "_block")
    return local_sums_df.withColumn(name, F.col("_base") + F.col(name)).drop(
        "_block", "_base"
    )
