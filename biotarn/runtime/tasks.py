"""Apply Python functions to rows or small groups of rows on executors, using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from biotarn.runtime.session import apply_defaults, spread
from biotarn.runtime.shipping import ship_library

_ROWS_PER_BATCH = 4096


def _prepare_executors(spark: SparkSession) -> None:
    apply_defaults(spark)
    ship_library(spark)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_python_values(column: pa.Array | pa.ChunkedArray) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return [
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        ]
    return column.to_pylist()


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values, with numeric lists as NumPy arrays."""
    return zip(*map(_to_python_values, batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch; the inverse of :func:`rows_of`."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition. It takes the partition's Arrow batches and yields chunks of output rows."""
    _prepare_executors(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            rows_to_batch(chunk, output_schema) for chunk in work(batches)
        ),
        schema,
    )


def map_rows(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``work(*row)`` for each row and flatten the results into a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[tuple]]:
        for batch in batches:
            yield from _chunks(
                chain.from_iterable(work(*row) for row in rows_of(batch))
            )

    return map_partitions(rows, process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group's rows, without the ``keys`` columns, and flatten the results into a DataFrame.

    Each group must fit in memory. Unlike ``applyInArrow``, this avoids the overhead of one batch
    per group, so it scales to billions of small groups.
    """
    num_keys = len(keys)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[tuple]]:
        groups = groupby(
            chain.from_iterable(map(rows_of, batches)), lambda row: row[:num_keys]
        )
        return _chunks(
            chain.from_iterable(
                work([row[num_keys:] for row in group]) for _, group in groups
            )
        )

    keys_first = rows.select(
        *keys, *[name for name in rows.columns if name not in keys]
    )
    return map_partitions(
        spread(keys_first, *keys).sortWithinPartitions(*keys), process_groups, schema
    )


def score_column(score_fn: Callable[..., float], *columns: Column) -> Column:
    """Return ``score_fn(*values)`` as a double column, evaluated once per row even if a filter references it."""
    _prepare_executors(SparkSession.active())

    def score_batch(*arrays):
        return pa.array(
            [score_fn(*values) for values in zip(*map(_to_python_values, arrays))],
            pa.float64(),
        )

    return F.arrow_udf(score_batch, "double").asNondeterministic()(*columns)


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield chunk
