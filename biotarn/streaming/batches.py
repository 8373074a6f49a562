"""Helpers for streaming into a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotarn.runtime import filesystem
from biotarn.runtime.scratch import scratch_scope, get_shared_folder
from biotarn.runtime.session import apply_defaults
from biotarn.sources.tables import SCHEMAS
from biotarn.sources.versioned import VersionedTable


def file_stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file source options. By default, Spark would skip files over a week older than the newest one."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"recursiveFileLookup": True, "maxFileAge": "36500d", **rate_limit}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    apply_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # A glob pattern allows the path to be a single file, or not to exist yet.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")


def aggregate_running_totals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit the groups updated in each batch, with their running ``aggregates`` and an ``is_new`` flag.

    Uses an aggregation instead of ``dropDuplicates`` so that hot keys are pre-aggregated before reaching
    the state store. The batch timestamp is logged with the offsets, so replays are deterministic.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"), *aggregates
    )


def _start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def maintain_versioned_table(
    stream: DataFrame,
    table: VersionedTable,
    build_updates: Callable[[DataFrame], dict],
    interval: str | None,
) -> StreamingQuery:
    """Commit the tables that ``build_updates`` returns for each micro-batch as the next version of ``table``.

    The checkpoint is stored under the table's path. With a trigger ``interval`` such as ``"1 minute"``
    the query keeps running; without one it stops after processing the available data. Spark only ever
    replays the last batch, so the latest version's idempotency key is enough to detect a replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = f"batch-{batch_id}"
        if table.has_receipt(idempotency_key):
            # Already committed, but the batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                table.commit(
                    table.next_version(), idempotency_key, **build_updates(batch_df)
                )

    return _start_foreach_batch(
        stream, f"{table.path}/_progress", process_batch, interval
    )


def schedule_step(
    spark: SparkSession, step: Callable[[], None], interval: str | None
) -> StreamingQuery:
    """Run ``step`` in a streaming query, at each trigger ``interval`` or once. It must track its own progress."""

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            step()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return _start_foreach_batch(
        rate_stream,
        filesystem.create_temp_folder(spark, get_shared_folder(spark)),
        process_batch,
        interval,
    )
