"""Summary tables that are updated incrementally as documents are loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotarn.functions.cells import parse_date
from biotarn.model.indices import DATASET, SUBJECT, get_dated_events, events, index_kind
from biotarn.operators.fields import with_fields
from biotarn.operators.joins import upsert
from biotarn.runtime.scratch import materialize
from biotarn.sources.versioned import VersionedTable
from biotarn.streaming.batches import maintain_versioned_table, aggregate_running_totals


def _maintain_aggregates(
    stream: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    distinct_columns: Mapping[str, str],
    interval: str | None,
) -> StreamingQuery:
    """Maintain running ``aggregates`` and exact distinct counts of ``distinct_columns`` per key.

    The state store has one entry for a key's aggregates and one per distinct value. A value increments
    the count in the batch where it first appears, so a key's values are never collected into one set.
    """
    exploded_values = F.posexplode(
        F.array(F.lit(None), *distinct_columns.values())
    ).alias("slot", "value")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    state_updates = aggregate_running_totals(
        stream.select("*", exploded_values), [*keys, "slot", "value"], *agg_exprs
    )
    is_aggregate_row = F.col("slot") == 0
    changes = state_updates.filter(
        is_aggregate_row | (F.col("is_new") & F.col("value").isNotNull())
    ).select(
        *keys,
        *aggregates,
        *[
            (F.col("slot") == slot).cast("bigint").alias(name)
            for slot, name in enumerate(distinct_columns, 1)
        ],
        F.when(is_aggregate_row, 1).alias("recency"),
    )

    def build_updates(batch_df: DataFrame) -> dict:
        batch_df = materialize(batch_df)
        affected_buckets = table.touched_by(batch_df, keys)
        existing_df = table.read(
            "rows", batch_df.drop("recency").schema, affected_buckets
        ).withColumn("recency", F.lit(0))
        latest_aggs = [F.max_by(name, "recency").alias(name) for name in aggregates]
        distinct_counts = [F.sum(name).alias(name) for name in distinct_columns]
        return {
            "rows": (
                existing_df.unionByName(batch_df)
                .groupBy(*keys)
                .agg(*latest_aggs, *distinct_counts),
                affected_buckets,
            )
        }

    return maintain_versioned_table(changes, table, build_updates, interval)


def track_datasets(
    index_docs: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Track each dataset's event and subject counts, event date range and latest load time."""
    rows = events(index_docs, DATASET, SUBJECT, "event_date").filter(
        F.col("dataset_filename").isNotNull()
    )
    aggregates = {
        "n_events": F.count("*"),
        "first_date": F.min("event_date"),
        "last_date": F.max("event_date"),
        "last_loaded_at": F.max("loaded_at"),
    }
    parsed_df = rows.withColumn("event_date", parse_date("event_date"))
    return _maintain_aggregates(
        parsed_df,
        table,
        ["dataset_filename"],
        aggregates,
        {"n_subjects": SUBJECT},
        interval,
    )


def track_load_activity(
    index_docs: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Track document, index and dataset counts per load date and index kind."""
    keys = {"load_day": F.col("loaded_at").cast("date"), "index_kind": index_kind()}
    distinct_columns = {"n_indices": "index_name", "n_datasets": "dataset_filename"}
    rows = with_fields(index_docs, DATASET).withColumns(keys)
    return _maintain_aggregates(
        rows, table, list(keys), {"n_docs": F.count("*")}, distinct_columns, interval
    )


def _merge_known_days(rows: DataFrame) -> DataFrame:
    """Sum ``n_dates`` per subject and keep the two event dates with the earliest ``known_at``.

    A date's ``known_at`` can only decrease, and only when that date is in the batch, so the earliest
    two are always among the two stored dates and the batch's dates.
    """
    exploded_df = rows.select(
        SUBJECT, "n_dates", F.posexplode("earliest").alias("place", "day")
    )
    per_date_df = exploded_df.groupBy(SUBJECT, "day.event_date").agg(
        F.min("day.known_at").alias("known_at"),
        F.sum(F.when(F.col("place") == 0, F.col("n_dates"))).alias("n_dates"),
    )
    earliest = F.slice(
        F.sort_array(F.collect_list(F.struct("known_at", "event_date"))), 1, 2
    )
    return per_date_df.groupBy(SUBJECT).agg(
        F.sum("n_dates").alias("n_dates"), earliest.alias("earliest")
    )


def track_repeat_subjects(
    index_docs: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Track subjects with events on multiple dates. ``repeat_since`` is when a second distinct date was loaded."""
    subject_dates = aggregate_running_totals(
        get_dated_events(index_docs),
        [SUBJECT, "event_date"],
        F.min("loaded_at").alias("known_at"),
    )
    date_array = F.array(F.struct("known_at", "event_date"))
    changes = subject_dates.select(
        SUBJECT,
        F.col("is_new").cast("bigint").alias("n_dates"),
        date_array.alias("earliest"),
    )

    def build_updates(batch_df: DataFrame) -> dict:
        batch_df = materialize(batch_df)
        affected_buckets = table.touched_by(batch_df, [SUBJECT])
        existing_df = table.read("subjects", batch_df.schema, affected_buckets)
        merged_df = materialize(
            upsert(existing_df, batch_df, [SUBJECT], _merge_known_days)
        )
        repeat_since = F.get("earliest", 1)["known_at"].alias("repeat_since")
        repeat_subjects = merged_df.filter(F.col("n_dates") > 1).select(
            SUBJECT, "n_dates", repeat_since
        )
        return {
            "subjects": (merged_df, affected_buckets),
            "rows": (repeat_subjects, affected_buckets),
        }

    return maintain_versioned_table(changes, table, build_updates, interval)
