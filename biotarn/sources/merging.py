"""Incremental upserts that keep the latest row per key, regardless of batching or arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.operators.joins import upsert
from biotarn.operators.ranking import latest_per_key
from biotarn.runtime.scratch import materialize
from biotarn.sources.versioned import VersionedTable


@dataclass(frozen=True)
class MergePolicy:
    """Rules for upserting raw rows into a versioned table.

    ``identity`` is the deduplication key used to skip rows that were already processed. Rows that fail
    ``accepted`` are quarantined; the rest are transformed by ``prepare``. For each ``key``, the row with
    the highest ``order`` is kept, and the ``counter`` column holds the number of rows merged.
    """

    identity: Sequence[str]
    accepted: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    order: Sequence[str]
    counter: str

    def merge(self, table: VersionedTable, batch: DataFrame) -> None:
        """Upsert the batch's new rows into ``table``. After the first commit, a batch with none is a no-op.

        Both the table rows and the processed identities are bucketed, so a batch reads and rewrites
        only the affected buckets.
        """
        version = table.next_version()
        identity_buckets = table.touched_by(batch, self.identity)
        applied_ids = table.read(
            "applied", batch.select(*self.identity).schema, identity_buckets
        )
        deduplicated = latest_per_key(batch, self.identity, self.identity)
        new_rows = materialize(
            deduplicated.join(applied_ids, list(self.identity), "left_anti")
        )
        if version > 0 and new_rows.isEmpty():
            return
        is_accepted = F.coalesce(self.accepted(), F.lit(False))
        updates = self.prepare(new_rows.filter(is_accepted)).withColumn(
            self.counter, F.lit(1).cast("bigint")
        )
        key_buckets = table.touched_by(updates, self.key)
        table.commit(
            version,
            rows=(
                upsert(
                    table.read("rows", updates.schema, key_buckets),
                    updates,
                    self.key,
                    self._combine,
                ),
                key_buckets,
            ),
            applied=(
                applied_ids.union(new_rows.select(*self.identity)),
                identity_buckets,
            ),
            quarantine=new_rows.filter(~is_accepted),
        )

    def backfill(
        self, table: VersionedTable, history: DataFrame, arrival: Column, n_batches: int
    ) -> None:
        """Merge ``history`` in equal ranges of the integer ``arrival``, so an interruption loses at most one batch."""
        min_arrival, max_arrival = history.agg(F.min(arrival), F.max(arrival)).first()
        if min_arrival is None:
            self.merge(table, history)
            return
        stride = (max_arrival - min_arrival) // n_batches + 1
        for start in range(min_arrival, max_arrival + 1, stride):
            self.merge(
                table,
                history.filter(
                    arrival.between(start, min(start + stride - 1, max_arrival))
                ),
            )

    def _combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.key, self.order, F.sum(self.counter).alias(self.counter)
        )
