"""Maintain a blocklist of subjects whose data must be withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotarn.model.consent import REFUSAL, get_effective_consents
from biotarn.model.indices import DATASET, SUBJECT, events
from biotarn.runtime.scratch import materialize
from biotarn.sources.versioned import VersionedTable
from biotarn.streaming.batches import maintain_versioned_table


def count_events_per_subject(index_docs: DataFrame) -> DataFrame:
    """Count events and datasets per subject, materializing the result so that batches don't rescan the documents."""
    return materialize(
        events(index_docs, SUBJECT, DATASET)
        .groupBy(SUBJECT)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("dataset_filename").alias("n_datasets"),
        )
    )


def track_refusals(
    consents: DataFrame,
    event_counts: DataFrame,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Track subjects whose effective consent is a refusal, with their counts from :func:`count_events_per_subject`.

    A newer consent removes the subject from the blocklist; a late-arriving older form has no effect.
    """

    def build_updates(batch_df: DataFrame) -> dict:
        decisions = materialize(batch_df)
        refusals = (
            decisions.filter(F.col("decision") == REFUSAL)
            .select(SUBJECT, F.col("effective_at").alias("refused_at"))
            .join(event_counts, SUBJECT, "left")
            .fillna(0)
        )
        affected_buckets = table.touched_by(decisions, [SUBJECT])
        unchanged_df = table.read("rows", refusals.schema, affected_buckets).join(
            decisions, SUBJECT, "left_anti"
        )
        return {"rows": (unchanged_df.unionByName(refusals), affected_buckets)}

    return maintain_versioned_table(
        get_effective_consents(consents), table, build_updates, interval
    )
