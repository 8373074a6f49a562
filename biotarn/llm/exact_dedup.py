"""Incremental exact deduplication using a stateful streaming query with no Python UDFs.

The query keeps one RocksDB entry per distinct text, with no expiry: its digest, its group size, and
the ID and location (file and row) of the canonical copy. The text itself is never stored in the state.
Rows that share a digest are verified byte for byte against the text at that location.

The state is an aggregate, so large duplicate groups are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotarn.llm.corpus import SPACE, text_or_empty
from biotarn.operators.joins import lookup_join, size_aware_lookup_join
from biotarn.runtime.scratch import materialize, new_scratch_path
from biotarn.runtime.session import ROCKSDB_STATE, apply_defaults, overriding
from biotarn.streaming.batches import file_stream_options

DIGEST_BYTES = 32

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _with_content_digests(df: DataFrame, digest_bytes: int) -> DataFrame:
    """Return each file row's ``content``, digests and ``entry`` sort key. The minimum entry is the canonical copy."""
    entry = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("at"),
    )
    content = F.regexp_replace(text_or_empty(), f"{SPACE}+", "").cast("binary")
    hashed_df = df.select(entry.alias("entry"), content.alias("content")).withColumn(
        "sha256", F.sha2("content", 256)
    )
    return hashed_df.withColumn(
        "digest", F.unhex(F.substring("sha256", 1, 2 * digest_bytes))
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        spark.read.parquet(path).select("doc_id", "text").schema
    ).parquet(path)


def start_dedup_stream(
    spark: SparkSession,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    digest_bytes: int = DIGEST_BYTES,
) -> StreamingQuery:
    """Stream new files from the Parquet table at ``path`` into the deduplication state in ``checkpoint_dir``.

    With a ``trigger_interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops once all
    available files are processed. After a failure it resumes from its last batch, counting each file exactly once.
    """
    apply_defaults(spark)
    reader = spark.readStream.schema(_read_documents(spark, path).schema).options(
        **file_stream_options(files_per_batch)
    )
    # Pass the path as a glob so that it can also point to a single file.
    path = path.rstrip("/")
    stream_df = _with_content_digests(
        reader.parquet(f"{path[:-1]}[{path[-1]}]"), digest_bytes
    )
    state_df = stream_df.groupBy("digest").agg(F.min("entry"), F.count("*"))
    writer = (
        state_df.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint_dir)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    unload_conf = {
        "spark.sql.streaming.stateStore.unloadOnCommit": str(
            not trigger_interval and not files_per_batch
        )
    }
    with overriding(spark, _STATE_SETTINGS | unload_conf):
        return writer.trigger(**trigger).start()


def read_dedup_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the state store as one row per ``digest``, with its canonical entry (``keeper``) and ``group_size``."""
    with overriding(spark, _STATE_SETTINGS):
        state_df = spark.read.format("statestore").load(checkpoint_dir)
    return state_df.select(
        "key.digest",
        F.col("value.min").alias("keeper"),
        F.col("value.count").alias("group_size"),
    )


def _resolve_hash_collisions(df: DataFrame) -> DataFrame:
    """Compare each duplicate candidate with its canonical copy, and regroup rows with colliding digests by content."""
    canonical_df = df.filter("entry = keeper").select(
        F.col("entry.at"), F.col("content").alias("original")
    )
    duplicates_df = df.filter("entry != keeper").withColumn("at", F.col("keeper.at"))
    mismatched_df = lookup_join(duplicates_df, canonical_df, "at").filter(
        ~F.col("content").eqNullSafe(F.col("original"))
    )
    collisions_df = materialize(mismatched_df.select("digest").distinct())
    if collisions_df.isEmpty():
        return df
    affected_df = lookup_join(df, collisions_df, "digest", "left_semi").drop(
        "keeper", "group_size"
    )
    groups_df = affected_df.groupBy("content").agg(
        F.min("entry").alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup_join(df, collisions_df, "digest", "left_anti").unionByName(
        lookup_join(affected_df, groups_df, "content")
    )


def find_duplicates_in_files(
    spark: SparkSession,
    path: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    digest_bytes: int = DIGEST_BYTES,
) -> DataFrame:
    """Update the deduplication state from the Parquet table at ``path`` and flag each row as kept or duplicate.

    Texts are duplicates if they are identical after removing ASCII whitespace. The longest text in code
    points is kept, with ties broken by lowest ``doc_id``. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (the digest of the normalized text) for each row.

    Pass ``checkpoint_dir`` to persist the state across runs. Lowering ``digest_bytes`` shrinks the state
    without changing the result.

    Null text is treated as empty, long texts are compared in full, and an empty table gives an empty
    result. Every row is counted, including identical rows, and exactly one per group is kept; a null
    ``doc_id`` sorts last. Other columns are not read.
    """
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark)
    # List the files before starting the stream so that the state covers every row in the result.
    hashed_df = _with_content_digests(_read_documents(spark, path), digest_bytes)
    start_dedup_stream(
        spark, path, checkpoint_dir, None, files_per_batch, digest_bytes
    ).awaitTermination()
    duplicate_groups_df = materialize(
        read_dedup_state(spark, checkpoint_dir).filter("group_size > 1")
    )
    is_candidate = F.col("group_size").isNotNull()
    joined_df = size_aware_lookup_join(
        hashed_df, duplicate_groups_df, "digest", texts=["digest", "keeper.at.file"]
    )
    joined_df = materialize(
        joined_df.withColumn("content", F.when(is_candidate, F.col("content")))
    )
    unique_df = joined_df.filter(~is_candidate).withColumns(
        {"keeper": F.col("entry"), "group_size": F.lit(1).cast("long")}
    )
    return unique_df.unionByName(
        _resolve_hash_collisions(joined_df.filter(is_candidate))
    ).select(
        "entry.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("entry") == F.col("keeper")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def find_duplicates(df: DataFrame) -> DataFrame:
    """Stage a DataFrame's documents in the shared scratch directory and run :func:`find_duplicates_in_files`."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark)
    df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).write.mode(
        "append"
    ).parquet(staging_path)
    return find_duplicates_in_files(spark, staging_path)
