"""Mix sources to target weights in fixed-size word blocks, using only DataFrame functions.

Each source's documents are concatenated in pseudorandom order and split into equal-length blocks.
The output is a sequence of shards with one slot per block. Each shard samples how many of its slots
each source fills; a source's slots follow a new pseudorandom permutation of its blocks in every
epoch; and blocks are joined to slots by index.

The shards' multinomial draws are conditioned on the source totals by permuting one global draw index
(``ticket``) per required block. Shards therefore vary like independent draws, while each source meets
its target word count exactly. All randomness comes from hashes of the seed, so reruns and task retries
produce the same mix. Planning uses only document sizes; texts are joined only when words are requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotarn.llm.corpus import SPACE, WORD, deduplicate_by_id, text_or_empty
from biotarn.operators.joins import size_aware_lookup_join
from biotarn.operators.ordinals import with_exclusive_prefix_sum
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import apply_defaults, spread

_SWAP_ROUNDS = 48
_TICKET_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word ranges to output blocks.

    ``documents`` has each document's ``size``, with the ``source_size`` and ``target`` of its source.
    Each row of ``pieces`` maps ``n_words`` words of ``doc_id``, starting at ``first_word``, to word
    ``offset`` of the block at ``shard`` and ``slot``, for a given ``epoch``. All indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").fillna(0, ["taken"])

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return the ``source`` and ``words`` of the block at each ``shard`` and ``slot``."""
        pieces = self.pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("pieces")
        )
        texts = deduplicate_by_id(documents.select("doc_id", "text", "source")).join(
            pieces, "doc_id"
        )
        sliced = texts.withColumn(
            "words", _extract_pieces(text_or_empty(), WORD, F.col("pieces"))
        )
        exploded = sliced.select(
            "source", F.inline(F.arrays_zip("pieces", "words"))
        ).select("source", "pieces.*", "words")
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "words")))
        return exploded.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_pieces["words"]).alias("words")
        )

    def as_documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix in the schema of ``documents``, with one row per sampled document and epoch.

        A fully sampled document is unchanged. Otherwise ``text`` holds only the sampled words, each with
        its trailing whitespace, and ``n_chars``, if present, is updated to the new length.
        """
        epochs = self.pieces.groupBy("doc_id", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "cuts"
            ),
        )
        word_ranges = epochs.join(self.documents, "doc_id").select(
            "doc_id", F.when(F.expr("taken < size"), F.col("cuts"))
        )
        rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
        partial_text = F.array_join(
            F.flatten(
                _extract_pieces(F.col("row.text"), f"{WORD}{SPACE}*", F.col("cuts"))
            ),
            "",
        )
        sampled = rows.join(word_ranges.toDF("doc_id", "cuts"), "doc_id")
        sampled = sampled.select(
            "row", F.when(F.col("cuts").isNotNull(), partial_text).alias("part")
        )
        updated_row = F.col("row").withField("text", F.col("part"))
        if "n_chars" in documents.columns:
            updated_row = updated_row.withField(
                "n_chars", F.length("part").cast(documents.schema["n_chars"].dataType)
            )
        return sampled.select(
            F.when(F.col("part").isNull(), F.col("row"))
            .otherwise(updated_row)
            .alias("row")
        ).select("row.*")


def _extract_pieces(text: Column, word_pattern: str, pieces: Column) -> Column:
    """Extract the words of each piece. A single-element array wrapper ensures the text is split only once."""

    def slice_words(words: Column) -> Column:
        return F.transform(
            pieces,
            lambda piece: F.slice(words, piece["first_word"] + 1, piece["n_words"]),
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(word_pattern), 0)), slice_words
    )[0]


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("key")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sort or lookup table.
    """

    def swap_or_not(position: Column, round_idx: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, round_idx), size) - position, size)
        return F.when(
            F.xxhash64(*key, round_idx, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = (
        documents.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked = with_exclusive_prefix_sum(
        sources, [F.asc_nulls_last("source")], "one", "rank"
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    capacity = max_epochs * F.col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= capacity
        budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        weight_sum = F.sum(F.when(~is_capped, F.col("weight")))
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped), budget, weight_sum
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, capacity)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _plan_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's target, available and sampled word and block counts, and first global draw index."""
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = materialize(
        totals.join(source_weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")

    def count_blocks(n_words: Column) -> Column:
        return _int_div(n_words + (block_words - 1), block_words)

    n_draws = _int_div(quota, size) * count_blocks(size) + count_blocks(quota % size)
    count_columns = {"quota": quota, "n_blocks": count_blocks(size), "n_draws": n_draws}
    planned = _with_targets(weighted, share, max_epochs).withColumns(count_columns)
    return materialize(
        with_exclusive_prefix_sum(planned, ["key"], "n_draws", "first_ticket")
    )


def _count_shard_slots(
    sources: DataFrame, shard_blocks: int, seed: Column
) -> DataFrame:
    """Count the slots per source and shard by permuting the global draw indices across all slots."""
    (n_slots,) = sources.agg(F.sum("n_draws")).first()
    last_ticket = F.col("first_ticket") + F.col("n_draws") - 1
    batches = sources.withColumn(
        "bundle",
        F.explode(F.sequence("first_ticket", last_ticket, F.lit(_TICKET_BATCH_SIZE))),
    )
    batch_tickets = F.sequence(
        "bundle", F.least(F.col("bundle") + (_TICKET_BATCH_SIZE - 1), last_ticket)
    )
    tickets = spread(batches, "bundle").select(
        "source_start", F.explode(batch_tickets).alias("ticket")
    )
    shard = _int_div(
        permute_index(F.col("ticket"), F.lit(n_slots or 1), seed), shard_blocks
    )
    return tickets.groupBy("source_start", shard.alias("shard")).count()


def _assign_slots(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: Column
) -> DataFrame:
    """Assign each slot a word range, from ``block_start`` to ``block_end``."""
    cumulative_draws = F.sum("count").over(
        Window.partitionBy("source_start").orderBy("shard")
    )
    ranges = size_aware_lookup_join(
        slot_counts.withColumn("drawn", cumulative_draws),
        sources,
        "source_start",
        "inner",
    )
    draws = ranges.withColumn(
        "draw",
        F.explode(F.sequence(F.col("drawn") - F.col("count"), F.col("drawn") - 1)),
    )
    epoch = _int_div(F.col("draw"), F.col("n_blocks"))
    position = F.col("draw") % F.col("n_blocks")
    # Keep a source's partial block last in each epoch, so that only the final draw is truncated.
    n_full_blocks = _int_div(F.col("source_size"), block_words)
    block_idx = F.when(
        position < n_full_blocks,
        permute_index(position, n_full_blocks, seed, F.col("source_start"), epoch),
    ).otherwise(position)
    remaining_words = (
        F.least(F.col("quota") - epoch * F.col("source_size"), F.col("source_size"))
        - position * block_words
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "source_start", "draw"), "source_start", "draw"
    )
    slots = draws.select(
        "shard",
        (F.row_number().over(slot_window) - 1).alias("slot"),
        epoch.cast("int").alias("epoch"),
        (F.col("source_start") + block_idx * block_words).alias("block_start"),
        F.least(remaining_words, F.lit(block_words)).alias("length"),
    )
    return slots.withColumn("block_end", F.col("block_start") + F.col("length"))


def _plan_pieces(
    packed_docs: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("size")
    block_starts = F.sequence(
        doc_start - (doc_start - F.col("source_start")) % block_words,
        doc_end - 1,
        F.lit(block_words),
    )
    doc_slots = (
        packed_docs.filter("size > 0")
        .withColumn("block_start", F.explode(block_starts))
        .join(slots, "block_start")
    )
    piece_start = F.greatest(doc_start, "block_start")
    piece_end = F.least(doc_end, "block_end")
    return doc_slots.filter(piece_start < piece_end).select(
        "shard",
        "slot",
        "epoch",
        (piece_start - F.col("block_start")).cast("int").alias("offset"),
        "doc_id",
        (piece_start - doc_start).cast("int").alias("first_word"),
        (piece_end - piece_start).cast("int").alias("n_words"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``documents``, sampling each ``source`` by ``weight``.

    No word is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others
    by weight. Every block has ``block_words`` words, except possibly the last of a source's epoch.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source
    with several weights uses the maximum. A null or empty text has size 0 and is never sampled; a long
    text spans multiple blocks. Empty input gives an empty mix. Rows with a null ``doc_id`` are dropped,
    and duplicate ids keep the greatest text. Other columns are ignored.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_words and shard_blocks must be positive, and share not negative"
        )
    apply_defaults(documents.sparkSession)
    salt = F.lit(seed)
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    unique_docs = deduplicate_by_id(documents.select("doc_id", "text", "source"))
    sizes = materialize(unique_docs.select("doc_id", _null_safe_source_key(), size))
    # Offsets are global across sources, so a word's offset also identifies its source and block.
    doc_offsets = materialize(
        with_exclusive_prefix_sum(
            sizes, ["key", F.xxhash64(salt, "doc_id"), "doc_id"], "size", "start"
        )
    )
    sources = _plan_sources(doc_offsets, weights, share, max_epochs, block_words)
    active_sources = sources.filter("n_draws > 0").drop("key")
    slots = _assign_slots(
        _count_shard_slots(active_sources, shard_blocks, salt),
        active_sources,
        block_words,
        salt,
    )
    packed_docs = size_aware_lookup_join(
        doc_offsets, sources, "key", texts=["key.name"]
    )
    return MixPlan(
        packed_docs.select("doc_id", "size", "source_size", "target"),
        _plan_pieces(packed_docs, slots, block_words),
    )
