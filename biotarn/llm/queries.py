"""Queries that run the corpus operators with production settings on the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.llm.corpus import read_corpus_table
from biotarn.llm.encoding import read_tokenizer_file
from biotarn.llm.exact_dedup import find_duplicates_in_files
from biotarn.llm.jaccard_join import jaccard_join
from biotarn.llm.mixing import mix_sources, assign_cyclic_weights
from biotarn.llm.neighbours import find_nearest_neighbours
from biotarn.llm.pieces import encode_pieces
from biotarn.llm.quality import train_quality
from biotarn.llm.substring_dedup import remove_duplicate_passages
from biotarn.llm.suffix_dedup import remove_repeated_bytes
from biotarn.llm.token_files import audit_token_files, write_token_files
from biotarn.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_from_labels
from biotarn.llm.training import in_fold
from biotarn.runtime.scratch import new_output_path
from biotarn.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    model = train_toxicity_from_labels(
        documents.filter(~held_out), labels.filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(), TOXICITY_THRESHOLD)


def shingle_components(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), width, percent / 100
    ).documents


def repeated_byte_removal(
    spark: SparkSession, data_dir: str, length: int = 400
) -> DataFrame:
    """Remove long byte strings that repeat anywhere in the corpus and return per-document counts and checksums."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of four folds from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    model = train_quality(documents, labels.filter(~held_out), metadata=["n_chars"])
    return _predict_held_out(documents, held_out, model.score(), 0.7)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as flat token files, then read them back to report each document's offset and checksum."""
    folder = output or new_output_path(spark, "tokens")
    tokenizer = read_tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, tokenizer, end_id
    )
    return audit_token_files(spark, folder)


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), seed=seed
    ).usage()


def exact_copies(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_duplicates_in_files(spark, table_path(data_dir, "documents"), state)


def copied_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages that appear in an earlier document and return per-document counts and checksums."""
    cleaned = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each embedding whose id is divisible by ``every``."""
    return find_nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % every == 0,
        k,
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, validate them against that library and decode them back."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        read_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
