"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of a Spark session, the previous stage's output and the corpus directory.
All but the last preserve their input columns. Every stage treats null text as empty, never truncates
long text and returns an empty result for empty input. The three middle stages require a ``doc_id``:
they drop rows with a null id and resolve duplicate ids by keeping the lexicographically greatest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotarn.llm.corpus import deduplicate_by_id, read_corpus_table, exclude_documents
from biotarn.llm.encoding import read_tokenizer_file
from biotarn.llm.exact_dedup import find_duplicates
from biotarn.llm.jaccard_join import jaccard_join
from biotarn.llm.mixing import mix_sources, assign_cyclic_weights
from biotarn.llm.pieces import encode_pieces
from biotarn.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from biotarn.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_from_labels
from biotarn.runtime.scratch import materialize_and_clean_up, materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus's confirmed toxic documents and drop the documents it flags."""
    with scratch_scope(spark):
        model = train_toxicity_from_labels(
            docs, read_corpus_table(spark, sf_dir, "labels")
        )
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical up to whitespace, keeping the longest, or the first on a tie."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        materialize_and_clean_up(
            spark, lambda: find_duplicates(docs).filter("NOT kept")
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates (5-word shingles, Jaccard >= 0.8)."""
    docs = deduplicate_by_id(docs)
    near_duplicates = materialize_and_clean_up(
        spark,
        lambda: jaccard_join(docs, 5, 0.8).documents.filter("doc_id != component_id"),
    )
    return exclude_documents(docs, near_duplicates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target word shares, with one row each time a document, or blocks of it, is sampled."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).as_documents(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and check that they decode to the original text."""
    return encode_pieces(docs, read_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
