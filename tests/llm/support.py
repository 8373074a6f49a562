"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotarn.llm.encoding import read_tokenizer_file

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "data",
    "row",
    "count",
    "score",
    "label",
    "size",
    "start",
    "key",
    "node",
    "digest",
    "content",
    "part",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Padded   ÄÖ words\r\nand\ttabs ",
    "no\xa0break space\x1cand\x85next",
    "nul\x00byte \U0001f600 é ́ ΣΑΣ 中文字符",
    "<s> </s> <unk> <0x41> <|endoftext|>it's",
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], doc_ids=None, sources=None
) -> DataFrame:
    """Build a multi-partition corpus with extra columns whose names collide with the operators' internal ones."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(
            range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
        ),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus_with_invalid_ids(spark: SparkSession) -> DataFrame:
    """Build a corpus with a null id, a duplicate row and an id with conflicting texts.

    Deduplicating by id leaves documents 1 and 2, both with the text ``b b b``.
    """
    return make_corpus(
        spark, ["x y z", "b b b", "b b b", "a a a", "b b b"], [None, 1, 1, 2, 2]
    )


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 400
) -> list[str]:
    """Generate ``n_words`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and replacements."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def generate_overlapping_texts(seed: int, n_texts: int = 150) -> list[str | None]:
    """Generate exact duplicates, near-duplicate chains, periodic texts and edge cases.

    About a third of the texts share a common passage.
    """
    rng = random.Random(seed)
    shared_passage = generate_words(rng, 30)
    texts = [generate_words(rng, 80)]
    generators = [
        lambda: generate_words(rng, rng.randrange(120)),
        lambda: generate_words(rng, rng.randrange(60), vocabulary=2),
        lambda: edited(rng, rng.choice(texts), rng.randrange(3)),
        lambda: edited(rng, texts[0], rng.randrange(4)),
        lambda: generate_words(rng, rng.randrange(9))
        + shared_passage
        + generate_words(rng, rng.randrange(9)),
        lambda: generate_words(rng, 40) + shared_passage,
        lambda: generate_words(rng, rng.randrange(1, 4)) * rng.randrange(40),
    ]
    while len(texts) < n_texts:
        texts.append(rng.choice(generators)())
    corpus_texts = [
        rng.choice([" ", " ", " ", "\n"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus_texts)
    return corpus_texts


def vocabulary(name: str) -> bytes:
    """Read a public tokenizer's vocabulary file, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return read_tokenizer_file(name)
