"""Source mixing meets its target sizes with whole blocks that contain the expected words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from biotarn.llm.mixing import mix_sources, permute_index, assign_cyclic_weights
from tests.llm.support import make_corpus, make_corpus_with_invalid_ids
from tests.support.tables import assert_same_rows, to_multiset, collect_records

# Splitting 3,000 words by weights 1, 2, 3, 1 would give "b" 857 and "é" 1,286. "b" is capped at 150, which
# raises "é" to 1,710, above its cap of 1,350; the other two sources split the remaining 1,500.
SOURCE_SIZES = {"B": 1500, "b": 50, "é": 450, None: 1000}
TARGET_SIZES = {"B": 750, "b": 150, "é": 1350, None: 750}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    texts = [None, " "]
    sources = ["B", None]
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, rng.choice([1, 5, 20, 200]))
            texts.append("\n".join(f"{len(texts)}:{i}" for i in range(size)))
            sources.append(source)
            remaining -= size
    return make_corpus(spark, texts, sources=sources)


def run_mix_sources(documents, **options):
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, (1, 2, 3)),
        block_words=16,
        shard_blocks=20,
        **options,
    )


@pytest.fixture(scope="module")
def mix(documents):
    return run_mix_sources(documents)


def test_permutations_are_bijections_that_differ_by_key(spark):
    indices = spark.range(1, 40).select(
        F.col("id").alias("size"), F.explode(F.expr("sequence(0, id - 1)")).alias("at")
    )
    first, second = (
        permute_index(F.col("at"), F.col("size"), F.lit(key)) for key in (1, 2)
    )
    assert_same_rows(indices.select("size", first), indices)
    assert indices.where(first == second).count() < 80


def test_excess_is_redistributed_and_every_target_is_met(documents, mix):
    source_by_doc_id = dict(documents.select("doc_id", "source").collect())
    sampled_sizes = Counter()
    usage = collect_records(mix.usage())
    assert sorted(row["doc_id"] for row in usage) == sorted(source_by_doc_id)
    for row in usage:
        source = source_by_doc_id[row["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            SOURCE_SIZES[source],
            TARGET_SIZES[source],
        )
        assert row["taken"] <= 3 * row["size"]
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == TARGET_SIZES


def test_blocks_and_documents_contain_exactly_the_sampled_words(documents, mix):
    blocks = collect_records(mix.blocks(documents))
    assert sorted(20 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert Counter(
        block["source"] for block in blocks if len(block["words"]) != 16
    ) == {"B": 1, "b": 3, "é": 3, None: 1}
    assert len({block["source"] for block in blocks if block["shard"] == 0}) > 2
    word_counts = Counter(word for block in blocks for word in block["words"])
    counts_by_doc_id = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc_id == dict(
        mix.usage().where("taken > 0").select("doc_id", "taken").collect()
    )
    mixed_documents = mix.as_documents(documents)
    assert mixed_documents.dtypes == documents.dtypes
    assert (
        Counter(
            word
            for row in collect_records(mixed_documents)
            for word in row["text"].split()
        )
        == word_counts
    )
    assert mixed_documents.where("n_chars != length(text)").isEmpty()


def test_mix_depends_on_seed_but_not_on_partitioning(documents, mix, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        to_multiset(run_mix_sources(documents.repartition(5)).pieces)
        == to_multiset(mix.pieces)
        != to_multiset(run_mix_sources(documents, seed=1).pieces)
    )


def test_plans_have_no_python_udfs_or_cross_joins(documents, mix):
    for result in mix.usage(), mix.blocks(documents), mix.as_documents(documents):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            name in plan
            for name in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
        )


def test_handles_very_long_text_and_source_without_weight(spark):
    documents = make_corpus(
        spark, ["w " * 500_000, "left out", ""], sources=["long", "unlisted", "blank"]
    )
    weights = spark.createDataFrame(
        [("long", 1.0), ("blank", 5.0), ("absent", 9.0)], "source string, weight double"
    )
    usage = mix_sources(documents, weights).usage().select("doc_id", "taken")
    assert_same_rows(usage, [(0, 500_002), (1, 0), (2, 0)])


def test_handles_invalid_ids_and_empty_input(spark):
    assert_same_rows(
        run_mix_sources(make_corpus_with_invalid_ids(spark)).usage(),
        [(1, 3, 6, 6.0, 3), (2, 3, 6, 6.0, 3)],
    )
    assert run_mix_sources(make_corpus(spark, [])).usage().isEmpty()
