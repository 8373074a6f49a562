"""Tests that work stays distributed under data skew and results stay correct after task failures."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from biotarn.model.assays import PROTEIN_HEADERS
from biotarn.operators.ordinals import with_position
from biotarn.plain_sql import build_statement
from biotarn.plans.indexing import maintenance
from biotarn.plans.intake import landing
from biotarn.sources.lake import Lake
from biotarn.sources.store import IndexStore
from biotarn.sources.tables import read_table
from biotarn.sources.versioned import VersionedTable
from tests.support.files import parts
from tests.support.tables import assert_matches_sql, collect_records


@pytest.fixture
def many_tasks(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def _largest_partition_share(df, partition_expr):
    counts = [
        row["count"]
        for row in collect_records(
            df.select(partition_expr.alias("place")).groupBy("place").count()
        )
    ]
    return max(counts) / sum(counts)


def test_row_numbering_distributes_large_file_across_partitions(spark, many_tasks):
    df = spark.range(2_000_000).select(
        F.sign(F.col("id") + 1).alias("file"), (F.col("id") * 2).alias("row_no")
    )
    numbered_df = with_position(df, ["file"], ["row_no"], "place").filter(
        F.col("place") == F.col("row_no") / 2 + 1
    )
    assert numbered_df.count() == 2_000_000
    assert _largest_partition_share(numbered_df, F.spark_partition_id()) < 0.2


def test_row_numbering_handles_large_gaps_in_sort_key(spark, many_tasks):
    df = spark.range(-500, 500).select(
        F.sign(F.abs("id") + 1).alias("file"),
        "id",
        (F.col("id") * 2**38).alias("row_no"),
    )
    assert (
        with_position(df, ["file"], ["row_no"], "place")
        .filter("place = id + 501")
        .count()
        == 1000
    )


def test_large_index_is_written_by_multiple_tasks(spark, tmp_path, many_tasks):
    documents_df = (
        spark.range(50_000)
        .toDF("doc_id")
        .withColumns({"index_name": F.lit("hot"), "body": F.lit("{}")})
    )
    stored_df = (
        IndexStore(spark, str(tmp_path))
        .import_documents(documents_df)
        .read_index("hot")
    )
    assert stored_df.count() == 50_000
    assert _largest_partition_share(stored_df, F.input_file_name()) < 0.2


def test_landing_splits_large_file_and_preserves_row_order(spark, tmp_path, many_tasks):
    protein_columns = dict.fromkeys(PROTEIN_HEADERS, F.col("row_no").cast("string"))
    df = (
        spark.range(1, 100_001)
        .toDF("row_no")
        .withColumns({"file_path": F.lit("/lake/1_bronze/x/a.csv"), **protein_columns})
    )
    lake = Lake(spark, str(tmp_path))
    landing.land_proteins(lake, df.repartition(5))
    assert len(parts(tmp_path)) > 8
    assert (
        landing.read_proteins(lake)
        .rows.filter(F.col("row_no") == F.col("sample_id"))
        .count()
        == 100_000
    )


def test_export_excludes_output_from_failed_task_attempts(spark, small_lake, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost on purpose")

    documents_df = read_table(spark, small_lake, "index_docs").repartition(3)
    export_table = VersionedTable(spark, str(tmp_path))
    maintenance.export_documents(
        documents_df.mapInArrow(fail_first_attempt, documents_df.schema), export_table
    )
    expected_sql = build_statement("biotarn.plans.indexing", "export_bulk_files")
    assert_matches_sql(maintenance.read_export(export_table), small_lake, expected_sql)
