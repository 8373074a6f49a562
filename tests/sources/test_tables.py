"""Tests for declared table schemas, versioned and intermediate tables, and the index store."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from biotarn.runtime import filesystem, scratch
from biotarn.sources.store import IndexStore
from biotarn.sources.tables import read_table, write_table
from biotarn.sources.versioned import VersionedTable
from tests.support.files import get_modification_times
from tests.support.tables import assert_same_rows


def test_read_table_rejects_missing_columns(spark, tmp_path):
    spark.sql("SELECT 'x1' AS project").write.parquet(
        f"{tmp_path}/project_members.parquet"
    )
    with pytest.raises(
        ValueError,
        match="project_members lacks the declared columns member_no, individual",
    ):
        read_table(spark, str(tmp_path), "project_members")


def test_write_table_never_overwrites_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_second_concurrent_commit_of_same_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError), table.writing(0, "rows") as staging_path:
        spark.range(9).write.parquet(staging_path)
        table.commit(0, "faster", rows=spark.range(1))
    assert (
        table.read().count(),
        table.has_receipt("faster"),
        table.has_receipt("fast"),
    ) == (1, True, False)


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        table.commit(
            0,
            rows=spark.range(1),
            other=spark.range(1).filter(F.raise_error("on purpose").isNull()),
        )
    assert table.next_version() == 0 and table.read("rows", "id bigint").isEmpty()


def test_table_lookups_do_not_scan_version_history(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    exists_calls = []
    table.commit(0, rows=spark.range(2))
    for version in range(1, 30):
        table.commit(version, f"batch-{version}")
    monkeypatch.setattr(filesystem, "child_names", None)
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args, exists=filesystem.exists: exists_calls.append(args)
        or exists(*args),
    )
    assert (
        table.has_receipt("batch-29"),
        table.has_receipt("batch-30"),
        table.read().count(),
    ) == (True, False, 2)
    assert len(exists_calls) < 10


def test_index_read_prunes_files_and_truncation_does_not_rewrite_them(
    spark, tmp_path, small_lake
):
    docs_df = read_table(spark, small_lake, "index_docs")
    store = IndexStore(spark, str(tmp_path)).import_documents(docs_df)
    descriptors_df = docs_df.filter("index_name = 'datasets'")
    mtimes = get_modification_times(tmp_path / "documents")
    assert_same_rows(
        store.read_index("datasets").select(*docs_df.columns), descriptors_df
    )
    assert len(store.read_index("datasets").inputFiles()) == 1 < len(mtimes)

    store.commit(1, empty=descriptors_df.select("index_name").distinct())
    assert (
        store.read_index("datasets").isEmpty()
        and get_modification_times(tmp_path / "documents") == mtimes
    )
    assert_same_rows(
        store.indices().select("index_name"), docs_df.select("index_name").distinct()
    )
    assert_same_rows(
        store.sizes(), docs_df.exceptAll(descriptors_df).groupBy("index_name").count()
    )


def test_compacted_store_does_not_read_obsolete_folders(spark, tmp_path, small_lake):
    docs_df = read_table(spark, small_lake, "index_docs")
    descriptors_df = docs_df.filter("index_name = 'datasets'")
    other_docs_df = docs_df.filter("index_name <> 'datasets'")
    store = IndexStore(spark, str(tmp_path)).import_documents(docs_df)
    store.commit(1, empty=descriptors_df.select("index_name").distinct())

    (obsolete_folder,) = store.compact()
    assert not any(
        Path(obsolete_folder).name in file for file in store.documents().inputFiles()
    )
    assert_same_rows(store.documents().select(*docs_df.columns), other_docs_df)
    assert store.indices().filter("index_name = 'datasets'").count() == 1


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    with scratch.scratch_scope(spark):
        materialized_dfs = scratch.materialize_all(spark.range(3), spark.range(4))
        files = [
            Path(uri.removeprefix("file://"))
            for df in materialized_dfs
            for uri in df.inputFiles()
        ]
        assert files and all(
            file.exists() and shared_folder in file.parents for file in files
        )
    assert not any(file.exists() for file in files)


def test_materialize_and_clean_up_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(spark.range(9)))
        return intermediate_dfs[0].filter("id < 2")

    assert_same_rows(scratch.materialize_and_clean_up(spark, compute), [(0,), (1,)])
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.biotarn.unset")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.get_shared_folder(spark)
