"""Tests for index loading, updates, exports and typed tables."""

from __future__ import annotations

import contextlib
import datetime
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from biotarn.operators.fields import NESTED_FLAG_COLUMN, filter_possibly_nested
from biotarn.plain_sql import build_statement
from biotarn.plans.discovery.queries import dataset_members, mapped_search
from biotarn.plans.indexing import queries, typed_tables
from biotarn.plans.indexing.end_to_end import (
    DocumentCountMismatchError,
    count_subjects_per_dataset,
)
from biotarn.sources.store import INDICES_SCHEMA, IndexStore
from biotarn.sources.tables import SCHEMAS
from tests.support import by_hand
from tests.support.files import (
    make_bulk_text,
    parts,
    write_files,
    get_modification_times,
    stopped_before_publishing,
)
from tests.support.plans import (
    get_physical_plan,
    count_shuffles_with_column,
    watching_writes,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_records,
    write_tables,
)

NOW = datetime.datetime(2024, 1, 1)


def _documents(*indices_and_bodies):
    return [
        {
            "doc_id": n,
            "index_name": name,
            "loaded_at": NOW,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for n, (name, body) in enumerate(indices_and_bodies, 1)
    ]


def _make_event(subject_id, **fields):
    return {"subject_id": subject_id, "dataset.filename": "f", **fields}


def test_end_to_end_run_counts_subjects_per_dataset(spark, data_dir):
    subjects_by_dataset = {}
    for dataset, target, subject_ids in by_hand.iter_built_targets(data_dir):
        if subject_ids and target["index_id"].endswith("events"):
            subjects_by_dataset.setdefault(dataset["path"], []).extend(subject_ids)
    expected = []
    for path, subject_ids in subjects_by_dataset.items():
        distinct_ids = set(subject_ids) - {None}
        other_ids = {
            subject_id
            for other_path, ids in subjects_by_dataset.items()
            if other_path != path
            for subject_id in ids
        }
        expected.append(
            (path, len(subject_ids), len(distinct_ids), len(distinct_ids & other_ids))
        )
    assert_same_rows(queries.build_load_discover(spark, data_dir), expected)


def test_end_to_end_run_resumes_at_load_and_detects_count_mismatch(
    spark, empty_lake, tmp_path
):
    with stopped_before_publishing("store/catalog"):
        queries.build_load_discover(spark, empty_lake, output=str(tmp_path))
    write_files(
        tmp_path / "files",
        {
            "/lake/3_gold/x1/index_stray.ndjson": make_bulk_text(
                "a--events", _make_event("p1")
            )
        },
    )
    mtimes_before = get_modification_times(tmp_path / "files")
    with pytest.raises(
        DocumentCountMismatchError,
        match="0 documents were written .* but 1 were loaded",
    ):
        queries.build_load_discover(spark, empty_lake, output=str(tmp_path))
    assert get_modification_times(tmp_path / "files") == mtimes_before


def test_append_preserves_existing_documents_and_is_idempotent(spark, tmp_path):
    store = IndexStore.of_tables(spark, str(tmp_path))
    store.import_documents(
        spark.createDataFrame(
            _documents(("a", _make_event("old"))), SCHEMAS["index_docs"]
        )
    )
    # Synthetic input: the third action/document pair is corrupt, and the last document looks like an action.
    bulk_text = (
        make_bulk_text("a", _make_event("twin"), _make_event("twin"))
        + '{"index":\n{}\n'
        + make_bulk_text("b", {"index": {"_index": "c"}})
    )
    lake = write_files(
        tmp_path / "files",
        {"/deep/er/index_1.ndjson": bulk_text, "/notes.txt": make_bulk_text("a", {})},
    )
    for _ in range(2):
        queries.append_to_store(spark, str(tmp_path), lake=lake)

    stored_rows = collect_records(store.documents().orderBy("doc_id"))
    subjects = [
        (row["index_name"], json.loads(row["body"]).get("subject_id"))
        for row in stored_rows
    ]
    assert subjects == [("a", "old"), ("a", "twin"), ("a", "twin"), ("b", None)]
    assert (
        len({row["doc_id"] for row in stored_rows})
        == len({row["new_id"] for row in stored_rows})
        == 4
    )
    quarantined_df = store.quarantine().select("file_path", "line_no", "status")
    assert_same_rows(quarantined_df, [("/deep/er/index_1.ndjson", 5, "bad_action")])


def test_reload_atomically_replaces_only_manifest_indices(spark, tmp_path, caplog):
    templates = {"a--events": "events.json", "unfilled": None}
    targets = [
        {"kind": "events", "index_file": "f", "index_id": i, "mapping_template": t}
        for i, t in templates.items()
    ]
    rule = {
        "mapping_template": "events.json",
        "rule_no": 1,
        "match_type": "string",
        "field_type": "keyword",
    }
    existing_documents = _documents(
        ("a--events", _make_event("old")),
        ("unfilled", _make_event("old")),
        ("foreign", _make_event("stays")),
    )
    manifest = [{"project": "x1", "targets": targets}]
    data_dir = write_tables(
        tmp_path, manifest=manifest, mapping_rules=[rule], index_docs=existing_documents
    )
    store = IndexStore.of_tables(spark, data_dir)
    bulk_text = make_bulk_text(
        "a--events", _make_event("new"), _make_event("new")
    ) + make_bulk_text("foreign", _make_event("refused"))
    lake = write_files(
        tmp_path / "files", {"/lake/3_gold/x1/index_events.ndjson": bulk_text}
    )

    with stopped_before_publishing("version-0000000001"):
        queries.reload_store(spark, data_dir, lake=lake)
    assert_same_rows(
        store.documents().select(*existing_documents[0]), existing_documents
    )

    for counts_before in ((1, 1), (2, 0)):
        expected = [
            ("a--events", True, counts_before[0], 2, 1, 1),
            ("unfilled", True, counts_before[1], 0, 0, 0),
        ]
        assert_same_rows(
            queries.reload_store(spark, data_dir, lake=lake),
            [*expected, ("foreign", False, 1, 1, 0, 1)],
        )
    assert_same_rows(
        dataset_members(spark, data_dir), [("f", "new", 2), ("f", "stays", 1)]
    )
    assert_same_rows(
        store.quarantine().select("line_no", "status"), [(5, "unknown_index")]
    )
    assert_same_rows(store.indices(), [*templates.items(), ("foreign", None)])
    assert_same_rows(
        store.mappings().select("field", "field_type"),
        [(field, "keyword") for field in _make_event("")],
    )
    assert "indices without a mapping template: 1, such as unfilled" in caplog.text


def test_missing_indices_are_registered_without_changing_existing_entries(
    spark, tmp_path
):
    def register_indices(path, **templates):
        target = {"kind": "events", "index_file": "f"}
        targets = [
            target | {"index_id": name, "mapping_template": template}
            for name, template in templates.items()
        ]
        data_dir = write_tables(
            path,
            manifest=[{"project": "x1", "targets": targets}],
            index_docs=_documents(("full", {})),
        )
        queries.missing_indices(spark, data_dir, output=f"{tmp_path}/store")

    register_indices(tmp_path / "first", a="old.json", full="old.json")
    register_indices(
        tmp_path / "second", a="new.json", b="new.json", left_to_loading=None
    )
    assert_same_rows(
        IndexStore(spark, f"{tmp_path}/store").indices(),
        [("a", "old.json"), ("b", "new.json")],
    )


def test_delete_is_atomic_and_idempotent(spark, odd_lake, tmp_path):
    store = IndexStore(spark, str(tmp_path))
    all_documents = load(odd_lake, "index_docs")
    with stopped_before_publishing("version-0000000001"):
        queries.delete_by_query(spark, odd_lake, output=store.path)
    assert store.documents().count() == len(all_documents)

    first_report, second_report = (
        collect_records(queries.delete_by_query(spark, odd_lake, output=store.path))
        for _ in range(2)
    )
    assert sum(row["n_deleted"] for row in first_report) > 0
    assert_same_rows(
        second_report,
        [row | {"n_before": row["n_after"], "n_deleted": 0} for row in first_report],
    )
    assert all(
        document in all_documents
        for document in collect_records(store.documents().select(*all_documents[0]))
    )


def test_delete_removes_only_documents_matching_view_and_all_conditions(
    spark, tmp_path
):
    documents = _documents(
        *[
            (name, _make_event("p1", sex=sex))
            for name in ("a--events", "other")
            for sex in ("f", "F", None)
        ]
    )
    store = IndexStore(spark, str(tmp_path)).import_documents(
        spark.createDataFrame(documents, SCHEMAS["index_docs"])
    )
    report_df = queries.delete_matching(
        spark, store.path, view="*events", equals=["subject_id=p1", "sex=f"]
    )
    assert_same_rows(report_df, [("a--events", 3, 1, 2, 2), ("other", 3, 0, 3, 4)])


def test_interrupted_upsert_can_be_retried_and_rerun_leaves_bodies_unchanged(
    spark, odd_lake, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    with stopped_before_publishing("version-0000000001"):
        queries.upsert_event_documents(spark, odd_lake, output=store.path)
    assert store.documents().filter(F.col("file_path").isNotNull()).isEmpty()

    first_df, second_df = (
        queries.upsert_event_documents(spark, odd_lake, output=store.path)
        for _ in range(2)
    )
    assert_matches_sql(
        first_df,
        odd_lake,
        build_statement("biotarn.plans.indexing", "upsert_event_documents"),
    )
    assert_same_rows(second_df, first_df.replace("inserted", "replaced", "outcome"))
    assert not store.catalog.read_all("keyless").isEmpty()


def test_export_overwrites_previous_export(spark, small_lake, tmp_path):
    other_dir = write_tables(
        tmp_path / "other", index_docs=_documents(("å", '{"a":\r\n1.50}'))
    )
    queries.export_bulk_files(spark, small_lake, output=f"{tmp_path}/out")
    pairs_df = queries.export_bulk_files(spark, other_dir, output=f"{tmp_path}/out")
    assert_same_rows(pairs_df, [("å", '{"index":{"_index":"å"}}', '{"a":  1.50}')])
    assert all(
        "index_" in file.name and file.read_bytes().count(b"\n") % 2 == 0
        for file in parts(tmp_path, "out/*/bulk")
    )


def _normalize_values(values):
    """Yield non-null values as comparable strings, flattening lists and JSON-encoded arrays."""
    for value in values:
        if isinstance(value, str) and value.startswith("["):
            with contextlib.suppress(ValueError):
                value = json.loads(value)
        if isinstance(value, list):
            yield from _normalize_values(value)
        elif value is not None:
            text = by_hand.as_text(value)
            yield text if by_hand.number(text) is None else str(by_hand.number(text))


def test_typed_tables_preserve_all_values(spark, data_dir):
    typed_rows = {
        row.pop("doc_id"): row
        for row in collect_records(queries.typed_index_tables(spark, data_dir))
    }
    for document in by_hand.documents(data_dir):
        index_name, loaded_at, unparsed_body, *typed_values = typed_rows.pop(
            document["doc_id"]
        ).values()
        assert (index_name, loaded_at) == (
            document["index_name"],
            document["loaded_at"],
        )
        if unparsed_body != document["body"]:
            source_values = [
                value for _, value in by_hand.iter_scalars(document["fields"])
            ]
            assert unparsed_body is None and sorted(
                _normalize_values(typed_values)
            ) == sorted(_normalize_values(source_values))
    assert not typed_rows


def _write_typed(spark, path, documents):
    empty_dfs = [
        spark.createDataFrame([], schema)
        for schema in (INDICES_SCHEMA, SCHEMAS["mapping_rules"])
    ]
    typed_tables.write_typed_tables(
        spark.createDataFrame(documents, SCHEMAS["index_docs"]), *empty_dfs, path
    )


def test_each_index_has_its_own_schema_and_union_widens_types(spark, tmp_path):
    documents = _documents(
        ("a--events", {"data_id": 7, "event_date": "1801-05-06", "bmi": 20}),
        ("a--events", {"data_id": 8, "event_date": "06.05.1801", "bmi": 20.5}),
        ("b--events", {"data_id": "S-1", "Sex": "m", "sex": "f"}),
        ("datasets", {"PI.1": {"name": "Orn Vell"}, "years": [1801, 1802]}),
    )
    _write_typed(spark, f"{tmp_path}/typed", documents)

    def read_typed(*patterns):
        return typed_tables.read_typed_tables(
            spark, f"{tmp_path}/typed", *patterns
        ).drop("index_name", "loaded_at")

    assert read_typed("a--events").dtypes[2:] == [
        ("bmi", "double"),
        ("data_id", "bigint"),
        ("event_date", "date"),
    ]
    event_date = datetime.date(1801, 5, 6)
    unparsed_body = documents[1]["body"]
    assert_same_rows(
        read_typed("a--events"),
        [(1, None, 20.0, 7, event_date), (2, unparsed_body, 20.5, 8, None)],
    )
    assert_same_rows(read_typed("b--events"), [(3, None, "m", "S-1", "f")])
    assert_same_rows(
        read_typed("datasets").select("PI_1_name", "years"),
        [("Orn Vell", [1801, 1802])],
    )
    assert_same_rows(
        read_typed("*events", "datasets").select("data_id"),
        [("7",), ("8",), ("S-1",), (None,)],
    )
    assert read_typed("none").isEmpty()


def test_typed_tables_support_over_a_thousand_columns(spark, tmp_path):
    wide_body = {f"field_{n:04d}": f"v{n}" for n in range(1100)}
    _write_typed(
        spark,
        f"{tmp_path}/typed",
        _documents(
            ("a--analytes", wide_body),
            ("b--analytes", wide_body),
            ("datasets", _make_event("p")),
        ),
    )
    rows = collect_records(
        typed_tables.read_typed_tables(spark, f"{tmp_path}/typed", "*").drop(
            "index_name", "loaded_at"
        )
    )
    populated_fields = {
        row.pop("doc_id"): {name: value for name, value in row.items() if value}
        for row in rows
    }
    assert populated_fields == {
        1: wide_body,
        2: wide_body,
        3: {"subject_id": "p", "dataset_filename": "f"},
    }


def test_numeric_type_is_inferred_from_json_literal_syntax(spark, tmp_path):
    body = f'{{"a": 1{"0" * 19}.0, "b": [{"9" * 40}, -{"9" * 19}], "c": "{"9" * 40}", "d": 1e2}}'
    profile_df = queries.profile_fields(
        spark, write_tables(tmp_path, index_docs=_documents(("i", body)))
    )
    expected = [("a", 0, 0, 1), ("b", 0, 2, 0), ("c", 1, 0, 0), ("d", 0, 0, 1)]
    assert_same_rows(
        profile_df.select("field", "n_string", "n_long", "n_double"), expected
    )


def test_load_stages_bodies_once_and_shuffles_them_once(spark, tmp_path):
    lake = write_files(
        tmp_path / "files", {"/_pilot/index_1": make_bulk_text("a", _make_event("p1"))}
    )
    shuffles_per_write = []
    with watching_writes(
        spark,
        lambda df: "new_id" in df.columns
        and shuffles_per_write.append(count_shuffles_with_column(df, "body")),
    ):
        queries.append_to_store(spark, str(tmp_path), lake=lake)
    assert shuffles_per_write == [0, 1]


def test_erasure_and_deduplication_update_store_in_place(spark, tmp_path):
    refusal = {
        "consent_id": 1,
        "subject_id": "p1",
        "decision": "refusal",
        "received_at": NOW,
    }
    data_dir = write_tables(
        tmp_path,
        consents=[refusal],
        index_docs=_documents(
            *[("a", _make_event(name)) for name in ("p1", "p2", "p2")]
        ),
    )
    # Synthetic input: both documents are truncated.
    truncated_files = {
        f"/index_{name}": make_bulk_text("a", _make_event(name))[:-5]
        for name in ("p1", "p11")
    }
    queries.append_to_store(
        spark, data_dir, lake=write_files(tmp_path / "files", truncated_files)
    )

    assert_same_rows(queries.erase_refusers(spark, data_dir), [("a", 3, 1, 2, 2)])
    assert_same_rows(queries.remove_copies(spark, data_dir), [("a", 2, 1, 1, 3)])
    assert_same_rows(dataset_members(spark, data_dir), [("f", "p2", 1)])
    store = IndexStore.of_tables(spark, data_dir)
    unused_paths = store.compact()
    assert_same_rows(store.quarantine().select("file_path"), [("/index_p11",)])
    active_files = [
        str(file)
        for file in tmp_path.glob("store/**/*.parquet")
        if not f"file:{file}".startswith(tuple(unused_paths))
    ]
    assert active_files and not any(
        '"p1"' in str(pq.ParquetFile(file).read().to_pylist()) for file in active_files
    )


def test_search_uses_mapping_from_first_load_of_each_index(spark, tmp_path):
    targets = [
        {
            "kind": "events",
            "index_file": "f",
            "index_id": name,
            "mapping_template": name,
        }
        for name in ("keyword", "text")
    ]
    rules = [
        {
            "mapping_template": name,
            "rule_no": 1,
            "match_type": "string",
            "field_type": name,
        }
        for name in ("keyword", "text")
    ]
    initial_documents = _documents(("number", {"a.b": 7}))
    data_dir = write_tables(
        tmp_path,
        manifest=[{"project": "x1", "targets": targets}],
        mapping_rules=rules,
        index_docs=initial_documents,
    )
    queries.map_store(spark, data_dir)
    documents = (
        _make_event("p1", **{"a.b": "Red Fox"}),
        _make_event("p1", a={"b": [None, "fox", "FOX den"]}),
        {"a.b": "foxes"},
    )
    bulk_text = "".join(
        make_bulk_text(name, *documents)
        for name in ("keyword", "text", "plain", "number")
    )
    queries.append_to_store(
        spark, data_dir, lake=write_files(tmp_path / "files", {"/index_1": bulk_text})
    )

    matches_df = mapped_search(
        spark, f"{data_dir}/store", conditions=["a.b=Red Fox", "a.b.keyword=Red Fox"]
    ).drop("first_doc_id")
    token_matches = [(1, "text", "text", 2, 1), (1, "plain", "text+keyword", 2, 1)]
    exact_matches = [
        (1, "keyword", "keyword", 1, 1),
        (2, "keyword", "keyword", 1, 1),
        (2, "plain", "text+keyword", 1, 1),
    ]
    assert_same_rows(matches_df, token_matches + exact_matches)


def _stored(spark, path, documents):
    return IndexStore(spark, str(path)).import_documents(
        spark.createDataFrame(documents, SCHEMAS["index_docs"])
    )


def _find_load_scans(df):
    return re.findall(
        r"Location: .*/documents/load=.*\n(?:.+\n)*", get_physical_plan(df)
    )


def test_load_is_scanned_once_for_sizes_and_indices(spark, tmp_path):
    scans = []
    with watching_writes(spark, lambda df: scans.extend(_find_load_scans(df))):
        store = _stored(
            spark,
            tmp_path,
            _documents(("a", {}), ("a", {"b": [1]}), ("c--events", {})) * 2,
        )
    assert len(scans) == 1
    assert_same_rows(store.sizes(), [("a", 4), ("c--events", 2)])
    assert_same_rows(store.indices(), [("a", None), ("c--events", None)])


def test_nested_filter_is_pushed_down_and_handles_loads_without_nested_flag(
    spark, tmp_path
):
    documents = [
        *_documents(("a", {"b": 1}), ("a", {"b": [1]}), ("a", {"b": {}}), ("a", "")),
        {"doc_id": 5},
    ]
    _stored(spark, tmp_path, documents)
    for file in list(tmp_path.glob("documents/**/*.parquet")):
        pq.write_table(
            pq.ParquetFile(file).read().drop_columns(NESTED_FLAG_COLUMN), file
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    nested_df = filter_possibly_nested(_stored(spark, tmp_path, documents).documents())
    assert f"EqualTo({NESTED_FLAG_COLUMN},true)" in get_physical_plan(nested_df)
    assert_same_rows(nested_df.select("doc_id"), [(2,), (3,)] * 2)


def test_search_scans_flat_and_nested_documents_separately_and_handles_missing_nested_flag(
    spark, tmp_path
):
    bodies = (
        _make_event("p1", b="fox"),
        _make_event(None, b=["fox"]),
        _make_event("p2", b="fox", c={}),
        {"b": None},
        "",
    )
    documents = [
        *_documents(*[("a", body) for body in bodies]),
        {"doc_id": 6, "index_name": "a"},
    ] * 2
    _stored(spark, tmp_path / "store", documents)
    for file in list(tmp_path.glob("store/documents/**/*.parquet")):
        pq.write_table(
            pq.ParquetFile(file).read().drop_columns(NESTED_FLAG_COLUMN), file
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    _stored(
        spark,
        tmp_path / "store",
        [row | {"index_name": name} for row in documents for name in ("b", None)],
    )
    queries.map_store(spark, write_tables(tmp_path, manifest=[], mapping_rules=[]))

    matches_df = mapped_search(spark, str(tmp_path / "store"), conditions=["b=fox"])
    assert_same_rows(
        matches_df, [(1, name, "text+keyword", 3, 2, 1) for name in ("a", "b")]
    )
    scans = _find_load_scans(matches_df.select("*"))
    assert scans and all(f"EqualTo({NESTED_FLAG_COLUMN}," in scan for scan in scans)


def test_subject_counts_use_one_scan_and_do_not_count_nulls_or_duplicates_as_shared(
    spark, tmp_path
):
    members = [
        ("f", "p1"),
        ("f", "p2"),
        ("f", "p2"),
        ("f", None),
        ("g", "p1"),
        ("g", None),
        ("h", None),
        (None, "p2"),
    ]
    events = [
        ("a--events", {"dataset.filename": dataset, "subject_id": subject})
        for dataset, subject in members
    ]
    counts_df = count_subjects_per_dataset(
        _stored(spark, tmp_path, _documents(*events, ("a--events", ""))).documents()
    )
    assert len(_find_load_scans(counts_df)) == 1
    assert_same_rows(counts_df, [("f", 4, 2, 1), ("g", 2, 1, 1), ("h", 1, 0, 0)])
