"""Tests that compare curation with a pure Python reference and check the silver and gold output files."""

from __future__ import annotations

import datetime
import json
import re
from unittest import mock

import pytest
import yaml
from pyspark.sql import functions as F

from biotarn.model import register
from biotarn.model.assays import get_protein_study_samples
from biotarn.model.indices import VARIABLE_ATTRIBUTES
from biotarn.model.manifest import filter_by_source, rank_members
from biotarn.operators.digests import digest_by
from biotarn.plans.curation import analytes, build, queries
from biotarn.plans.curation.publishing import Publisher
from biotarn.plans.curation.register_events import HEALTH_EVENTS, health_events
from biotarn.sources.lake import Lake
from biotarn.sources.tables import SCHEMAS, read_table
from biotarn.sources.versioned import VersionedTable
from tests.support import by_hand
from tests.support.files import (
    make_bulk_text,
    lines,
    parts,
    write_files,
    get_modification_times,
    stopped_before_placing,
)
from tests.support.plans import (
    get_physical_plan,
    measure_max_exchange_rows,
    watching_writes,
)
from tests.support.tables import assert_same_rows, load, write_tables


def test_build_writes_expected_document_count_per_target(spark, data_dir):
    expected = [
        (target["gold_path"], target["kind"], target["index_id"], len(documents))
        for _, target, documents in by_hand.iter_built_targets(data_dir)
    ]
    assert_same_rows(queries.build_lake(spark, data_dir), expected)


def _iter_readable_targets(data_dir, kind):
    contents = by_hand.read_meta_files(data_dir)
    for dataset in by_hand.datasets(data_dir):
        for target in dataset["targets"]:
            if target["kind"] == kind and contents.get(target["meta_file"]):
                yield target["gold_path"], dataset["path"], contents[
                    target["meta_file"]
                ]


def test_descriptors_include_source_path_and_are_flattened_one_level(spark, data_dir):
    expected = [
        (gold_path, field, ".".join(map(str, nested_path)), by_hand.as_text(value))
        for gold_path, bronze_path, content in _iter_readable_targets(
            data_dir, "dataset"
        )
        for (field, *nested_path), value in by_hand.iter_scalars(
            by_hand.flat_descriptor(content, bronze_path)
        )
    ]
    assert_same_rows(queries.descriptor_documents(spark, data_dir), expected)


def test_vardicts_produce_one_document_per_variable_and_alias(spark, data_dir):
    expected = [
        (
            gold_path,
            bronze_path,
            *[by_hand.as_text(variable.get(name)) for name in VARIABLE_ATTRIBUTES],
        )
        for gold_path, bronze_path, content in _iter_readable_targets(
            data_dir, "vardict"
        )
        for variable in by_hand.variables(content)
    ]
    assert_same_rows(queries.vardict_documents(spark, data_dir), expected)


def _make_target(kind, meta_file=None):
    return {
        "kind": kind,
        "index_file": f"index_{kind}.ndjson",
        "index_id": f"demo--{kind}",
        "meta_file": meta_file,
    }


def _make_sheet_rows(sheet, *rows):
    path = "/lake/1_bronze/x1/data_1/run.XLSX"
    return [
        {"file_path": path, "sheet": sheet, "row_no": n, "cells": cells}
        for n, cells in enumerate(rows, 1)
    ]


@pytest.fixture(scope="module")
def demo(tmp_path_factory):
    """Create a synthetic lake with one register visit, a workbook for three subjects and an unknown-vendor dataset."""
    assay_dataset = {
        "project": "x1",
        "dataset": "data_1",
        "data_type": "metabolon",
        "file_name": "run.XLSX",
        "sample_sets": [
            {"vip_age": "40yrs", "add_freeze_thaw": 1},
            {"vip_age": "50yrs", "add_freeze_thaw": 0},
        ],
        "targets": [
            _make_target("events"),
            _make_target("analytes"),
            _make_target("dataset", "/about.toml"),
        ],
    }
    register_dataset = {
        "project": "reg",
        "data_type": "register",
        "file_name": "extract.tsv",
        "targets": [
            _make_target("health_events"),
            _make_target("vardict", "/vars.yaml"),
            _make_target("dataset", "/broken.yaml"),
        ],
    }
    visit = {
        "subject_id": " p0000001",
        "pat_code": "007",
        "pdatum": "1801-05-06",
        "skol": "1.005",
        "ldl": "9999",
    }
    meta_files = {
        "/about.toml": 'subject_terms = ["diet"]\n[PI.1]\nname = "Orn Vell"\n[dataset]\nfilename = "to come"\n',
        "/vars.yaml": "var1: {id: skol, aliases: [chol, tc], unit: mM, note: ~}\nvar2: {id: sex, unit: ~}",
        "/broken.yaml": "a: [",
    }
    return write_tables(
        tmp_path_factory.mktemp("demo"),
        manifest=[
            assay_dataset,
            register_dataset,
            {"project": "x2", "dataset": "data_1", "data_type": "somalogic"},
        ],
        project_members=[
            {"project": "x1", "member_no": 10 * n, "individual": n} for n in (1, 2, 3)
        ],
        subjects=[
            {
                "subject_id": "p0000001",
                "vip40_date": datetime.date(1795, 1, 2),
                "vip40_freezethaw": 1,
            }
        ],
        register_rows=[
            {"file_path": "/lake/1_bronze/reg/extract.tsv", "row_no": 1} | visit
        ],
        sheet_rows=[
            *_make_sheet_rows(
                "Sample Meta Data",
                ["GROUP_NAME", "PARENT_SAMPLE_NAME"],
                *[["Block 1", n] for n in "12345"],
            ),
            *_make_sheet_rows(
                "Chemical Annotation",
                ["CAS", "CHEM_ID"],
                ["50", "35"],
                ["56-40-6", "+050"],
            ),
        ],
        meta_files=[
            {"file_path": path, "file_text": text} for path, text in meta_files.items()
        ],
    )


@pytest.fixture(scope="module")
def built(spark, demo, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    queries.build_lake(spark, demo, output=str(root))
    return root


def _read_gold_documents(root, kind):
    bulk_lines = lines(root, f"lake/3_gold/**/index_{kind}.ndjson")
    assert set(bulk_lines[::2]) == {f'{{"index":{{"_index":"demo--{kind}"}}}}'}
    return [json.loads(line) for line in bulk_lines[1::2]]


def _read_silver_rows(root, file_name):
    header, *rows = [
        line.split("\t") for line in lines(root, f"lake/2_silver/**/{file_name}")
    ]
    return [dict(zip(header, row, strict=True)) for row in rows if row != header]


def test_labels_restart_per_sample_set_while_sample_ids_continue(built):
    events = _read_silver_rows(built, "meta_event_data_1_metabolon.tsv")
    assert [len(event) for event in events] == [13] * 6
    assert [event["case_control"] for event in events] == [
        "case",
        "control",
        "case",
    ] * 2
    assert [event["data_id"] for event in events] == ["1", "2", "3", "4", "5", "NA"]
    assert events[0]["event_date"] == "1795-01-02"


def test_gold_sample_events_have_string_codes_and_explicit_nulls(built):
    by_sample = {
        event["data_id"]: event for event in _read_gold_documents(built, "events")
    }
    assert [
        by_sample["1"][name]
        for name in ("sample_freezethaw", "sample_fasting", "icd_o")
    ] == ["2", "3", "9440"]
    assert by_sample["2"]["icd_o"] is None
    assert by_sample[None]["dataset.filename"] == "/lake/1_bronze/x1/data_1/run.XLSX"


def test_measures_keep_precision_in_silver_and_are_rounded_in_gold(built):
    (silver,), (gold,) = _read_silver_rows(
        built, "meta_event_health.tsv"
    ), _read_gold_documents(built, "health_events")
    assert (silver["skol"], silver["hdl"], silver["event_date"]) == (
        "1.005",
        "NA",
        "1801-05-06",
    )
    assert (gold["skol"], gold["hdl"], gold["ldl"], gold["pat_code"]) == (
        1.01,
        None,
        9999,
        "007",
    )


def test_only_fully_numeric_columns_are_cast_to_numbers(built):
    actual = [
        (analyte["CHEM_ID"], analyte["CAS"], analyte["KEGG"])
        for analyte in _read_gold_documents(built, "analytes")
    ]
    assert sorted(actual) == [(35, "50", None), (50, "56-40-6", None)]


def test_gold_descriptor_has_dotted_keys_and_keeps_nested_objects(built):
    path = "/lake/1_bronze/x1/data_1/run.XLSX"
    assert _read_gold_documents(built, "dataset") == [
        {
            "subject_terms": "diet",
            "PI.1": {"name": "Orn Vell"},
            "dataset.filename": path,
        }
    ]


def test_null_attributes_are_omitted_in_silver_and_explicit_in_gold_unless_all_null(
    built,
):
    (text,) = lines(built, "lake/2_silver/**/meta_vardict_register.yaml")
    silver = yaml.safe_load(text)
    bronze_path = "/lake/1_bronze/reg/extract.tsv"
    assert (silver["var2"], silver["dataset"]) == (
        {"id": "sex"},
        {"filename": bronze_path},
    )
    assert _read_gold_documents(built, "vardict") == [
        {"id": name, "aliases": alias, "unit": unit, "dataset.filename": bronze_path}
        for name, alias, unit in [
            ("skol", "chol", "mM"),
            ("skol", "tc", "mM"),
            ("sex", None, None),
        ]
    ]


def test_unknown_vendors_and_unreadable_files_are_reported(spark, built):
    def read_report(name):
        return (
            VersionedTable(spark, str(built / "reports" / name))
            .read()
            .select("problem", "path")
        )

    assert_same_rows(
        read_report("data_types"), [("datasets of unknown data_type", "x2/data_1")]
    )
    assert_same_rows(
        read_report("descriptors"), [("unreadable meta files", "/broken.yaml")]
    )


def test_interrupted_build_resumes_without_rewriting_completed_files(
    spark, demo, tmp_path
):
    with stopped_before_placing("index_events"):
        queries.build_lake(spark, demo, output=str(tmp_path))
    mtimes_before = get_modification_times(tmp_path / "lake")

    resumed_df = queries.build_lake(spark, demo, output=str(tmp_path)).select(
        "kind", "n_docs"
    )
    counts = [
        ("events", 6),
        ("analytes", 2),
        ("dataset", 1),
        ("health_events", 1),
        ("vardict", 3),
        ("dataset", 0),
    ]
    assert_same_rows(resumed_df, counts)
    changed_files = (
        get_modification_times(tmp_path / "lake").items() ^ mtimes_before.items()
    )
    assert changed_files and all(
        file.name.endswith("index_events.ndjson") for file, _ in changed_files
    )


def test_externally_written_files_are_preserved_and_counted(spark, demo, tmp_path):
    external_files = {
        "/lake/2_silver/reg/meta_event_health.tsv": "subject_id\np0000001\n",
        "/lake/3_gold/x1/data_1/index_events.ndjson": make_bulk_text(
            "demo--events", {}, {}, {}, {}
        ),
    }
    write_files(tmp_path, external_files)
    for _ in range(2):
        counts_df = (
            queries.build_lake(spark, demo, output=str(tmp_path))
            .filter("kind LIKE '%events'")
            .select("kind", "n_docs")
        )
        assert_same_rows(counts_df, [("health_events", 1), ("events", 4)])
    assert {
        path: (tmp_path / path[1:]).read_text() for path in external_files
    } == external_files


def test_incremental_update_rebuilds_only_changed_dataset_and_matches_full_build(
    spark, demo, tmp_path
):
    def read_lake_files(root):
        return {
            file.relative_to(root): file.read_text() for file in parts(root, "lake")
        }

    def run_update(data_dir):
        return queries.update_lake(spark, data_dir, lake=str(root)).select(
            "kind", "rebuilt", "n_docs", "freezethaw_sum"
        )

    root = tmp_path / "root"
    tables = {name: load(demo, name) for name in SCHEMAS}
    queries.build_lake(spark, demo, output=str(root))
    register_mtimes = {
        file: mtime
        for file, mtime in get_modification_times(root / "lake").items()
        if "/reg/" in str(file)
    }
    # Increase a sample's freeze-thaw count, drop the descriptor and redirect the analytes to the events file.
    tables["subjects"][0]["vip40_freezethaw"] = 5
    tables["manifest"][0]["targets"] = [
        _make_target("events"),
        _make_target("analytes") | {"index_file": "index_events.ndjson"},
    ]
    edited_dir = write_tables(tmp_path / "edited", **tables)
    with stopped_before_placing("part-00000002"):
        run_update(edited_dir)

    expected_stats = [
        ("events", 6, 6),
        ("analytes", 2, None),
        ("health_events", 1, None),
        ("vardict", 3, None),
        ("dataset", 0, None),
    ]
    assert_same_rows(
        run_update(edited_dir),
        [(kind, i < 2, *stats) for i, (kind, *stats) in enumerate(expected_stats)],
    )
    assert (
        register_mtimes
        and register_mtimes.items() <= get_modification_times(root / "lake").items()
    )
    queries.build_lake(spark, edited_dir, output=str(tmp_path / "fresh"))
    assert read_lake_files(root) == read_lake_files(tmp_path / "fresh")

    mtimes_before = get_modification_times(root / "lake")
    reordered_dir = write_tables(
        tmp_path / "reordered", **{name: rows[::-1] for name, rows in tables.items()}
    )
    assert (
        run_update(reordered_dir).filter("rebuilt").isEmpty()
        and get_modification_times(root / "lake") == mtimes_before
    )


def test_scalars_follow_yaml_parsing_and_key_collisions_are_reported(spark, tmp_path):
    text = "version: 2.0\nnote: '1.0, or'\nopen: NO\ncode: 010\nterms: [a, b]\nterms1: c\nPI: {1: {share: [1.0, 0.5]}}"
    dataset = {"project": "x1", "targets": [_make_target("dataset", "/about.yaml")]}
    data_dir = write_tables(
        tmp_path / "tables",
        manifest=[dataset],
        meta_files=[{"file_path": "/about.yaml", "file_text": text}],
    )
    values_df = queries.descriptor_documents(
        spark, data_dir, output=str(tmp_path)
    ).select("field", "value")
    scalars = [
        ("version", "2.0"),
        ("note", "1.0, or"),
        ("open", "false"),
        ("code", "8"),
    ]
    assert_same_rows(
        values_df,
        [*scalars, ("terms1", "c"), ("terms2", "b"), ("PI.1", "1.0"), ("PI.1", "0.5")],
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/reports/descriptors")
        .read()
        .select("detail"),
        [("terms1",)],
    )


def test_publish_register_maps_columns_by_header_and_is_idempotent(spark, tmp_path):
    visit = dict.fromkeys(reversed(register.COLUMNS), "NA") | {
        "pdatum": "1801-05-06",
        "sambo": " +02",
        "bmi": "2.675",
    }
    extract = "\t".join(visit) + "\n" + "\t".join(visit.values()) + "\n"
    root = write_files(
        tmp_path,
        {
            f"/lake/1_bronze/{project}/extract.tsv": extract
            for project in ("reg", "other")
        },
    )
    expected = [
        ("health,sample", datetime.date(1801, 5, 6), 2.68, None),
        ("questionnaire", None, None, "2"),
    ]
    for _ in range(2):
        events_df = queries.publish_register(spark, root, project="reg")
        assert_same_rows(
            events_df.select("event_type", "event_date", "bmi", "sambo"), expected
        )
    action, _ = lines(tmp_path, "**/index_health_events.ndjson")
    assert action == '{"index":{"_index":"reg--health--sample--events"}}'


def test_publish_proteins_deduplicates_and_keeps_vendor_headers(spark, tmp_path):
    path = "/lake/1_bronze/x1/data_1/npx.csv"
    dataset = {
        "project": "x1",
        "dataset": "data_1",
        "data_type": "Olink",
        "file_name": "npx.csv",
    }
    data_dir = write_tables(
        tmp_path / "tables",
        manifest=[dataset | {"targets": [_make_target("analytes")]}],
    )
    root = write_files(
        tmp_path,
        {
            path: "SampleID;OlinkID;UniProt;Assay;Panel\n1;007;NA;IL1;A\nCONTROL; 007;;IL1;A\n"
        },
    )
    queries.publish_proteins(spark, data_dir, lake=root)
    protein = {
        "OlinkID": "007",
        "UniProt": None,
        "Assay": "IL1",
        "Panel": "A",
        "dataset.filename": path,
    }
    assert _read_gold_documents(tmp_path, "analytes") == [protein]


def test_gold_preserves_large_register_row_order_so_corrections_come_last(
    spark, demo, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = dict.fromkeys(register.COLUMNS, F.col("row_no").cast("string"))
    visits_df = (
        spark.range(1, 20_001)
        .toDF("row_no")
        .withColumn("file_path", F.lit("/lake/1_bronze/reg/extract.tsv"))
    )
    registers_df = filter_by_source(read_table(spark, demo, "manifest"), "register")
    Publisher(Lake(spark, str(tmp_path))).publish_rows(
        HEALTH_EVENTS, registers_df, health_events(visits_df.withColumns(columns))
    )
    assert len(parts(tmp_path, "lake/3_gold/**")) > 1
    assert [
        int(event["pat_code"])
        for event in _read_gold_documents(tmp_path, "health_events")
    ] == list(range(1, 20_001))


def test_gold_documents_are_not_broadcast_even_with_few_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    gold_dir = tmp_path / "lake" / "3_gold"
    gold_dir.mkdir(parents=True)
    (gold_dir / "0.ndjson").write_text(
        "".join(f'{{"index":{{}}}}\n{{"subject_id":"p{n}"}}\n' for n in range(5000))
    )
    path = F.format_string("/lake/3_gold/%d.ndjson", "id")
    targets_df = spark.range(200).withColumns(
        {
            "gold_path": path,
            "gold_file": path,
            "kind": F.lit("events"),
            "index_name": F.lit("x--events"),
        }
    )
    documents_df = build.list_documents(Lake(spark, str(tmp_path)), targets_df)
    assert measure_max_exchange_rows(documents_df, "Broadcast") <= 200
    expected = [
        ("/lake/3_gold/0.ndjson", "x--events", None, f"p{n}", None, None, None, None)
        for n in range(5000)
    ]
    assert_same_rows(documents_df, expected)


def test_manifest_and_members_are_not_broadcast_based_on_file_size(spark, demo):
    raw_data = build.RawData.read(spark, demo)
    assert "BuildLeft" not in get_physical_plan(
        build.fingerprint_deliveries(read_table(spark, demo, "manifest"), raw_data)
    )
    assert "Broadcast" not in get_physical_plan(rank_members(raw_data.project_members))


def test_build_outputs_share_assay_table_scans(spark, demo, tmp_path):
    scanned_tables = []
    with watching_writes(
        spark,
        lambda df: scanned_tables.extend(
            re.findall(r"Location: .*/(\w+)\.parquet", get_physical_plan(df))
        ),
    ):
        queries.build_lake(spark, demo, output=str(tmp_path))
    assert (
        scanned_tables.count("protein_rows"),
        scanned_tables.count("sheet_rows"),
    ) == (1, 2)


def test_update_batches_file_lookup_and_placement_across_outputs(spark, demo, tmp_path):
    root = str(tmp_path / "root")
    tables = {name: load(demo, name) for name in SCHEMAS}
    queries.build_lake(spark, demo, output=root)
    tables["subjects"][0]["vip40_freezethaw"], tables["register_rows"][0]["sex"] = (
        5,
        "f",
    )
    edited_data = build.RawData.read(spark, write_tables(tmp_path / "edited", **tables))
    with (
        mock.patch.object(
            Lake, "locate", autospec=True, side_effect=Lake.locate
        ) as locate_spy,
        mock.patch.object(
            Lake, "place", autospec=True, side_effect=Lake.place
        ) as place_spy,
    ):
        updated_df = build.build(
            Lake(spark, root), read_table(spark, demo, "manifest"), edited_data
        )
    assert (locate_spy.call_count, place_spy.call_count) == (1, 1)
    assert updated_df.filter("NOT rebuilt").isEmpty()


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_first_occurrences_match_full_protein_results_with_nulls_padding_and_duplicates(
    spark, copies
):
    id_pairs = [
        ("S2", "P1"),
        (" S1", None),
        ("S1", " P1"),
        (None, None),
        ("NA", "P2"),
        ("CONTROL_1", "P3"),
        ("S2", ""),
    ]
    readings = [
        {
            "file_path": path,
            "row_no": 10 * n,
            "sample_id": sample,
            "olink_id": protein,
            "npx": str(n),
        }
        for path in ("a", "b", None)
        for n, (sample, protein) in enumerate(id_pairs)
    ]
    readings.append({"file_path": "a", "sample_id": "unnumbered"})
    readings_df = spark.createDataFrame(readings * copies, SCHEMAS["protein_rows"])
    samples_df, proteins_df = build.first_mentions(readings_df)
    assert_same_rows(
        get_protein_study_samples(samples_df), get_protein_study_samples(readings_df)
    )
    assert_same_rows(
        analytes.proteins(readings_df, proteins_df),
        analytes.proteins(readings_df, readings_df),
    )
    assert_same_rows(
        digest_by(samples_df, "file_path", "hash_sum"),
        digest_by(readings_df, "file_path"),
    )
