"""Parse the lake's manually maintained config files into manifest, member and mapping rule tables.

Files ending in ``.json`` are mapping templates; all others are YAML settings. Each file is parsed
independently. A value of the wrong type, such as a list where a name is expected, is treated as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotarn.functions.cells import quoted_col, bind_once, parse_integer
from biotarn.functions.paths import file_name
from biotarn.model.manifest import REGISTER
from biotarn.operators.columns import union_by_name, with_columns_once
from biotarn.runtime.scratch import materialize
from biotarn.sources.meta_files import SCALAR_PREFIX, parse_settings_files

_RECORD_COLUMNS = """
    file_path record project dataset item_no data_type file_name draw_salt set_name vip_age add_freeze_thaw
    kind index_file index_id mapping_template meta_file individual match_type path_regex field_type""".split()


def _parse_text(value: Column | str) -> Column:
    return F.when(
        quoted_col(value).startswith(SCALAR_PREFIX),
        F.substr(quoted_col(value), F.lit(2)),
    )


def _parse_map(value: Column | str) -> Column:
    return F.when(
        quoted_col(value).startswith("{"),
        F.from_json(quoted_col(value), "map<string, string>"),
    )


def _parse_list(value: Column) -> Column:
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def _explode_with_position(df: DataFrame, items: Column, *keep_cols: str) -> DataFrame:
    """Explode ``items`` into one row per ``item``, including nulls, with a 1-based ``item_no``."""
    exploded = df.select(*keep_cols, F.posexplode(items).alias("item_no", "item"))
    return exploded.withColumn("item_no", (F.col("item_no") + 1).cast("bigint"))


def _parse_sample_set(entry: Column) -> Column:
    def build_struct(config: Column) -> Column:
        cycles = parse_integer(_parse_text(config["add_freeze_thaw"])).alias(
            "add_freeze_thaw"
        )
        return F.struct(
            entry["key"].alias("set_name"),
            _parse_text(config["vip_age"]).alias("vip_age"),
            cycles,
        )

    return bind_once(_parse_map(entry["value"]), build_struct)


def _parse_target(entry: Column) -> Column:
    """Parse a target: ``index_health_vardict`` has kind ``vardict`` and source ``meta_vardict_health_template``."""
    name = entry["key"]
    meta_key = F.when(
        name.isin("index_dataset", "index_vardict"), F.substr(name, F.lit(7))
    ).when(
        name.rlike(r"(?s)^index_.*_vardict\z"),
        F.regexp_replace(name, r"(?s)^index_(.*)_vardict\z", "vardict_$1"),
    )

    def build_struct(config: Column) -> Column:
        return F.struct(
            F.when(name.endswith("vardict"), "vardict")
            .otherwise(F.regexp_replace(name, "^index_", ""))
            .alias("kind"),
            _parse_text(config["index_file"]).alias("index_file"),
            _parse_text(config["index_id"]).alias("index_id"),
            file_name(_parse_text(config["index_mapping_template"])).alias(
                "mapping_template"
            ),
            _parse_text(
                F.col("block")[F.concat(F.lit("meta_"), meta_key, F.lit("_template"))]
            ).alias("meta_file"),
        )

    return bind_once(_parse_map(entry["value"]), build_struct)


class Settings:
    """Settings parsed from ``(file_path, file_text)`` rows. Every output row includes its source ``file_path``."""

    def __init__(self, files: DataFrame):
        self._files = materialize(parse_settings_files(files))

    def unreadable(self) -> DataFrame:
        """Return the files that do not parse to a non-empty map, each with its ``error``."""
        return self._files.filter(F.col("body").isNull()).drop("body")

    def manifest(self) -> DataFrame:
        """Return one row per dataset. A project with neither ``datasets`` nor ``individuals`` is a register."""
        block, projects = F.col("block"), self._projects()
        assays = projects.select(
            "file_path",
            "project",
            F.explode(_parse_map(block["datasets"])).alias("dataset", "block"),
        )
        assays = with_columns_once(
            assays.filter(block.startswith("{")), block=_parse_map("block")
        )
        registers = projects.filter(
            ~F.arrays_overlap(F.map_keys(block), F.lit(["datasets", "individuals"]))
        )
        return assays.unionByName(registers, allowMissingColumns=True).select(
            "file_path",
            "project",
            "dataset",
            F.when(F.col("dataset").isNull(), REGISTER)
            .otherwise(_parse_text(block["data_type"]))
            .alias("data_type"),
            _parse_text(block["filename"]).alias("file_name"),
            parse_integer(_parse_text(block["seed"])).alias("draw_salt"),
            F.transform(
                F.map_entries(_parse_map(block["samplesets"])), _parse_sample_set
            ).alias("sample_sets"),
            F.transform(
                F.map_entries(_parse_map(block["es_indices"])), _parse_target
            ).alias("targets"),
        )

    def members(self) -> DataFrame:
        """Return each project's ``individuals``, numbered in list order. A scalar is treated as a one-element list."""
        individuals = F.col("block")["individuals"]
        items = F.coalesce(
            _parse_list(individuals),
            F.when(_parse_text(individuals).isNotNull(), F.array(individuals)),
        )
        return _explode_with_position(
            self._projects(), items, "file_path", "project"
        ).select(
            "file_path",
            "project",
            F.col("item_no").alias("member_no"),
            parse_integer(_parse_text("item"), "bigint").alias("individual"),
        )

    def rules(self, wildcards: bool = False) -> DataFrame:
        """Return each template's ``dynamic_templates`` as ordered mapping rules.

        By default, ``path_match`` is a regex. With ``wildcards``, it follows search server semantics: it
        is a regex only if ``match_pattern`` is ``regex``; otherwise ``*`` is the only special character.
        """
        templates = self._files.filter(F.col("file_path").endswith(".json"))
        exploded = _explode_with_position(
            templates, _parse_list(_parse_map("body")["dynamic_templates"]), "file_path"
        )
        rule = F.col("rule")
        path_pattern = _parse_text(F.col("rule")["path_match"])
        if wildcards:
            wildcard_regex = F.replace(
                F.regexp_replace(path_pattern, r"[^*\p{L}\p{N}_]", r"\\$0"),
                F.lit("*"),
                F.lit(".*"),
            )
            path_pattern = F.when(
                _parse_text(rule["match_pattern"]) == "regex", path_pattern
            ).otherwise(wildcard_regex)
        return with_columns_once(
            exploded, rule=_parse_map(F.get(F.map_values(_parse_map("item")), 0))
        ).select(
            "file_path",
            file_name("file_path").alias("mapping_template"),
            F.col("item_no").cast("int").alias("rule_no"),
            _parse_text(rule["match_mapping_type"]).alias("match_type"),
            path_pattern.alias("path_regex"),
            _parse_text(_parse_map(rule["mapping"])["type"]).alias("field_type"),
        )

    def _projects(self) -> DataFrame:
        files = self._files.filter(~F.col("file_path").endswith(".json"))
        blocks = files.select(
            "file_path", F.explode(_parse_map("body")).alias("project", "block")
        )
        return with_columns_once(
            blocks.filter("project != 'settings' AND startswith(block, '{')"),
            block=_parse_map("block"),
        )


def as_records(
    manifest: DataFrame, members: DataFrame, rules: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Flatten and union the :class:`Settings` tables, with each row's type in the ``record`` column."""
    key_cols = "file_path", "project", "dataset"
    records_by_type = {
        "dataset": manifest.drop("sample_sets", "targets"),
        "sample_set": _explode_with_position(
            manifest, F.col("sample_sets"), *key_cols
        ).select(*key_cols, "item_no", "item.*"),
        "target": _explode_with_position(manifest, F.col("targets"), *key_cols).select(
            *key_cols, "item_no", "item.*"
        ),
        "member": members.withColumnRenamed("member_no", "item_no"),
        "rule": rules.withColumnRenamed("rule_no", "item_no"),
        "unreadable": unreadable.select("file_path"),
    }
    labelled = [
        df.withColumn("record", F.lit(record_type))
        for record_type, df in records_by_type.items()
    ]
    return union_by_name(labelled).select(*_RECORD_COLUMNS)
