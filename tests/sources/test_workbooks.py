"""Tests for parsing the cell representations that spreadsheet programs write. All workbooks are synthetic."""

from __future__ import annotations

import io
import zipfile

from biotarn.sources.tables import SCHEMAS
from biotarn.sources.workbooks import parse_workbooks
from tests.support.tables import collect_records
from tests.support.xlsx import build_workbook


def _parse_rows_xml(spark, rows_xml):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(build_workbook({"Sheet": {}}))
    ) as template, zipfile.ZipFile(buffer, "w") as output:
        for name in template.namelist():
            output.writestr(
                name,
                template.read(name)
                .decode()
                .replace("<sheetData>", "<sheetData>" + rows_xml),
            )
    return collect_records(
        parse_workbooks(
            spark.createDataFrame(
                [("a.xlsx", buffer.getvalue())], SCHEMAS["workbook_files"]
            )
        )
    )


def test_parses_rich_text_formulas_escapes_and_cells_without_references(spark):
    expected_by_xml = {
        '<c t="inlineStr"><is><r><t>rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh></is></c>': "rich text",
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>': "a\rb_x000D_",
        '<c t="str"><f>A1</f><v>computed</v></c>': "computed",
        "<c><v>1.10E-2</v></c>": "1.10E-2",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c s="3"/>': None,
    }
    first, second = _parse_rows_xml(
        spark, f'<row r="4"/><row>{"".join(expected_by_xml)}</row>'
    )
    assert (first["cells"], second["row_no"], second["cells"]) == (
        [],
        5,
        list(expected_by_xml.values()),
    )


def test_parse_error_late_in_workbook_discards_earlier_rows(spark):
    (record,) = _parse_rows_xml(spark, "<row><c><v>1</v></c></row>" * 5000 + "<row><c>")
    assert record["cells"] is None and record["error"].startswith("ParseError")
