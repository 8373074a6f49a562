"""Minimal XLSX writer for building test workbooks."""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'

Sheets = dict[str, dict[int, list[str | None]]]


def _to_column_letters(column_no: int) -> str:
    return (
        _to_column_letters((column_no - 1) // 26) + chr(ord("A") + (column_no - 1) % 26)
        if column_no
        else ""
    )


def _make_text_element(value: str) -> str:
    return '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"


def build_workbook(sheets: Sheets, inline: bool = False) -> bytes:
    """Build a workbook from sheets mapping row numbers to cells. Nulls are skipped; numeric strings become numbers."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: str) -> str:
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{_make_text_element(value)}</is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_no: int, cells: list[str | None]) -> str:
        cell_elements = [
            render_cell(f"{_to_column_letters(i)}{row_no}", value)
            for i, value in enumerate(cells, 1)
            if value is not None
        ]
        return f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    # Number the sheet files in reverse so readers must resolve them through the workbook relationships.
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships {_PACKAGE_XMLNS}>{relationships_xml}</Relationships>",
    }
    for name, rows in sheets.items():
        rows_xml = "".join(render_row(row_no, cells) for row_no, cells in rows.items())
        worksheet_xml = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = worksheet_xml
    if shared_strings:
        strings_xml = "".join(
            f"<si>{_make_text_element(text)}</si>" for text in shared_strings
        )
        parts["xl/sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
