"""Helpers for building minimal XLSX workbooks from raw XML."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows to worksheet XML, storing strings inline and omitting None cells."""

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        "<row>"
        + "".join(
            build_cell_xml(f"{col}{row_no}", value)
            for col, value in zip(ascii_uppercase, row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def build_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from named sheets. Parts are numbered in reverse to simulate reordered sheets."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="r{number}"/>'
        for name, number in part_numbers.items()
    )
    relationships = "".join(
        f'<Relationship Id="r{number}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/{number}.xml"/>'
        for number in part_numbers.values()
    )
    relationships += f'<Relationship Id="text" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{sheet_elements}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for name, rows_xml in sheets.items():
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/{part_numbers[name]}.xml", sheet_xml)
    return buffer.getvalue()
