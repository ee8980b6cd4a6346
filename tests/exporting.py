"""Helpers for serializing synthetic postings as CSV and XLSX uploads."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from xml.sax.saxutils import escape

from payscope.schema import POSTING_COLUMNS

# The namespaces of the Office Open XML format (ECMA-376).
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def uploads(*files: tuple[str, bytes | None]) -> list[dict[str, Any]]:
    """Convert (name, content) pairs to `posting_files` rows, with IDs starting at 1."""
    return [
        {"file_id": file_id, "file_name": name, "file_bytes": content}
        for file_id, (name, content) in enumerate(files, 1)
    ]


def make_csv_export(
    postings: Iterable[Mapping],
    columns: Sequence[str] = POSTING_COLUMNS,
    line_end: str = "\n",
) -> bytes:
    buffer = io.StringIO()
    records = [columns, *([row.get(name) for name in columns] for row in postings)]
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode()


def make_workbook_export(
    postings: Iterable[Mapping], columns: Sequence[str] = POSTING_COLUMNS
) -> bytes:
    """Build a workbook with a shared-string header and inline strings, omitting null cells."""
    header = "".join(f'<c t="s"><v>{index}</v></c>' for index in range(len(columns)))
    rows = [
        "".join(
            _cell_xml(f"{chr(65 + i)}{row_num}", row.get(name))
            for i, name in enumerate(columns)
        )
        for row_num, row in enumerate(postings, 2)
    ]
    return workbook([header, *rows], [f"<t>{name}</t>" for name in columns])


def workbook(rows: Sequence[str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX with rows of cell XML on the first sheet. `sheet1.xml` is the second sheet."""
    sheets = '<sheet name="Jobs" r:id="first"/><sheet name="Notes" r:id="second"/>'
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": _part_xml("workbook", f"<sheets>{sheets}</sheets>"),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            first=("worksheet", "worksheets/jobs.xml"),
            second=("worksheet", "worksheets/sheet1.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/jobs.xml": _sheet_xml(rows),
        "xl/worksheets/sheet1.xml": _sheet_xml([_cell_xml("A1", "notes")]),
        "xl/sharedStrings.xml": _part_xml(
            "sst", "".join(f"<si>{item}</si>" for item in shared_strings)
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _cell_xml(address: str, value: Any) -> str:
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _sheet_xml(rows: Sequence[str]) -> str:
    rows_xml = "".join(f"<row>{row}</row>" for row in rows)
    return _part_xml("worksheet", f"<sheetData>{rows_xml}</sheetData>")


def _part_xml(root: str, content: str) -> str:
    return f'<{root} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</{root}>'


def _relationships_xml(**relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'
    )
