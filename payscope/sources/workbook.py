"""Parse cell text from an .xlsx workbook's first sheet. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")


def sheet_records(content: bytes) -> Iterator[list[str | None]]:
    """Yield the header and then every non-empty row, with None for missing cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        for row_index, row in enumerate(_iter_elements(archive, sheet_part, "row")):
            cells, column_index = {}, -1
            for cell in row.iterfind("{*}c"):
                column_index = _column_index(cell.get("r", ""), column_index + 1)
                value = _read_cell_value(cell, shared_strings)
                if value is not None:
                    cells[column_index] = value
            if cells or row_index == 0:
                yield [cells.get(index) for index in range(max(cells, default=-1) + 1)]


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Locate the first sheet and the shared strings. Part names do not indicate sheet order."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {
        name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
    }
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    suffix = "}" + tag
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _column_index(cell_ref: str, default: int) -> int:
    letters = _COLUMN_LETTERS.match(cell_ref)
    if not letters:
        return default
    column_number = 0
    for letter in letters.group():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _read_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        inline_string = cell.find(namespace + "is")
        return None if inline_string is None else _extract_text(inline_string)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return str(raw_value in ("1", "true"))
    return "" if cell_type == "e" else raw_value


def _extract_text(element: Element) -> str:
    """Concatenate a string element's plain and rich text runs, skipping phonetic hints."""
    runs = []
    for child in element:
        if child.tag.endswith("}t"):
            runs.append(child.text or "")
        elif child.tag.endswith("}r"):
            runs.append(child.findtext("{*}t", ""))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), "".join(runs))
