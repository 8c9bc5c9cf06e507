"""Extract named columns from one ``.xlsx`` sheet as text. Spark has no reader for the format.

This module only decodes the file; cell values are validated downstream with Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions raised by zipfile, zlib and the XML parser on corrupt or non-xlsx input.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)


class Cell(NamedTuple):
    """A cell's stored value as text, and whether it is stored as a number."""

    text: str | None = None
    numeric: bool = False


class Sheet(NamedTuple):
    """A parsed sheet. ``status`` is ``ok``, ``unreadable``, ``no_sheet`` or ``bad_header``; only ``ok`` has rows."""

    status: str
    base_year: int = 1900
    rows: Sequence[tuple[int, list[Cell]]] = ()


def read_sheet(content: bytes | None, sheet_name: str, headers: Sequence[str]) -> Sheet:
    """Read the row numbers and cells of the ``headers`` columns, skipping rows where all of them are blank.

    Row 1 must contain each header exactly once, after trimming and lowercasing.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return _read_archive(archive, sheet_name, headers)
    except _CORRUPT_FILE_ERRORS:
        return Sheet("unreadable")


def _read_archive(
    archive: zipfile.ZipFile, sheet_name: str, headers: Sequence[str]
) -> Sheet:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    sheet_entry = next(
        (
            sheet
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            if sheet.get("name") == sheet_name
        ),
        None,
    )
    if sheet_entry is None:
        return Sheet("no_sheet")

    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]
    rel_id = {_local_name(name): value for name, value in sheet_entry.attrib.items()}[
        "id"
    ]

    columns, rows = [], []
    for row_no, cells in _iter_rows(archive, parts[rel_id], shared_strings):
        if row_no == 1:
            header_row = {
                column: (cell.text or "").strip().lower()
                for column, cell in cells.items()
            }
            header_matches = [
                [column for column, name in header_row.items() if name == header]
                for header in headers
            ]
            columns = (
                [matches[0] for matches in header_matches]
                if all(len(matches) == 1 for matches in header_matches)
                else []
            )
        elif any(cells[column].text for column in columns if column in cells):
            rows.append((row_no, [cells.get(column, Cell()) for column in columns]))
    if not columns:
        return Sheet("bad_header")
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    return Sheet("ok", 1904 if uses_1904_epoch else 1900, rows)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths a part references, keyed by both relationship ID and relationship type."""
    directory, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row number with its cells, keyed by column number.

    Rows and cells may be sparse. A missing ``r`` attribute implies the next position.
    """
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        cells, column = {}, 0
        for cell in row:
            column = (
                _column_number(cell.attrib["r"]) if "r" in cell.attrib else column + 1
            )
            cells[column] = _parse_cell(cell, shared_strings)
        yield row_no, cells


def _parse_cell(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    children = {_local_name(child.tag): child for child in cell}
    if "is" in children:
        return Cell(_extract_text(children["is"]))
    value = children["v"].text if "v" in children else None
    if value is None:
        return Cell()
    if cell_type == "s":
        return Cell(shared_strings[int(value)])
    if cell_type == "b":
        return Cell("TRUE" if value == "1" else "FALSE")
    if cell_type == "d":
        return Cell(value.partition("T")[0])
    return Cell(value, numeric=cell_type == "n")


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if _local_name(child.tag) == "r" else [child])
    )
    return "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements with the given local name, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
