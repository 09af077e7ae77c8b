"""Read cell values from the first sheet of an .xlsx file, since Spark has no built-in reader."""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# A row's non-blank cells, keyed by column number. Values are trimmed strings or numbers.
Cells = dict[int, str | Decimal]

# Exceptions raised when the zip or XML content is corrupt or a workbook part is missing.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_ROWS = 1_048_576
_READ_CHUNK_BYTES = 64 * 1024
_NUMBER_PATTERN = re.compile(
    r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,3})?\s*", re.ASCII
)
# XLSX escapes control characters as _xHHHH_, along with underscores that would look like an escape.
_ESCAPE_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class UnreadableWorkbookError(Exception):
    """Raised when the content is corrupt or is not an .xlsx workbook."""


def read_first_sheet(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Lazily yield ``(row_number, cells)`` for each non-blank row of the first sheet.

    Raises ``UnreadableWorkbookError`` when parsing reaches corrupt content, which may happen after
    the last row has been yielded.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (workbook_part,) = _resolve_relationships(
                archive, "", "officeDocument"
            ).values()
            first_sheet = ElementTree.XML(archive.read(workbook_part)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            (rel_id,) = (
                value for name, value in first_sheet.items() if name.endswith("}id")
            )
            shared_strings = [
                _unescape_and_trim(_extract_text(item))
                for part in _resolve_relationships(
                    archive, workbook_part, "sharedStrings"
                ).values()
                for item in _iter_children(archive, part, "{*}sst")
            ]
            sheet_part = _resolve_relationships(archive, workbook_part, "sheet")[rel_id]
            yield from _parse_rows(
                _iter_children(archive, sheet_part, "*/{*}sheetData"), shared_strings
            )
    except _CORRUPTION_ERRORS as exc:
        raise UnreadableWorkbookError(str(exc)) from exc


def _resolve_relationships(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Map relationship IDs to archive paths for the ``rel_type`` relationships of ``part``."""
    directory, filename = posixpath.split(part)
    relationships = ElementTree.XML(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    return {
        rel["Id"]: posixpath.normpath(posixpath.join(directory, rel["Target"])).lstrip(
            "/"
        )
        for rel in (element.attrib for element in relationships)
        if rel["Type"].endswith(rel_type)
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, xpath: str
) -> Iterator[Element]:
    """Stream the children of the element at ``xpath``, discarding parsed ones to limit memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(xpath):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{xpath}/*")


def _extract_text(element: Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic annotations."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _extract_text(child)
        for child in element
        if not child.tag.endswith("}rPh")
    )


def _parse_rows(
    rows: Iterator[Element], shared_strings: list[str | None]
) -> Iterator[tuple[int, Cells]]:
    """Parse non-blank rows. A row or cell without an address follows the previous one."""
    row_number, seen = 0, bytearray(_MAX_ROWS + 1)
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        if not 1 <= row_number <= _MAX_ROWS or seen[row_number]:
            raise ValueError(f"Row {row_number} is outside the sheet or given twice.")
        seen[row_number] = True
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        for cell in row.findall(f"{namespace}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if (
                value := _parse_cell_value(
                    cell, cell.findtext(value_tag), shared_strings
                )
            ) is not None:
                cells[column_number] = value
        if cells:
            yield row_number, cells


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number


def _parse_cell_value(
    cell: Element, raw_value: str | None, shared_strings: list[str | None]
) -> str | Decimal | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _unescape_and_trim(_extract_text(cell))
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n" and _NUMBER_PATTERN.fullmatch(raw_value):
        return Decimal(raw_value)
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _unescape_and_trim(raw_value)


def _unescape_and_trim(text: str) -> str | None:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text).strip(" ")
        or None
    )
