"""Parse the bytes of a CSV file or XLSX workbook into records of string cells, header first.

Records are parsed lazily, so corrupt data is only detected when the reader reaches it.
"""

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Record = list[str | None]
# The non-empty cells of a sheet row, as (1-based column number, text or shared string index) pairs.
StoredRow = Sequence[tuple[int, str | int]]

# XML element names for sheet rows and shared string items.
ROW, STRING = "row", "si"

# An optional quoted section, then unquoted text, then the field terminator. A bare CR is literal text.
_CSV_FIELD = re.compile(
    r'(?:"((?:[^"]++|"")*+)"|(?!"))((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|\Z)'
)

_COLUMN_LETTERS = re.compile("[A-Z]{0,3}")
# The last column of a sheet is XFD, and shared string indices are 32-bit.
_MAX_COLUMNS, _MAX_STRINGS = 16_384, 1 << 32


class UnreadableFileError(Exception):
    """Raised when a file can't be parsed as a complete table with a header."""


def read_csv_records(content: bytes) -> Iterator[Record]:
    """Yield the records of a UTF-8 CSV file, padded to the header length. Empty fields are ``None``."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise UnreadableFileError("not UTF-8") from error
    width = 0
    for fields in _parse_csv_rows(text):
        width = width or len(fields)
        if len(fields) > width:
            raise UnreadableFileError("a record is longer than the header")
        yield [field or None for field in fields] + [None] * (width - len(fields))
    if not width:
        raise UnreadableFileError("no header")


def _parse_csv_rows(text: str) -> Iterator[list[str]]:
    position = 0
    while position < len(text):
        end = text.find("\n", position)
        line = text[position:] if end < 0 else text[position:end].removesuffix("\r")
        if '"' in line:
            fields, position = _parse_quoted_record(text, position)
            yield fields
            continue
        position = len(text) if end < 0 else end + 1
        if line:
            yield line.split(",")


def _parse_quoted_record(text: str, position: int) -> tuple[list[str], int]:
    fields = []
    while match := _CSV_FIELD.match(text, position):
        quoted, unquoted, terminator = match.groups()
        fields.append(quoted.replace('""', '"') + unquoted if quoted else unquoted)
        position = match.end()
        if terminator != ",":
            return fields, position
    raise UnreadableFileError("unclosed quote")


def read_sheet_records(
    content: bytes | BinaryIO, sheet: str | None = None
) -> Iterator[Record]:
    """Yield the non-empty rows of the named or first sheet, truncated or padded to the header length.

    Cells hold raw values with no number formatting applied, so dates remain serial numbers.
    """
    with open_workbook(content, sheet) as workbook:
        yield from normalize_records(workbook.rows(), list(workbook.strings()))


@dataclass(frozen=True)
class Workbook:
    """An open XLSX archive, with the ``paths`` of one sheet and any shared strings, keyed by XML element name."""

    archive: zipfile.ZipFile
    paths: Mapping[str, str]

    def rows(self) -> Iterator[StoredRow]:
        with self.archive.open(self.paths[ROW]) as part:
            yield from stored_rows(part)

    def strings(self) -> Iterator[str]:
        if STRING in self.paths:
            with self.archive.open(self.paths[STRING]) as part:
                yield from read_shared_strings(part)


@contextmanager
def open_workbook(content: bytes | BinaryIO, sheet: str | None) -> Iterator[Workbook]:
    """Open a workbook at the named or first sheet. Errors inside the block are wrapped by :func:`as_damage`."""
    with as_damage(), zipfile.ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as archive:
        sheet_path, strings_path = _locate_parts(archive, sheet)
        strings_entry = (
            {STRING: strings_path} if strings_path in archive.namelist() else {}
        )
        yield Workbook(archive, {ROW: sheet_path} | strings_entry)


@contextmanager
def as_damage() -> Iterator[None]:
    """Re-raise the various decompressor and parser errors as ``UnreadableFileError``, as all indicate a corrupt file."""
    try:
        yield
    except (MemoryError, UnreadableFileError):
        raise
    except Exception as error:
        raise UnreadableFileError("not a whole workbook") from error


def stored_rows(part: BinaryIO) -> Iterator[StoredRow]:
    """Yield the raw rows from a sheet's XML."""
    column_number = cache(_column_number)
    for row in _iterparse_elements(part, ROW):
        cells, column = [], 0
        for cell in row:
            column = (
                column_number(cell.get("r", "").rstrip(string.digits)) or column + 1
            )
            if (value := _stored_value(cell)) != "":
                cells.append((column, value))
        yield cells


def read_shared_strings(part: BinaryIO) -> Iterator[str]:
    """Iterate over the strings in a shared string table's XML."""
    return map(_string_item, _iterparse_elements(part, STRING))


def normalize_records(
    rows: Iterable[StoredRow], shared: Sequence[str] | Mapping[int, str], width: int = 0
) -> Iterator[Record]:
    """Yield non-empty rows, truncated or padded to ``width``, which defaults to the first such row's width."""
    for row in rows:
        cells = {
            column: text
            for column, value in row
            if (text := shared[value] if isinstance(value, int) else value)
        }
        if cells:
            width = width or max(cells)
            yield list(map(cells.get, range(1, width + 1)))
    if not width:
        raise UnreadableFileError("no header")


def _locate_parts(archive: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    """Resolve the paths of the sheet and the shared strings. File names don't reflect tab order."""
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    part_paths = _read_relationships(archive, workbook_path)
    tabs = [dict(tab.attrib) for tab in _read_elements(archive, workbook_path, "sheet")]
    tab = [tab for tab in tabs if sheet in (None, tab.get("name"))][0]
    relationship_id = [value for name, value in tab.items() if name.endswith("}id")][0]
    return part_paths[relationship_id], part_paths.get(
        "sharedStrings", "xl/sharedStrings.xml"
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    paths = {}
    if rels_path in archive.namelist():
        for relationship in _read_elements(archive, rels_path, "Relationship"):
            path = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/")
            paths[relationship.attrib["Id"]] = paths[
                relationship.get("Type", "").rpartition("/")[2]
            ] = path
    return paths


def _read_elements(archive: zipfile.ZipFile, path: str, name: str) -> Iterator[Element]:
    with archive.open(path) as part:
        yield from _iterparse_elements(part, name)


def _iterparse_elements(part: BinaryIO, name: str) -> Iterator[Element]:
    """Yield the elements with the given local name. Each is cleared when the iterator advances."""
    for _, element in ElementTree.iterparse(part):
        if element.tag.endswith(name) and _local_name(element) == name:
            yield element
            element.clear()


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _stored_value(cell: Element) -> str | int:
    for child in cell:
        name = _local_name(child)
        if name == "is":
            return _string_item(child)
        if name == "v" and child.text:
            return (
                _parse_shared_string_index(child.text)
                if cell.get("t") == "s"
                else child.text
            )
    return ""


def _parse_shared_string_index(text: str) -> int:
    if not 0 <= (index := int(text)) < _MAX_STRINGS:
        raise UnreadableFileError(f"no shared string {index}")
    return index


def _string_item(item: Element) -> str:
    """Return a string item's plain text or concatenated rich-text runs, excluding phonetic hints."""
    fragments = []
    for child in item:
        if _local_name(child) == "t":
            fragments.append(child.text or "")
        elif _local_name(child) == "r":
            fragments.append(_string_item(child))
    return "".join(fragments)


def _column_number(letters: str) -> int:
    """Convert column letters such as ``AB`` to a 1-based column number, or 0 for an empty string."""
    match = _COLUMN_LETTERS.fullmatch(letters)
    number = 0
    for letter in letters if match else "":
        number = number * 26 + ord(letter) - ord("A") + 1
    if not match or number > _MAX_COLUMNS:
        raise UnreadableFileError(f"no sheet has a column {letters}")
    return number
