"""Parse a large workbook in parallel without loading all its rows or shared strings into one task.

A sheet is a single compressed stream, so one task has to decompress it. That task parses only the header, then
splits the sheet and shared strings XML at element boundaries into ranges, each a small standalone document.
Other tasks parse the ranges in parallel, and a join gives each row range only the shared strings it references.
"""

import io
import json
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from doordrop.functions.sql import aggregate_by
from doordrop.sources import grids, records
from doordrop.sources.grids import Grid, records_to_grid
from doordrop.sources.records import (
    STRING,
    Record,
    UnreadableFileError,
    as_damage,
    normalize_records,
    open_workbook,
    read_shared_strings,
    stored_rows,
)
from doordrop.sources.scratch import materialize

# Pickle the parsers by value so executors don't need this package installed.
for module in (grids, records, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

# Comments, CDATA sections and processing instructions, where tags are plain text. The last may be unterminated.
_NOT_MARKUP = re.compile(
    rb"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z)|\?.*?(?:\?>|\Z))", re.DOTALL
)
_TAG = re.compile(rb"""<(/?)([^\s/>!]++)(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")

_PARSED_RANGE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "piece": pa.int32(),
        "heading": pa.binary(),
        "stored_rows": pa.string(),
        "string_nos": pa.list_(pa.int64()),
        "strings": pa.list_(pa.string()),
    }
)


class _XmlEnvelope(NamedTuple):
    """The XML preceding the first ``element`` in a workbook part, and the tag names of its ``ancestors``."""

    opening: bytes
    element: bytes
    ancestors: list[bytes]

    def around(self, elements: bytes) -> bytes:
        return b"".join(
            [
                self.opening,
                elements,
                *(b"</%b>" % name for name in reversed(self.ancestors)),
            ]
        )

    def last_end(self, body: bytes) -> int:
        """Return the end offset of the last complete element, or 0. ``body`` must start at an element boundary."""
        elements_xml = _mask_non_markup(body).partition(b"</" + self.ancestors[-1])[0]
        match = re.match(
            rb".*</%b\s*>" % re.escape(self.element), elements_xml, re.DOTALL
        )
        return match.end() if match else 0


class _LazySharedStrings(dict):
    """Shared strings by index, loaded lazily up to the highest index requested."""

    def __init__(self, strings: Iterable[str]):
        super().__init__()
        self._unread = enumerate(strings)

    def __missing__(self, number: int) -> str:
        self.update(islice(self._unread, number + 1 - len(self)))
        if number not in self:
            raise UnreadableFileError(f"no shared string {number}")
        return self[number]


def should_split_workbook(
    content: BinaryIO, sheet: str | None, threshold_bytes: int
) -> bool:
    """Return whether the uncompressed sheet and shared strings exceed ``threshold_bytes`` and can be split.

    UTF-16 is not splittable and is read as a stream instead.
    """
    with open_workbook(content, sheet) as workbook:

        def is_utf16(path: str) -> bool:
            with workbook.archive.open(path) as part:
                return 0 in part.read(4)

        paths = workbook.paths.values()
        return sum(
            workbook.archive.getinfo(path).file_size for path in paths
        ) > threshold_bytes and not any(map(is_utf16, paths))


def read_sheet_header(content: BinaryIO, sheet: str | None) -> Record:
    """Return the first non-empty row without reading the rest of the sheet."""
    with open_workbook(content, sheet) as workbook:
        return next(
            normalize_records(workbook.rows(), _LazySharedStrings(workbook.strings()))
        )


def split_workbook(
    content: BinaryIO, sheet: str | None, range_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(element name, compressed XML)`` for each range of the sheet and the shared strings."""
    with open_workbook(content, sheet) as workbook:
        for element, path in workbook.paths.items():
            with workbook.archive.open(path) as part:
                yield from (
                    (element, zlib.compress(xml, 1))
                    for xml in split_xml_part(part, element, range_bytes)
                )


def split_xml_part(part: BinaryIO, element: str, range_bytes: int) -> Iterator[bytes]:
    """Split an XML part at ``element`` boundaries into documents of about ``range_bytes`` each.

    If the part is malformed, one of the documents is malformed too.
    """
    buffer, envelope = b"", None
    while block := part.read(range_bytes):
        buffer += block
        if envelope is None and (envelope := _find_envelope(buffer, element.encode())):
            buffer = buffer[len(envelope.opening) :]
        if envelope and (end := envelope.last_end(buffer)):
            yield envelope.around(buffer[:end])
            buffer = buffer[end:]
    yield envelope.opening + buffer if envelope else buffer


def _find_envelope(xml_prefix: bytes, element: bytes) -> _XmlEnvelope | None:
    ancestors = []
    for tag in _TAG.finditer(_mask_non_markup(xml_prefix)):
        closing_slash, name = tag.groups()
        if closing_slash:
            del ancestors[-1:]
        elif ancestors and name.rpartition(b":")[2] == element:
            return _XmlEnvelope(xml_prefix[: tag.start()], name, ancestors)
        elif not tag[0].endswith(b"/>"):
            ancestors.append(name)
    return None


def _mask_non_markup(xml: bytes) -> bytes:
    if b"<!" not in xml and b"<?" not in xml:
        return xml
    return _NOT_MARKUP.sub(lambda match: b" " * len(match[0]), xml)


def resolve_sheet_ranges(ranges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Parse the ``content`` of each range, keyed by ``file_id`` and ``piece``, and resolve its shared strings.

    ``listing`` holds the range's element name and ``heading`` holds the header as JSON. The output column
    ``file_bytes`` is the input to :func:`read_resolved_grid`, and is null for a corrupt row or string range.
    String references are deduplicated per range, so a value repeated down a whole column doesn't skew the join.
    """
    range_key = ["file_id", "piece"]
    partitioned_df = ranges_df.select(
        *range_key, "listing", "heading", "content"
    ).repartition(num_partitions, *range_key)
    parsed_df = materialize(
        partitioned_df.mapInArrow(
            _parse_range_batches, from_arrow_schema(_PARSED_RANGE_SCHEMA)
        )
    )

    string_ranges_df = parsed_df.where("strings IS NOT NULL")
    offsets_df = string_ranges_df.selectExpr(
        *range_key, "size(strings) AS count"
    ).selectExpr(
        *range_key,
        "sum(count) OVER (PARTITION BY file_id ORDER BY piece) - count AS before",
    )
    strings_df = (
        string_ranges_df.join(offsets_df, range_key)
        .selectExpr("file_id", "before", "posexplode(strings) AS (at, text)")
        .selectExpr("file_id", "before + at AS string_no", "text")
    )
    referenced_df = parsed_df.selectExpr(
        *range_key, "explode(string_nos) AS string_no"
    ).join(strings_df, ["file_id", "string_no"])
    lookup_df = aggregate_by(
        referenced_df,
        range_key,
        shared="to_json(collect_list(struct(string_no, text)))",
    )
    document_expr = (
        "concat('[', string(heading), ',', ifnull(shared, '[]'), ',', stored_rows, ']')"
    )
    row_ranges_df = parsed_df.where("strings IS NULL").repartition(
        num_partitions, *range_key
    )
    return row_ranges_df.join(lookup_df, range_key, "left").selectExpr(
        *range_key, f"binary({document_expr}) AS file_bytes"
    )


def read_resolved_grid(document: bytes) -> Grid:
    """Parse one range from :func:`resolve_sheet_ranges` into a grid, as if it were a standalone file."""
    header, strings, rows = json.loads(document)

    def iter_normalized_records() -> Iterator[Record]:
        with as_damage():
            yield from normalize_records(
                rows,
                {entry["string_no"]: entry["text"] for entry in strings},
                len(header),
            )

    return records_to_grid(chain([header], iter_normalized_records()))


def _parse_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for xml_range in (row for batch in batches for row in batch.to_pylist()):
        xml = io.BytesIO(zlib.decompress(xml_range["content"]))
        with suppress(UnreadableFileError), as_damage():
            if xml_range["listing"] == STRING:
                xml_range["strings"] = list(read_shared_strings(xml))
            else:
                rows = list(filter(None, stored_rows(xml)))
                xml_range["string_nos"] = list(
                    {
                        value
                        for row in rows
                        for _, value in row
                        if isinstance(value, int)
                    }
                )
                xml_range["stored_rows"] = json.dumps(rows, separators=(",", ":"))
        yield pa.RecordBatch.from_pylist([xml_range], _PARSED_RANGE_SCHEMA)
