"""Decode uploaded CSV and XLSX files in parallel, each with its own header.

Spark's CSV reader maps columns by position across files, and Spark has no XLSX reader. Executors
therefore parse each file's bytes into records, and all later steps use the DataFrame API.

Each file is parsed once. Rows are streamed as they are read, followed by a trailer record that indicates whether
parsing succeeded. An anti join drops the rows of corrupt files. Large files are split across multiple tasks.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from doordrop.errors import ErrorCode
from doordrop.functions.labels import file_format
from doordrop.functions.sql import Sql, with_columns, case_when, literal, aggregate_by
from doordrop.operators.joins import SaltedJoin
from doordrop.sources import grids, records
from doordrop.sources.csv_ranges import split_csv_ranges, align_ranges_to_records
from doordrop.sources.grids import Grid, read_csv_grid, records_to_grid, read_sheet_grid
from doordrop.sources.records import Record, UnreadableFileError
from doordrop.sources.scratch import materialize, materialize_with_metrics
from doordrop.sources.sheet_ranges import (
    split_workbook,
    should_split_workbook,
    read_resolved_grid,
    resolve_sheet_ranges,
    read_sheet_header,
)

# Pickle the decoders by value so that executors don't need this package installed.
for module in (grids, records, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

RANGE_BYTES_SETTING = "spark.doordrop.fileRangeBytes"
DEFAULT_RANGE_BYTES = 8 << 20

_BYTES_PER_BATCH = 2 << 20
_MAX_TASKS = 100_000
# The ``listing`` value for a CSV range, and the ``file_format`` value for a parsed sheet range.
_LINES, _SHEET_RANGE = "lines", "sheet range"
_FAILED_AFTER_ROWS = "cells IS NULL AND row_count > 0"


@dataclass(frozen=True)
class DecodedFiles:
    """Materialized tables holding each file's trailer record and the row ``cells`` of the readable files."""

    closings: DataFrame
    records: DataFrame

    def files(self) -> DataFrame:
        """Return each file's metadata columns, format, ``headers`` and ``row_count``, or its ``read_error``."""
        read_error = case_when(
            ("file._missing", ErrorCode.FILE_NOT_FOUND),
            ("file.file_format IS NULL", ErrorCode.UNSUPPORTED_FILE),
            ("cells IS NULL", ErrorCode.UNREADABLE_FILE),
        )
        return self.closings.selectExpr(
            "file_id",
            "file.*",
            f"{read_error} AS read_error",
            "cells AS headers",
            "IF(cells IS NULL, NULL, row_count) AS row_count",
        ).drop("_missing")

    def rows(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Return the numbered data rows, as a ``cells`` array or as the ``columns`` they were decoded with."""
        # A caller's predicate may be pushed below the filter that excludes trailers, which can have fewer cells.
        cell_exprs = (
            [f"get(cells, {index}) AS {name}" for index, name in enumerate(columns)]
            if columns
            else ["cells"]
        )
        return self.records.selectExpr("file_id", "row_no", *cell_exprs)

    def other_cells(self, columns: Mapping[str, str]) -> DataFrame:
        """Return each row's ``cells`` for the :func:`unmapped_headers`, skipping files that have none."""
        unmapped_df = self.records.where(f"size(cells) > {len(columns)}")
        return unmapped_df.selectExpr(
            "file_id",
            "row_no",
            f"slice(cells, {len(columns) + 1}, size(cells)) AS cells",
        )


def unmapped_headers(columns: Mapping[str, str]) -> Sql:
    """Build an expression for a file's distinct ``headers`` that aren't mapped in ``columns``, in file order."""
    return f"array_except(array_compact(headers), {literal(list(columns.values()))})"


def decode_files(
    files: DataFrame,
    columns: Mapping[str, str] | None = None,
    sheet: str | None = None,
    with_rows: bool = True,
) -> DecodedFiles:
    """Decode a table of ``file_id``, ``input_ref`` and ``file_bytes`` into scratch tables.

    ``columns`` maps column names to headers. If given, cells are selected by header regardless of position,
    followed by the cells of unmapped headers. ``sheet`` names the worksheet to read
    instead of the first. An unreadable file produces no data rows and doesn't affect other files.
    """
    metadata_columns = ", ".join(
        name for name in files.columns if name not in ("file_id", "file_bytes")
    )
    input_df = files.selectExpr(
        "file_id",
        "0 AS piece",
        f"struct({metadata_columns}, {file_format('input_ref')} AS file_format, file_bytes IS NULL AS _missing) AS file",
        "file_bytes",
    )
    range_bytes = int(
        files.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
    )
    decoder = _FileDecoder(
        tuple(columns.values()) if columns else None, sheet, with_rows, range_bytes
    )
    decoded_df, metrics = materialize_with_metrics(
        decoder.apply(input_df),
        csv_ranges=f"count_if(listing = '{_LINES}')",
        sheet_ranges=f"count_if(listing != '{_LINES}')",
        spoilt=f"count_if({_FAILED_AFTER_ROWS})",
    )
    decoded = DecodedFiles(_select_trailers(decoded_df), _select_data_rows(decoded_df))
    corrupt_count = metrics.spoilt
    if metrics.csv_ranges or metrics.sheet_ranges:
        splits_df = _ranges_to_files(
            decoded_df, metrics.csv_ranges, metrics.sheet_ranges
        )
        decoded, corrupt_count = _merge_decoded_ranges(
            decoded, materialize(replace(decoder, range_bytes=None).apply(splits_df))
        )
    if not corrupt_count:
        return decoded
    corrupt_ids_df = decoded.closings.where(_FAILED_AFTER_ROWS).select("file_id")
    salted_join = SaltedJoin("file_id", decoded.closings, row_count="max(row_count)")
    return replace(
        decoded, records=salted_join(decoded.records, corrupt_ids_df, "row_no", "anti")
    )


def _select_trailers(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("row_count IS NOT NULL").select(
        "file_id", "piece", "file", "cells", "row_count"
    )


def _select_data_rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("row_no IS NOT NULL").select(
        "file_id", "piece", "row_no", "cells"
    )


def _ranges_to_files(
    decoded_df: DataFrame, csv_range_count: int, sheet_range_count: int
) -> DataFrame:
    """Convert the ranges in ``decoded_df`` into small standalone files, roughly one per task."""
    splits_by_format = {}
    if csv_range_count:
        splits_by_format["csv"] = align_ranges_to_records(
            decoded_df.where(f"listing = '{_LINES}'"), min(csv_range_count, _MAX_TASKS)
        )
    if sheet_range_count:
        splits_by_format[_SHEET_RANGE] = resolve_sheet_ranges(
            decoded_df.where(f"listing != '{_LINES}'"),
            min(sheet_range_count, _MAX_TASKS),
        )
    file_dfs = (
        df.selectExpr("*", f"struct({literal(fmt)} AS file_format) AS file")
        for fmt, df in splits_by_format.items()
    )
    return reduce(DataFrame.unionByName, file_dfs)


def _merge_decoded_ranges(
    first_pass: DecodedFiles, decoded_ranges_df: DataFrame
) -> tuple[DecodedFiles, int]:
    """Merge decoded ranges into the files that only had their header read. Also return the corrupt file count."""
    # A sheet's ranges still include its header as the first row overall.
    range_trailers_df = with_columns(
        _select_trailers(decoded_ranges_df),
        header_rows=f"int(file.file_format = '{_SHEET_RANGE}')",
    )
    running_total = "sum(row_count) OVER (PARTITION BY file_id ORDER BY piece)"
    offsets_df = range_trailers_df.selectExpr(
        "file_id", "piece", f"{running_total} - row_count - header_rows AS before"
    )
    rows_df = (
        _select_data_rows(decoded_ranges_df)
        .join(offsets_df, ["file_id", "piece"])
        .where("before + row_no >= 0")
    )
    totals_df = aggregate_by(
        range_trailers_df,
        ["file_id"],
        more_rows="sum(row_count) - max(header_rows)",
        is_damaged="any(cells IS NULL)",
    )
    trailers_df, (corrupt_count,) = materialize_with_metrics(
        first_pass.closings.join(totals_df, "file_id", "left").selectExpr(
            "file_id",
            "file",
            "IF(is_damaged, NULL, cells) AS cells",
            "row_count + ifnull(more_rows, 0) AS row_count",
        ),
        spoilt_count=f"count_if({_FAILED_AFTER_ROWS})",
    )
    renumbered_df = rows_df.selectExpr(
        "file_id", "piece", "before + row_no AS row_no", "cells"
    )
    return (
        DecodedFiles(trailers_df, first_pass.records.union(renumbered_df)),
        corrupt_count,
    )


@dataclass(frozen=True)
class _FileDecoder:
    """Decodes files into three record types: data rows, trailers and ranges.

    A data row has a ``row_no``. A trailer has the ``row_count`` emitted so far, plus the header in ``cells`` if
    parsing succeeded. A file larger than ``range_bytes`` is emitted as ranges, which have ``content``.
    """

    headers: Sequence[str] | None
    sheet: str | None
    with_rows: bool
    range_bytes: int | None

    def apply(self, files: DataFrame) -> DataFrame:
        metadata_type = to_arrow_type(files.schema["file"].dataType)
        schema = pa.schema(
            {
                "file_id": pa.int64(),
                "piece": pa.int32(),
                "file": pa.struct(
                    [field.with_nullable(True) for field in metadata_type]
                ),
                "row_count": pa.int64(),
                "row_no": pa.int64(),
                "cells": pa.list_(pa.string()),
                "listing": pa.string(),
                "heading": pa.binary(),
                "content": pa.binary(),
            }
        )
        return files.mapInArrow(
            lambda batches: _coalesce_batches(
                decoded for batch in batches for decoded in self._lines(batch, schema)
            ),
            from_arrow_schema(schema, prefer_timestamp_ntz=True),
        )

    def _lines(
        self, batch: pa.RecordBatch, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for row, content in zip(
            batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
        ):
            for decoded_columns in self._decode(row["file"], content.as_buffer()):
                num_rows = len(next(iter(decoded_columns.values())))
                columns = {
                    "file_id": [row["file_id"]] * num_rows,
                    "piece": [row["piece"]] * num_rows,
                } | decoded_columns
                arrays = [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in schema
                ]
                yield pa.record_batch(arrays, schema=schema)

    def _decode(self, metadata: dict, content: pa.Buffer | None) -> Iterator[dict]:
        fmt = metadata["file_format"]
        header = None
        row_count = 0
        if content is not None and fmt:
            with suppress(UnreadableFileError):
                grid, header_bytes, ranges = self._open(fmt, content)
                for range_no, (range_type, range_content) in enumerate(ranges, start=1):
                    yield {
                        "piece": [range_no],
                        "listing": [range_type],
                        "heading": [header_bytes],
                        "content": [range_content],
                    }
                for cells in grid.rows(
                    _places(grid.header, self.headers) if self.with_rows else [None]
                ):
                    if self.with_rows:
                        yield {
                            "row_no": range(row_count, row_count + len(cells)),
                            "cells": cells,
                        }
                    row_count += len(cells)
                header = grid.header
        yield {"file": [metadata], "row_count": [row_count], "cells": [header]}

    def _open(
        self, fmt: str, content: pa.Buffer
    ) -> tuple[Grid, bytes | None, Iterable[tuple[str, bytes]]]:
        """Open a file as a grid. For a large file, return a header-only grid, header bytes and ranges for other tasks."""
        if fmt == _SHEET_RANGE:
            return read_resolved_grid(bytes(content)), None, ()
        if fmt == "csv":
            if not self.range_bytes or len(content) <= self.range_bytes:
                return read_csv_grid(bytes(content)), None, ()
            header_bytes, ranges = split_csv_ranges(content, self.range_bytes) or (
                b"",
                (),
            )
            return (
                read_csv_grid(header_bytes),
                header_bytes,
                ((_LINES, bytes(lines)) for lines in ranges),
            )
        workbook_args = (pa.BufferReader(content), self.sheet)
        if not should_split_workbook(*workbook_args, self.range_bytes):
            return read_sheet_grid(*workbook_args), None, ()
        header = read_sheet_header(*workbook_args)
        return (
            records_to_grid(iter([header])),
            json.dumps(header).encode(),
            split_workbook(*workbook_args, self.range_bytes),
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _places(
    header: Record, requested_headers: Sequence[str] | None
) -> Sequence[int | None]:
    """Return the column indices of ``requested_headers``, then the rest. Duplicate headers use the first occurrence."""
    if requested_headers is None:
        return range(len(header))
    index_by_header = {
        name: index
        for index, name in reversed(list(enumerate(header)))
        if name is not None
    }
    return [
        *(index_by_header.pop(name, None) for name in requested_headers),
        *sorted(index_by_header.values()),
    ]
