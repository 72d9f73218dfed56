"""Read an uploaded file as a header and blocks of data rows, with a bounded number of cells per block."""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv

from doordrop.sources.records import Record, read_csv_records, read_sheet_records

_CELLS_PER_BLOCK = 250_000
_END_SENTINEL = "end"


@dataclass(frozen=True)
class Grid:
    """A file's header and a stream of data blocks. Each block is a flat array of cells in row-major order.

    Blocks can be consumed only once. ``UnreadableFileError`` is raised when the reader reaches corrupt data.
    """

    header: Record
    blocks: Iterator[pa.StringArray]

    def rows(self, column_indices: Sequence[int | None]) -> Iterator[pa.ListArray]:
        """Yield each block's rows, projected to ``column_indices``. An index of ``None`` produces null."""
        indices = np.array([-1 if index is None else index for index in column_indices])
        for block in self.blocks:
            row_offsets = np.arange(0, len(block), len(self.header))
            cells = block.take(
                pa.array(
                    np.add.outer(row_offsets, indices).ravel(),
                    mask=np.tile(indices < 0, len(row_offsets)),
                )
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(row_offsets) + 1, dtype=np.int32) * len(indices), cells
            )


def read_csv_grid(content: bytes) -> Grid:
    """Read a CSV file, using Arrow's parser when its behavior matches :func:`read_csv_records`."""
    return _try_read_arrow_csv(content) or records_to_grid(read_csv_records(content))


def read_sheet_grid(content: bytes | BinaryIO, sheet: str | None = None) -> Grid:
    """Read the named sheet of a workbook, or the first sheet by default."""
    return records_to_grid(read_sheet_records(content, sheet))


def _rows_per_block(header: Record) -> int:
    return max(_CELLS_PER_BLOCK // max(len(header), 50), 1)


def records_to_grid(records: Iterator[Record]) -> Grid:
    """Build a grid from equal-length records, using the first as the header."""
    header = next(records)
    blocks = batched(records, _rows_per_block(header))
    return Grid(
        header, (pa.array(block, pa.list_(pa.string())).flatten() for block in blocks)
    )


def _try_read_arrow_csv(content: bytes) -> Grid | None:
    """Parse a CSV file with Arrow. Return ``None`` if it has a bare CR, ragged rows or an unclosed quote."""
    if content.count(b"\r") != content.count(b"\r\n"):
        return None
    header = next(read_csv_records(content))
    column_names = [str(index) for index in range(len(header))]
    # Arrow implicitly closes an open quote at EOF. Detect this with a sentinel record, which the quote would consume.
    content_with_sentinel = (
        content + b"\n" + ",".join([_END_SENTINEL] * len(header)).encode()
    )
    try:
        table = csv.read_csv(
            io.BytesIO(content_with_sentinel),
            csv.ReadOptions(column_names=column_names, use_threads=False),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
    except pa.ArrowInvalid:
        return None
    if table.columns[-1][-1].as_py() != _END_SENTINEL:
        return None
    data_rows = table.slice(1, len(table) - 2)
    return Grid(
        header, map(_flatten_row_major, data_rows.to_batches(_rows_per_block(header)))
    )


def _flatten_row_major(batch: pa.RecordBatch) -> pa.StringArray:
    indices = (
        np.arange(batch.num_rows * batch.num_columns)
        .reshape(batch.num_columns, batch.num_rows)
        .T.ravel()
    )
    return pa.concat_arrays(batch.columns).take(indices)
