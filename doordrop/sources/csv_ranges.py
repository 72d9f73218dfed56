"""Split a large CSV file on record boundaries without a sequential scan.

A newline inside quotes doesn't end a record, and the quote state at any offset depends on all preceding
bytes. The file is therefore split at arbitrary newlines, and tasks scan the ranges in parallel for both possible
starting states. Folding the results (two bits per range) in order gives each range's actual state. If a range
starts inside quotes, its leading bytes are reassigned to the preceding split.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Buffer, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from doordrop.functions.sql import with_columns, struct, aggregate_by

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a quoted field only at the start of the field. Elsewhere it is a literal character.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_QUOTE_TOKEN = rb'(?<=[^,\n])"|"' + _QUOTED_FIELD_TAIL
_RECORD_TAIL = rb'(?:[^"\n]++|' + _QUOTE_TOKEN + rb")*+(?:\n|\Z)"
_RECORD = re.compile(_RECORD_TAIL)
_REST_OF_QUOTED_RECORD = re.compile(_QUOTED_FIELD_TAIL + _RECORD_TAIL)
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|' + _QUOTE_TOKEN + rb")*+\Z")
_HEADER_PREFIX = re.compile(b"(?:" + BOM_UTF8 + rb")?(?:\r?\n)*+")
_LINE_END = re.compile(rb"\n|\Z")

_QUOTE_SCAN_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "piece": pa.int32(),
        "opens": pa.bool_(),
        "stays_open": pa.bool_(),
        "overhang": pa.int32(),
    }
)


class QuoteScan(NamedTuple):
    """Whether a range ends inside quotes when it starts outside them (``opens``) or inside (``stays_open``).

    In the latter case, its first ``overhang`` bytes complete a record; ``None`` if the record extends past the range.
    """

    opens: bool
    stays_open: bool
    overhang: int | None


def split_csv_ranges(
    content: Buffer, range_bytes: int
) -> tuple[bytes, list[memoryview]] | None:
    """Return the header as a standalone CSV file, and the body as line-aligned ranges of about ``range_bytes``.

    Return ``None`` if the header is unterminated.
    """
    view = memoryview(content)[_HEADER_PREFIX.match(content).end() :]
    header_match = _RECORD.match(view)
    if header_match is None:
        return None
    ranges, start = [], header_match.end()
    while start < len(view):
        end = _LINE_END.search(view, start + range_bytes).end()
        ranges.append(view[start:end])
        start = end
    # The reader strips one BOM, so prepend one to preserve any second BOM in the original file.
    return BOM_UTF8 + view[: header_match.end()], ranges


def scan_quotes(content: Buffer) -> QuoteScan:
    """Scan a range for both starting states: outside and inside quotes."""
    tail_match = _REST_OF_QUOTED_RECORD.match(content)
    return QuoteScan(
        opens=not _BALANCED_QUOTES.match(content),
        stays_open=not (
            tail_match and _BALANCED_QUOTES.match(content, tail_match.end())
        ),
        overhang=tail_match and tail_match.end(),
    )


def align_ranges_to_records(ranges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Build standalone CSV files from the ``heading`` and ``content`` of ranges keyed by ``file_id`` and ``piece``.

    Each ``file_bytes`` value holds the header and complete records. Ordered by ``piece``, they cover the whole file.
    ``file_bytes`` is null for a file with an unclosed quote.
    """
    range_keys = ["file_id", "piece"]
    scans_df = (
        ranges_df.select(*range_keys, "content")
        .repartition(num_partitions, *range_keys)
        .mapInArrow(_scan_quote_batches, from_arrow_schema(_QUOTE_SCAN_SCHEMA))
    )

    def is_quoted(frame_end: str) -> str:
        window_spec = f"PARTITION BY file_id ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        transitions = f"collect_list(struct(opens, stays_open)) OVER ({window_spec})"
        return f"aggregate({transitions}, false, (inside, step) -> IF(inside, step.stays_open, step.opens))"

    states_df = with_columns(
        scans_df,
        begins_quoted=is_quoted("1 PRECEDING"),
        is_unclosed=is_quoted("UNBOUNDED FOLLOWING"),
    )
    owners_df = with_columns(
        with_columns(states_df, overhang="IF(begins_quoted, overhang, 0)"),
        owner="""max(IF(overhang IS NULL, NULL, piece)) OVER (
            PARTITION BY file_id ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    )
    split_offset = "coalesce(overhang, length(content))"
    leading_fragment = struct(
        owner="owner", fragment=f"substring(content, 1, {split_offset})"
    )
    remaining_fragment = struct(
        owner="piece", fragment=f"substring(content, {split_offset} + 1)"
    )
    fragments_df = (
        ranges_df.join(owners_df, range_keys)
        .selectExpr(
            *range_keys,
            "heading",
            "is_unclosed",
            f"inline(array({leading_fragment}, {remaining_fragment}))",
        )
        .where("length(fragment) > 0")
    )
    sorted_fragments = "sort_array(collect_list(struct(piece, fragment))).fragment"
    return aggregate_by(
        with_columns(
            fragments_df, fragment="IF(is_unclosed, NULL, fragment)"
        ).repartition(num_partitions, "file_id", "owner"),
        ["file_id", "owner"],
        file_bytes=f"aggregate({sorted_fragments}, first(heading), (so_far, more) -> concat(so_far, more))",
    ).withColumnRenamed("owner", "piece")


def _scan_quote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scans = [scan_quotes(content.as_buffer()) for content in batch["content"]]
        yield pa.record_batch(
            [batch["file_id"], batch["piece"], *map(list, zip(*scans))],
            schema=_QUOTE_SCAN_SCHEMA,
        )
