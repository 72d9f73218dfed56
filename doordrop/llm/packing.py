"""Best-fit packing: pack documents into training sequences, splitting only those that exceed the sequence length.

The objective follows Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Chunks of equal length are
interchangeable, so the plan needs only the length histogram (:mod:`doordrop.llm.cutting_stock`). Spark then
numbers the chunks of each length, and that number determines a chunk's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doordrop.functions.sql import clamp, with_columns, aggregate_by
from doordrop.llm.cutting_stock import Configuration, plan_sequences
from doordrop.llm.frames import isolate_columns, write_and_join
from doordrop.llm.tokenizing import Encoder
from doordrop.operators.groups import get_max_group_rows
from doordrop.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_ID_BYTES = 4
_CHUNKS_PER_BATCH = 1000
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "length",
            "first_number",
            "end_number",
            "copies",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Return ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``capacity``.

    A null or empty text produces only ``end_id``. Each row is a separate document regardless of its id, so rows
    are not deduplicated. Other columns are ignored, and empty input produces no chunks.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(
        partial(_chunk_batches, tokenizer, capacity, end_id),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, given its ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are assigned by the hash of
    ``doc_id`` and ``piece``. Ties from null or duplicate ids are broken by stored order, so task retries are
    deterministic. Existing columns with the two output names are overwritten, and all others are passed through.
    """
    df, restore = isolate_columns(
        chunks,
        length="bigint(length)",
        name="xxhash64(doc_id, piece)",
        serial="monotonically_increasing_id()",
    )
    df = materialize(df)
    histogram = dict(
        df.groupBy(F.expr(clamp("length", "0", str(capacity + 1)))).count().collect()
    )
    if 0 in histogram or capacity + 1 in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    plan = plan_sequences(
        np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_slots(plan)), _SLOT_SCHEMA)
    )
    # Safe to broadcast: the planner tries a bounded number of configurations per length, regardless of chunk count.
    packed = (
        _number_chunks(df)
        .join(F.broadcast(slots), "length")
        .where("number >= first_number AND number < end_number")
    )
    return restore(
        packed,
        sequence_id="first_sequence + (number - first_number) DIV copies",
        offset="first_offset + (number - first_number) % copies * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sequences = aggregate_by(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value so that later tasks reuse its fragment cache."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _chunk_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple]:
        for batch in batches:
            encodings = _get_encoder(tokenizer).encode(batch["text"])
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encodings, strict=True
            ):
                ids = encoded + end_id.to_bytes(_ID_BYTES, "little")
                ends = reversed(range(len(ids) // _ID_BYTES, 0, -capacity))
                for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                    yield doc_id, chunk_index, start, end - start, ids[
                        start * _ID_BYTES : end * _ID_BYTES
                    ]

    for rows in batched(iter_chunks(), _CHUNKS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_CHUNK_SCHEMA)


def _number_chunks(chunks: DataFrame) -> DataFrame:
    """Assign a zero-based ``number`` to the chunks of each length.

    Chunks are bucketed to avoid skew, so no task gets all chunks of one length or of a hot ``name`` key.
    """
    num_buckets = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_flags = aggregate_by(
        chunks,
        ["name"],
        crowded=f"count(*) > {get_max_group_rows(chunks.sparkSession)}",
    )
    flagged = write_and_join(
        chunks, skew_flags.where("crowded"), "name", spread_by="serial"
    )
    bucketed = with_columns(
        flagged, slice=f"pmod(IF(crowded, xxhash64(serial), name), {num_buckets})"
    )
    offsets = aggregate_by(bucketed, ["length", "slice"], pieces="count(*)").selectExpr(
        "length",
        "slice",
        "sum(pieces) OVER (PARTITION BY length ORDER BY slice) - pieces AS before",
    )
    row_number = "row_number() OVER (PARTITION BY length, slice ORDER BY name, serial)"
    return with_columns(
        bucketed.join(offsets, ["length", "slice"]), number=f"before + {row_number} - 1"
    )


def _slots(plan: Counter[Configuration]) -> Iterator[dict[str, int]]:
    """Yield the chunk number range, first sequence and first offset for each length in each configuration."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            end = assigned_counts[length] + count * copies
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (length, assigned_counts[length], end, copies, sequence_id, offset),
                    strict=True,
                )
            )
            assigned_counts[length] = end
            offset += copies * length
        sequence_id += count
