"""Build a sorted, indexed vocabulary per language and count term frequencies per source.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. A first pass over the texts finds
the terms that meet a minimum document frequency. These are sorted and compiled into transducers, which a second
pass uses to encode the texts, so that downstream stages handle ordinals instead of strings.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doordrop.functions.sql import with_columns, aggregate_by
from doordrop.llm.frames import attach
from doordrop.llm.transducer import UNKNOWN, Transducer, build_transducer
from doordrop.operators.groups import (
    GroupStrategy,
    apply_by_group_size,
    get_max_group_rows,
)
from doordrop.sources.scratch import materialize, materialize_with_metrics

# Approximate bytes of terms per transducer, each built by one task. Larger vocabularies are range-partitioned.
SHARD_BYTES = 4 << 20
MAX_BROADCAST_BYTES = 64 << 20

_TEXT_BYTES_PER_BATCH = 1 << 20
_PREAGGREGATE_ROWS = 500_000

# Maps each byte to its case-folded value, or to 0 if it is a delimiter.
_CASE_FOLD_TABLE = np.array(
    [byte if byte > 127 else (byte | 32) * chr(byte).isalpha() for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Vocabulary:
    """Materialized tables of ``terms``, with a zero-based ``ordinal`` per ``lang``, and of transducer ``shards``.

    Each shard covers ``n_terms`` terms starting at ``first_term``, with ordinals offset by ``base``.
    """

    terms: DataFrame
    shards: DataFrame
    fits_broadcast: bool


class _TermBatch(NamedTuple):
    """Tokenized documents in one language: case-folded ``text``, term offsets, and each term's document index."""

    lang: str
    sources: pa.StringArray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray

    def spellings(self) -> pa.DictionaryArray:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        term_bytes = pa.py_buffer(self.text[self.text > 0])
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), term_bytes
        ).dictionary_encode()


def normalize_documents(documents: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    return documents.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in ("lang", "source", "text"))
    )


def build_vocabulary(documents: DataFrame, min_documents: int) -> Vocabulary:
    """Build each language's vocabulary from the terms that occur in at least ``min_documents`` of its documents."""

    def assign_ordinals(
        frequent_terms: DataFrame, per_lang: GroupStrategy
    ) -> DataFrame:
        running_totals = per_lang.with_running_sums(
            frequent_terms, {"place": "1L", "bytes": "octet_length(term)"}, ["term"]
        )
        return running_totals.selectExpr(
            "lang", "term", "place - 1 AS ordinal", f"bytes DIV {SHARD_BYTES} AS shard"
        )

    doc_frequencies = _aggregate_text_counts(
        documents, _count_document_frequencies, {"term": "string"}
    )
    frequent_terms = materialize(
        doc_frequencies.filter(f"count >= {min_documents}").select("lang", "term")
    )
    terms = materialize(apply_by_group_size(frequent_terms, "lang", assign_ordinals))
    shards, (total_bytes, n_extra_shards) = materialize_with_metrics(
        terms.groupBy("lang", "shard").applyInArrow(
            _build_shard,
            "lang string, first_term string, base bigint, n_terms bigint, transducer binary",
        ),
        size="coalesce(sum(length(transducer) + octet_length(lang)), 0)",
        further_shards="count_if(base > 0)",
    )
    return Vocabulary(
        terms.drop("shard"),
        shards,
        total_bytes <= MAX_BROADCAST_BYTES and not n_extra_shards,
    )


def count_terms(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the occurrence ``count`` of vocabulary terms per ``lang``, ``source`` and ``ordinal``, omitting zeros.

    Transducers are broadcast if their measured size allows. Otherwise, term counts are shuffled to their shards.
    """
    if not vocabulary.fits_broadcast:
        return _count_terms_by_shard(documents, vocabulary.shards)
    transducers = {
        row.lang: bytes(row.transducer)
        for row in vocabulary.shards.select("lang", "transducer").collect()
    }
    broadcast_transducers = documents.sparkSession.sparkContext.broadcast(transducers)
    return _aggregate_text_counts(
        documents,
        lambda texts: _count_by_ordinal(texts, broadcast_transducers.value),
        {"source": "string", "ordinal": "bigint"},
    )


def _count_terms_by_shard(documents: DataFrame, shards: DataFrame) -> DataFrame:
    counts = _aggregate_text_counts(
        documents, _count_by_term, {"source": "string", "term": "string"}
    )
    ranges = materialize(
        aggregate_by(
            shards,
            ["lang"],
            ranges="sort_array(collect_list(struct(first_term, base)))",
        )
    )
    base = "try_element_at(filter(ranges, shard -> shard.first_term <= term), -1).base"
    sharded = with_columns(
        attach(counts, ranges, "lang", "inner", spread_by="term"), base=base
    )
    sharded = materialize(sharded.drop("ranges").filter("base IS NOT NULL"))
    shard_keys = ["lang", "base"]
    n_slices = f"ceil(count(*) / {get_max_group_rows(documents.sparkSession)})"
    slice_counts = materialize(
        with_columns(
            aggregate_by(sharded, shard_keys, slices=n_slices),
            shard="struct(lang, base)",
        )
    )
    salted = attach(
        with_columns(sharded, shard="struct(lang, base)"),
        slice_counts.drop(*shard_keys),
        "shard",
        "inner",
        spread_by="term",
    )
    salted = salted.selectExpr(
        *sharded.columns, "pmod(xxhash64(source, term), slices) AS slice"
    )
    replicated_shards = shards.join(slice_counts, shard_keys).selectExpr(
        *shard_keys, "transducer", "explode(sequence(0L, slices - 1)) AS slice"
    )
    cogrouped = salted.groupBy(*shard_keys, "slice").cogroup(
        replicated_shards.groupBy(*shard_keys, "slice")
    )
    return cogrouped.applyInArrow(
        _lookup_ordinals, "lang string, source string, ordinal bigint, count bigint"
    )


def _aggregate_text_counts(
    documents: DataFrame,
    count_fn: Callable[[Iterator[_TermBatch]], Iterator[pa.Table]],
    keys: Mapping[str, str],
) -> DataFrame:
    """Sum the partial counts from ``count_fn`` by language and ``keys``, which maps column names to SQL types."""
    schema = ", ".join(["lang string", *map(" ".join, keys.items()), "count bigint"])
    partial_counts = normalize_documents(documents).mapInArrow(
        lambda batches: _preaggregate_counts(count_fn(_iter_term_batches(batches))),
        schema,
    )
    return aggregate_by(partial_counts, ["lang", *keys], count="sum(count)")


def _iter_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TermBatch]:
    for batch in filter(len, batches):
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_ids, kind="stable")
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()[order] + 1)
            // _TEXT_BYTES_PER_BATCH
        )
        for row_indices in np.split(
            order, np.flatnonzero(np.diff(lang_ids[order]) | np.diff(chunk_ids)) + 1
        ):
            chunk = batch.take(row_indices)
            _, offsets, content = pc.binary_join_element_wise(
                chunk["text"], "", " "
            ).buffers()
            doc_offsets = np.frombuffer(offsets, np.int32, len(row_indices) + 1)
            text = _CASE_FOLD_TABLE[np.frombuffer(content, np.uint8, doc_offsets[-1])]
            boundaries = np.flatnonzero(np.diff(text > 0, prepend=False))
            starts, ends = boundaries[::2], boundaries[1::2]
            doc_indices = np.repeat(
                np.arange(len(row_indices)),
                np.diff(np.searchsorted(starts, doc_offsets)),
            )
            yield _TermBatch(
                chunk["lang"][0].as_py(),
                chunk["source"],
                text,
                starts,
                ends,
                doc_indices,
            )


def _count_document_frequencies(texts: Iterator[_TermBatch]) -> Iterator[pa.Table]:
    for batch in texts:
        terms = batch.spellings()
        _, term_ids, _ = _count_pairs(batch.documents, terms.indices.to_numpy())
        yield _build_count_table(
            batch.lang, np.bincount(term_ids), term=terms.dictionary
        )


def _count_by_ordinal(
    texts: Iterator[_TermBatch], transducers: Mapping[str, bytes]
) -> Iterator[pa.Table]:
    load_transducer = cache(lambda lang: Transducer.from_bytes(transducers[lang]))
    for batch in texts:
        if batch.lang in transducers:
            ordinals = load_transducer(batch.lang).ordinals(
                batch.text, batch.starts, batch.ends
            )
            sources = batch.sources.dictionary_encode()
            in_vocabulary = ordinals != UNKNOWN
            source_ids, term_ordinals, counts = _count_pairs(
                sources.indices.to_numpy()[batch.documents[in_vocabulary]],
                ordinals[in_vocabulary],
            )
            yield _build_count_table(
                batch.lang,
                counts,
                source=sources.dictionary.take(source_ids),
                ordinal=term_ordinals,
            )


def _count_by_term(texts: Iterator[_TermBatch]) -> Iterator[pa.Table]:
    for batch in texts:
        sources = batch.sources.dictionary_encode()
        terms = batch.spellings()
        source_ids, term_ids, counts = _count_pairs(
            sources.indices.to_numpy()[batch.documents], terms.indices.to_numpy()
        )
        yield _build_count_table(
            batch.lang,
            counts,
            source=sources.dictionary.take(source_ids),
            term=terms.dictionary.take(term_ids),
        )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_count_table(lang: str, count: np.ndarray, **keys: Sequence) -> pa.Table:
    return pa.table({"lang": pa.repeat(lang, len(count)), **keys, "count": count})


def _preaggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum counts by key within a bounded buffer to reduce the rows sent from Python to the JVM."""
    buffer, buffered_rows = [], 0
    for table in chain(tables, [None]):
        if buffer and (table is None or buffered_rows >= _PREAGGREGATE_ROWS):
            *keys, _ = names = buffer[0].column_names
            sums = (
                pa.concat_tables(buffer)
                .group_by(keys, use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from sums.select([*keys, "count_sum"]).rename_columns(
                names
            ).to_batches()
            buffer, buffered_rows = [], 0
        if table:
            buffer.append(table)
            buffered_rows += len(table)


def _build_shard(terms: pa.Table) -> pa.Table:
    sorted_terms = terms.sort_by("ordinal")
    transducer = build_transducer(sorted_terms["term"].cast(pa.binary()).to_pylist())
    first_row = (
        sorted_terms.select(["lang", "term", "ordinal"])
        .slice(0, 1)
        .rename_columns(["lang", "first_term", "base"])
    )
    return first_row.append_column("n_terms", [[len(sorted_terms)]]).append_column(
        "transducer", [[transducer.to_bytes()]]
    )


def _lookup_ordinals(counts: pa.Table, shard: pa.Table) -> pa.Table:
    terms = counts["term"].cast(pa.binary()).to_pylist()
    offsets = np.cumsum([0, *map(len, terms)])
    transducer = Transducer.from_bytes(shard["transducer"][0].as_py())
    local_ordinals = transducer.ordinals(
        np.frombuffer(b"".join(terms), np.uint8), offsets[:-1], offsets[1:]
    )
    indexed_counts = counts.append_column(
        "ordinal", [local_ordinals + shard["base"][0].as_py()]
    )
    return indexed_counts.filter(pa.array(local_ordinals != UNKNOWN)).select(
        ["lang", "source", "ordinal", "count"]
    )
