"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering.

The 64 bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints are within that
distance, there is a start segment from which every chain of consecutive segments differs by no more than its
proportional share of the distance (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018). Short chains generate candidate pairs, longer chains prune them, and only the remaining
pairs get the full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from doordrop.functions.sql import array, struct, aggregate_by
from doordrop.llm.frames import attach, isolate_columns, total_bytes
from doordrop.llm.tiles import (
    Pairs,
    link_bucket_members,
    drop_singleton_buckets,
    with_component_ids,
)
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize_with_metrics

_BITS = 64
_SEED = 42
_MIN_CHAIN_LENGTH = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half of the shingles. Words are split on ASCII
    whitespace, and only A to Z are lower-cased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words gives 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@dataclass(frozen=True)
class SegmentRing:
    """A ring of fingerprint segments for finding pairs within a Hamming distance of ``max_distance``."""

    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def bucket_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any chain of ``length`` within its budgets matches under some mask.

        The chain's first segment must match exactly, and each further segment allows one more differing bit.
        Each mask excludes the half segments that may contain those bits.
        """
        masks = []
        for start in range(self.segments):
            half_masks = self._halves(start, length)
            for excluded in combinations(range(len(half_masks)), self.budget(length)):
                if all(
                    n_diffs <= self.budget(index // 2 + 1)
                    for n_diffs, index in enumerate(excluded, 1)
                ):
                    masks.append(
                        (
                            start,
                            sum(half_masks)
                            - sum(half_masks[index] for index in excluded),
                        )
                    )
        return masks

    def chain_length_for(self, n_fingerprints: int) -> int:
        """Return the shortest chain length with at least ``n_fingerprints`` possible keys, to keep collisions rare."""
        for length in range(_MIN_CHAIN_LENGTH, self.segments):
            if all(
                1 << mask.bit_count() >= n_fingerprints
                for _, mask in self.bucket_masks(length)
            ):
                return length
        return self.segments

    def verify(self, members: pa.Table, candidates: Iterable[Pairs]) -> Iterator[Pairs]:
        """Yield the pairs within ``max_distance`` whose chains from their bucket's ``start`` stay within budget."""
        fingerprints = members["node"].to_numpy().view(np.uint64)
        starts = members["start"].to_numpy()
        masks_by_length = {
            length: np.array(
                [sum(self._halves(start, length)) for start in range(self.segments)],
                np.uint64,
            )[starts]
            for length in range(1, self.segments)
        }
        for left, right in candidates:
            for length, masks in masks_by_length.items():
                within_budget = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]) & masks[left]
                ) <= self.budget(length)
                left = left[within_budget]
                right = right[within_budget]
            within_distance = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= self.max_distance
            )
            yield left[within_distance], right[within_distance]

    def _halves(self, start: int, length: int) -> list[int]:
        n_halves = 2 * self.segments
        positions = (
            index % n_halves for index in range(2 * start, 2 * (start + length))
        )
        return [
            (1 << (position + 1) * _BITS // n_halves)
            - (1 << position * _BITS // n_halves)
            for position in positions
        ]


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    chain_length: int | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's lowest id).

    Two settings affect only performance. ``chain_length`` is the number of segments per bucket key: at
    distance 4, chains of 3, 4 and 5 give each fingerprint 25, 70 and 210 keys of about 26, 32 and 38 bits. By
    default it grows with the number of documents. ``block_rows`` limits how much of a bucket one task handles.

    Texts are hashed without truncation. Null and blank texts have fingerprint 0 and are matched like any other,
    and tied bits resolve to 0. Fingerprints are deduplicated before comparison, but every input row gets an output
    row. A null id is never chosen as a component id. Other columns are ignored. Empty input gives empty output.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    fingerprints, (n_documents,) = materialize_with_metrics(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words), "doc_id long, node long"
        ),
        texts="count(*)",
    )
    nodes = aggregate_by(
        fingerprints, ["node"], first_id="min(doc_id)", copies="count(*)"
    )
    ring = SegmentRing(max_distance)
    chain_length = chain_length or ring.chain_length_for(n_documents)
    bucket_masks = array(
        struct(start=str(start), mask=f"{np.uint64(mask).view(np.int64)}L")
        for start, mask in ring.bucket_masks(min(chain_length, ring.segments))
    )
    members = nodes.selectExpr("node", f"inline({bucket_masks})").selectExpr(
        "node", "start", "xxhash64(start, mask, node & mask) AS bucket"
    )
    edges = link_bucket_members(
        drop_singleton_buckets(members), ring.verify, block_rows
    )
    components = with_component_ids(nodes, edges)
    return SaltedJoin("node", components, row_count="sum(copies)")(
        fingerprints, components, "doc_id"
    ).selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the lowest id in each :func:`near_duplicates` component, with all its columns.

    Rows that share an id are kept or dropped together, then deduplicated by id and text. Rows with a null id
    are always kept.
    """
    id_stats = aggregate_by(
        near_duplicates(documents, **options).filter("doc_id IS NOT NULL"),
        ["doc_id"],
        leads="bool_or(doc_id = component_id)",
        copies="count(*)",
    )
    flagged_ids = id_stats.filter("NOT leads OR copies > 1").selectExpr(
        "doc_id AS id", "leads"
    )
    duplicate_ids, metrics = materialize_with_metrics(
        flagged_ids, bytes=total_bytes(flagged_ids), repeated="count_if(leads)"
    )
    rows, restore = isolate_columns(documents, id="doc_id", content="text")
    unique_rows = restore(
        attach(rows, duplicate_ids, "id", "anti", known_bytes=metrics.bytes)
    )
    if not metrics.repeated:
        return unique_rows
    repeated_canonical_ids = duplicate_ids.filter("leads")
    return unique_rows.union(
        restore(
            attach(rows, repeated_canonical_ids, "id", "semi").dropDuplicates(
                ["id", "content"]
            )
        )
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "node": pa.array(fingerprints, pa.int64())}
        )
