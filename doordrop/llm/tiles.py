"""Compare hash bucket members pairwise and group the matches into connected components.

Buckets of any size are split into blocks, and each pair of blocks forms a *tile* processed by a single task.
Candidate pairs are generated only within that task, in bounded batches. The task emits at most one row per member:
an edge to the smallest member it was found to be connected to, and its match count.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doordrop.functions.sql import Sql, with_columns, aggregate_by
from doordrop.llm.frames import write_and_join
from doordrop.operators.components import connected_components
from doordrop.sources.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a table of members and candidate pairs of row indices, and returns the pairs that match.
Verifier = Callable[[pa.Table, Iterable[Pairs]], Iterable[Pairs]]

_TILE_KEYS = ("bucket", "low_block", "high_block")
_PAIRS_PER_BATCH = 1 << 16


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets, and add each remaining ``bucket``'s ``size`` and minimum node (``hub``)."""
    bucket_stats = aggregate_by(
        members, ["bucket"], size="count(*)", hub="min(node)"
    ).filter("size > 1")
    return write_and_join(
        members, bucket_stats, "bucket", "inner", spread_by="node", rows_per_key="size"
    )


def link_bucket_members(
    members: DataFrame,
    verify: Verifier,
    rows_per_block: int,
    weight: Sql = "1L",
    settled: Sql = "false",
    settled_size: Sql = "0",
) -> DataFrame:
    """Check each pair within a :func:`drop_singleton_buckets` bucket once with ``verify``, and aggregate the matches.

    Pairs in which both members are ``settled`` are skipped. ``settled_size`` counts the bucket's settled members.

    Returns rows of ``node``, a ``root`` it is connected to, and ``partners``, the total ``weight`` of
    its direct matches. A node gets one row from each task that found a match for it.
    """
    with_block_counts = with_columns(
        members,
        weight=weight,
        settled=settled,
        first_open=f"int(ceil({settled_size} / {rows_per_block}))",
        open_blocks=f"int(ceil((size - {settled_size}) / {rows_per_block}))",
    )
    block_assignments = with_columns(
        with_block_counts.filter("open_blocks > 0"),
        block="IF(settled, pmod(hash(node), first_open), first_open + pmod(hash(node), open_blocks))",
        other_block="explode(sequence(IF(settled, first_open, 0), first_open + open_blocks - 1))",
    )
    tiles = with_columns(
        block_assignments,
        low_block="least(block, other_block)",
        high_block="greatest(block, other_block)",
    )
    projected = tiles.drop(
        "size", "hub", "settled", "first_open", "open_blocks", "other_block"
    )
    sorted_tiles = projected.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, verify), "node long, root long, partners long"
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component."""
    roots = connected_components(edges.select("node", "root"))
    members = roots.selectExpr("explode(array(node, root)) AS node", "root").distinct()
    components = aggregate_by(
        members.join(nodes, "node"),
        ["root"],
        component_id="min(first_id)",
        size="count(*)",
    )
    node_components = write_and_join(
        members, components, "root", spread_by="node", rows_per_key="size"
    )
    joined = nodes.join(node_components.select("node", "component_id"), "node", "left")
    return materialize(
        with_columns(joined, component_id="coalesce(component_id, first_id)")
    )


def _link_tiles(
    verify: Verifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _iter_complete_tiles(batches):
        nodes, row_to_node = np.unique(members["node"].to_numpy(), return_inverse=True)
        weights = members["weight"].to_numpy()
        roots = np.arange(len(nodes))
        weighted_degrees = np.zeros(len(nodes), np.int64)
        for left, right in verify(members, _iter_candidate_pairs(members)):
            np.add.at(weighted_degrees, row_to_node[left], weights[right])
            np.add.at(weighted_degrees, row_to_node[right], weights[left])
            _union_sets(roots, row_to_node[left], row_to_node[right])
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "partners": weighted_degrees}
        ).filter(weighted_degrees > 0)


def _tile_starts(members: pa.Table) -> np.ndarray:
    keys = np.column_stack([members[name].to_numpy() for name in _TILE_KEYS])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows on tile boundaries, buffering each batch's last tile until it is known to be complete."""
    buffered = []
    for batch in batches:
        members = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _tile_starts(members)[-1]
        if last_tile_start:
            yield members.slice(0, last_tile_start)
        buffered = members.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_candidate_pairs(members: pa.Table) -> Iterator[Pairs]:
    """Pair each row of a tile's low block with the later rows of its high block, which may be the same block."""
    tile_starts = _tile_starts(members)
    tile_sizes = np.diff(tile_starts, append=len(members))
    block_ids = members["block"].to_numpy()
    high_block_sizes = np.add.reduceat(
        block_ids == members["high_block"].to_numpy(), tile_starts, dtype=np.int64
    )
    row_indices = np.arange(len(members))
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    candidate_starts = np.maximum(
        row_indices + 1, tile_ends - np.repeat(high_block_sizes, tile_sizes)
    )
    pair_counts = np.where(
        block_ids == members["low_block"].to_numpy(), tile_ends - candidate_starts, 0
    )
    for chunk in np.split(
        row_indices,
        np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_PER_BATCH)) + 1,
    ):
        counts = pair_counts[chunk]
        yield np.repeat(chunk, counts), np.arange(counts.sum()) + np.repeat(
            candidate_starts[chunk] + counts - counts.cumsum(), counts
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, every element points directly to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
