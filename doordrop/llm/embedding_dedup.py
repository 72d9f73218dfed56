"""Detect near-duplicate embeddings with random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Each hash table builds a signature from the signs of a vector's random projections. Vectors with the same label and
signature get an exact cosine check, only in the first table where they collide, so each edge is counted once.

A dense cluster of near-duplicates would still cost quadratic time. By the triangle inequality, vectors within half
the threshold angle of the centroid all match, so they are treated as a clique and compared only with non-members.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    with_columns,
    with_column_no_pushdown,
    literal,
    struct,
    aggregate_by,
)
from doordrop.llm.frames import attach
from doordrop.llm.text import array_sum
from doordrop.llm.tiles import (
    Pairs,
    link_bucket_members,
    drop_singleton_buckets,
    with_component_ids,
)
from doordrop.operators.groups import prefilter_by_key_hash
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize

_VALUES_PER_BATCH = 1 << 21
_EARLIER_SIGNATURES = "slice(signatures, 1, table_no)"
# Target per-table recall for pairs at the similarity threshold, unless more bits are needed to keep buckets sparse.
_TABLE_RECALL = 0.2
_BUCKETS_PER_VECTOR, _MAX_BITS = 16, 62


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with ``tables`` tables of ``bits`` hyperplanes each. More bits shrink buckets; more tables raise recall."""

    tables: int = 40
    bits: int = 24
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, max_miss_rate: float = 1e-4
    ) -> "Hyperplanes":
        """Choose enough bits to separate ``n_vectors`` unrelated vectors and enough tables to meet ``max_miss_rate``.

        The bit count grows logarithmically with the input, keeping recall and false positives stable at any scale.
        """
        if not 0 < min_cosine <= 1:
            raise ValueError(
                "The least cosine of a link must be above 0 and at most 1."
            )
        bit_match_prob = min(1 - math.acos(min_cosine) / math.pi, 1 - 1e-9)
        min_bits = (_BUCKETS_PER_VECTOR * n_vectors).bit_length()
        bits = min(
            max(int(math.log(_TABLE_RECALL, bit_match_prob)), min_bits), _MAX_BITS
        )
        return cls(
            math.ceil(math.log(max_miss_rate) / math.log1p(-(bit_match_prob**bits))),
            bits,
        )

    def miss_probability(self, cosine: float) -> float:
        """Return the probability that two vectors collide in no table: 1 in 10,000 at cosine 0.98 by default."""
        return float((1 - (1 - np.arccos(cosine) / np.pi) ** self.bits) ** self.tables)

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``signatures`` column with one signature of ``embedding`` per hash table."""
        chunk_size = max(_VALUES_PER_BATCH // (self.tables * self.bits), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            sign_bits = np.empty((len(chunk), self.tables * self.bits), bool)
            for indices, vectors in _group_by_dimension(chunk["embedding"]):
                sign_bits[indices] = self._project(vectors, chunk_size) > 0
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * self.tables
            signatures = pa.ListArray.from_arrays(
                offsets, sign_bits.reshape(-1, self.bits) @ (1 << np.arange(self.bits))
            )
            yield chunk.append_column("signatures", signatures)

    def _project(self, vectors: np.ndarray, chunk_size: int) -> np.ndarray:
        """Compute random projections, generating hyperplanes ``chunk_size`` dimensions at a time to bound memory."""
        rng = np.random.default_rng(self.seed)
        chunks = (
            vectors[:, start : start + chunk_size]
            for start in range(0, vectors.shape[1], chunk_size)
        )
        return sum(
            chunk @ rng.standard_normal((chunk.shape[1], self.tables * self.bits))
            for chunk in chunks
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    planes: Hyperplanes | None = None,
    block_rows: int = 128,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (minimum ID in its
    connected component) and ``kept`` (whether that is its own ID). By default, ``planes`` is sized from the row
    count and threshold, giving a false negative rate of 1 in 10,000 for pairs at the threshold.

    A row never matches if its label is null or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions never match, and a very long vector is used in full without padding the
    others. Identical vectors, including duplicate rows, are hashed once and all match each other. A null ID is
    never chosen to represent a component. Other columns are ignored, and empty input returns no rows.
    """
    planes = planes or Hyperplanes.sized_for(embeddings.count(), min_cosine)
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    # Identical vectors share a 128-bit digest. Invalid ones get a per-ID digest that matches nothing and avoids skew.
    digest = struct(
        high="xxhash64(0, label, embedding)", low="xxhash64(1, label, embedding)"
    )
    hashed = with_columns(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding"),
        digest=f"IF({is_valid}, {digest}, {struct(high='xxhash64(vec_id)', low='bigint(NULL)')})",
    )
    deduplicated = aggregate_by(
        hashed.filter("digest.low IS NOT NULL"),
        ["digest", "label", "embedding"],
        first_id="min(vec_id)",
        copies="count(*)",
    )
    indexed = with_columns(deduplicated, node="monotonically_increasing_id()")
    output_schema = with_columns(
        indexed, signatures="CAST(NULL AS array<bigint>)"
    ).schema
    vectors = materialize(indexed.mapInArrow(planes.sign, output_schema))

    members = vectors.selectExpr(
        "node",
        "label",
        "size(embedding) AS width",
        "posexplode(signatures) AS (table_no, signature)",
    ).selectExpr(
        "node", "table_no", "xxhash64(label, width, table_no, signature) AS bucket"
    )
    collisions = materialize(drop_singleton_buckets(members))
    cliques = _find_cliques(
        collisions.filter(f"size > {block_rows}"), vectors, min_cosine
    )
    edges = materialize(
        _find_non_clique_edges(
            collisions, vectors, cliques, min_cosine, block_rows
        ).unionByName(cliques)
    )

    neighbor_counts = aggregate_by(edges, ["node"], partners="sum(partners)")
    nodes = with_component_ids(
        vectors.select("node", "digest", "first_id", "copies"), edges
    )
    node_results = nodes.join(neighbor_counts, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    salted_join = SaltedJoin("digest", nodes, row_count="sum(copies)")
    row_results = salted_join(
        hashed.select("vec_id", "digest"), node_results, "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return with_columns(row_results, kept="vec_id <=> component_id")


def _find_cliques(
    large_buckets: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each ``node`` near a centroid, with its clique's minimum node (``root``) and its ``partners`` count."""
    # Almost every near-duplicate shares a bucket with its cluster's minimum node, so each cluster gets a single hub.
    clusters = aggregate_by(large_buckets, ["node"], hub="min(hub)").join(
        vectors.select("node", "embedding", "copies"), "node"
    )
    with_norms = with_column_no_pushdown(clusters, "norm", _norm("embedding")).filter(
        "norm BETWEEN 1e-100 AND 1e100"
    )
    unit_vectors = materialize(
        with_norms.selectExpr(
            "node", "hub", "copies", "transform(embedding, x -> x / norm) AS unit"
        )
    )
    axis_means = aggregate_by(
        unit_vectors.selectExpr("hub", "posexplode(unit) AS (axis, x)"),
        ["hub", "axis"],
        x="avg(x)",
    )
    centroids = materialize(
        aggregate_by(
            axis_means, ["hub"], centre="sort_array(collect_list(struct(axis, x))).x"
        )
    )

    projection = array_sum(
        "zip_with(unit, centre, (x, y) -> x * y)", "term", "term", zero="0D"
    )
    half_angle_cosine = literal(math.cos(math.acos(min_cosine) / 2) + 1e-9)
    is_near_centroid = f"{projection} > {half_angle_cosine} * {_norm('centre')}"
    clique_members = attach(unit_vectors, centroids, "hub", spread_by="node").filter(
        is_near_centroid
    )
    clique_stats = materialize(
        aggregate_by(clique_members, ["hub"], root="min(node)", total="sum(copies)")
    )
    with_stats = attach(
        clique_members, clique_stats, "hub", spread_by="node", rows_per_key="total"
    )
    return materialize(
        with_stats.selectExpr("node", "root", "total - copies AS partners")
    )


def _norm(vector: Sql) -> Sql:
    return f"sqrt({array_sum(vector, 'x', 'double(x) * x', zero='0D')})"


def _find_non_clique_edges(
    collisions: DataFrame,
    vectors: DataFrame,
    cliques: DataFrame,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Find edges not contained in a clique. Vectors are shuffled only to buckets that may contain a new pair."""
    members = attach(collisions, cliques.selectExpr("node", "root AS clique"), "node")
    candidate_members = attach(
        members, _deduplicate_buckets(members), "bucket", "inner", spread_by="node"
    )
    candidate_vectors = prefilter_by_key_hash(
        vectors.select("node", "embedding", "signatures", "copies"), "node", collisions
    )
    return link_bucket_members(
        with_columns(
            candidate_members.join(candidate_vectors, "node"),
            clique="coalesce(clique, node)",
            signatures=_EARLIER_SIGNATURES,
        ),
        partial(_verify, min_cosine),
        block_rows,
        weight="copies",
        settled="clique <=> largest.clique",
        settled_size="coalesce(largest.size, 0)",
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its ``largest`` clique, deduplicating by member set and keeping the first table's."""
    common_aggs = {"table_no": "min(table_no)", "roster": "bit_xor(roster)"}
    clique_stats = aggregate_by(
        with_columns(members, roster="xxhash64(node)"),
        ["bucket", "hub", "clique"],
        size="count(*)",
        **common_aggs,
    )
    largest_clique = "max(struct(size, clique)) FILTER (WHERE clique IS NOT NULL)"
    buckets = aggregate_by(
        clique_stats, ["bucket", "hub"], largest=largest_clique, **common_aggs
    )
    deduplicated = aggregate_by(
        buckets, ["hub", "roster"], first="min_by(struct(bucket, largest), table_no)"
    )
    return materialize(deduplicated.select("first.*"))


def _to_padded_array(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    padded = np.zeros((len(lengths), lengths.max()), dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return padded


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    vectors = _to_padded_array(embeddings, np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and :func:`_to_scaled_matrix` output for each distinct embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _to_scaled_matrix(embeddings.take(indices))


def _verify(
    min_cosine: float, members: pa.Table, candidates: Iterable[Pairs]
) -> Iterator[Pairs]:
    matrices, (matrix_ids, row_indices), norms = (
        [],
        np.empty((2, len(members)), int),
        np.empty(len(members)),
    )
    for indices, vectors in _group_by_dimension(members["embedding"]):
        matrix_ids[indices], row_indices[indices] = len(matrices), np.arange(
            len(indices)
        )
        norms[indices] = np.linalg.norm(vectors, axis=1)
        matrices.append(vectors)
    for left, right in _filter_new_pairs(members, candidates):
        for matrix_id, vectors in enumerate(matrices):
            pair_indices = np.flatnonzero(
                (matrix_ids[left] == matrix_id) & (matrix_ids[right] == matrix_id)
            )
            chunk_size = max(_VALUES_PER_BATCH // vectors.shape[1], 1)
            for start in range(0, len(pair_indices), chunk_size):
                left_chunk = left[pair_indices[start : start + chunk_size]]
                right_chunk = right[pair_indices[start : start + chunk_size]]
                dot_products = np.einsum(
                    "ij,ij->i",
                    vectors[row_indices[left_chunk]],
                    vectors[row_indices[right_chunk]],
                )
                is_match = (
                    dot_products / (norms[left_chunk] * norms[right_chunk])
                    >= min_cosine
                )
                yield left_chunk[is_match], right_chunk[is_match]


def _filter_new_pairs(
    members: pa.Table, candidates: Iterable[Pairs]
) -> Iterator[Pairs]:
    """Drop candidate pairs that belong to the same clique or already collided in an earlier hash table."""
    signatures = _to_padded_array(members["signatures"], np.int64).T.copy()
    table_ids = members["table_no"].to_numpy()
    clique_ids = members["clique"].to_numpy()
    for left, right in candidates:
        is_cross_clique = clique_ids[left] != clique_ids[right]
        left = left[is_cross_clique]
        right = right[is_cross_clique]
        for table_id, signature in enumerate(signatures):
            is_new = (signature[left] != signature[right]) | (
                table_ids[left] <= table_id
            )
            left, right = left[is_new], right[is_new]
        yield left, right
