"""Test near-duplicate edges and connected components against brute-force pairwise comparison."""

import math
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from doordrop.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.helpers import SMALL_TASK_SETTINGS, session_with_settings
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def is_near_duplicate(left: dict, right: dict) -> bool:
    a = left["embedding"] or []
    b = right["embedding"] or []
    if left["label"] is None or left["label"] != right["label"] or len(a) != len(b):
        return False
    if (
        not all(value is not None and math.isfinite(value) for value in a + b)
        or not any(a)
        or not any(b)
    ):
        return False
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b)) >= 0.98


@pytest.mark.parametrize(("block_rows", "broadcast_bytes"), [(512, 1 << 20), (8, 0)])
def test_near_duplicates_match_brute_force(
    spark, monkeypatch, block_rows, broadcast_bytes
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    vectors = [
        (centroids[n % 30 if n < 150 else 0] + rng.normal(0, 0.13, 16)).tolist()
        for n in range(220)
    ]
    vectors += [
        (centroids[n % 2] + rng.normal(0, 0.06, 16)).tolist() for n in range(100)
    ]
    vectors += [[math.cos(step / 6), math.sin(step / 6)] for step in range(12)]
    vectors += [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
        [3e38, 1],
        [1e-40, 0],
    ] * 2
    vectors += [vectors[0]] * 60
    labels = [1] * (len(vectors) - 5) + [2, 2, None, None, 1]
    ids = rng.permutation(len(vectors)).tolist()
    ids[-1] = ids[0]
    table = pa.table([ids, vectors, labels], schema=SCHEMA)

    records = table.to_pylist()
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if is_near_duplicate(records[a], records[b])
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    expected = [
        (*row, row[0] == row[2])
        for row in zip(
            ids, degrees, reference_connected_components(ids, edges), strict=True
        )
    ]
    session = session_with_settings(
        spark,
        SMALL_TASK_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(session.createDataFrame(table)), block_rows=block_rows
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr("doordrop.llm.embedding_dedup._verify", lambda *_: 1 / 0)
    embedding_expr = (
        "transform(sequence(1, 16), axis -> float(1 + hash(id, axis) / 1e11))"
    )
    cluster_df = spark.range(3000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding", "0 AS label"
    )
    assert find_near_duplicate_vectors(cluster_df, block_rows=2).select(
        "n_links", "component_id"
    ).distinct().collect() == [(2999, 0)]


def test_miss_probability_is_low_at_threshold():
    assert Hyperplanes().miss_probability(0.98) == pytest.approx(1e-4, rel=0.1)


@pytest.mark.parametrize("min_cosine", [0.8, 0.9, 0.98, 1])
@pytest.mark.parametrize("vectors", [0, 10**3, 10**7, 10**10])
def test_meets_recall_target_across_sizes_and_thresholds(vectors, min_cosine):
    planes = Hyperplanes.sized_for(vectors, min_cosine)
    assert planes.miss_probability(min_cosine) <= 1e-4 and 2**planes.bits > 16 * vectors


def test_finds_all_edges_at_lower_threshold(spark):
    vectors = [[math.cos(step * 0.64), math.sin(step * 0.64)] for step in range(9)]
    df = spark.createDataFrame(
        pa.table([list(range(9)), vectors, [0] * 9], schema=SCHEMA)
    )
    results = sorted(find_near_duplicate_vectors(df, min_cosine=0.8).collect())
    assert [(row.n_links, row.component_id) for row in results] == [
        (1, 0),
        *[(2, 0)] * 7,
        (1, 0),
    ]


def test_handles_empty_table_and_null_ids(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame(SCHEMA.empty_table())
    ).isEmpty()
    df = spark.createDataFrame(
        pa.table([[None, 4], [[1, 0], [2, 0]], [0, 0]], schema=SCHEMA)
    )
    assert set(find_near_duplicate_vectors(df).collect()) == {
        (None, 1, 4, False),
        (4, 1, 4, True),
    }


def test_long_vector_does_not_inflate_batch_memory_or_change_other_signatures():
    rng = np.random.default_rng(0)
    short_vectors = rng.normal(size=(1_000, 8)).tolist()
    long_vector = rng.normal(size=30_000).tolist()

    def compute_signatures(vectors: list) -> list:
        (batch,) = Hyperplanes().sign([pa.record_batch({"embedding": vectors})])
        return batch["signatures"].to_pylist()

    tracemalloc.start()
    signatures = compute_signatures([long_vector, *short_vectors])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        signatures
        == compute_signatures([long_vector]) + compute_signatures(short_vectors)
        and peak_bytes < 50e6
    )
    assert compute_signatures([long_vector[:-1] + [1e6]]) != signatures[:1]
