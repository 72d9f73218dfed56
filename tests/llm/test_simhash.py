"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from doordrop.llm.simhash import SegmentRing, drop_near_duplicates, near_duplicates
from tests.helpers import session_with_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_text,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.integers(0, 6), st.integers(1, 5), st.sets(st.integers(0, 63), max_size=8))
def test_segment_ring_finds_exactly_the_pairs_within_hamming_distance(
    max_distance, chain_length, flipped_bits
):
    ring = SegmentRing(max_distance)
    diff = sum(1 << bit for bit in flipped_bits)
    fingerprints = np.array([12345, 12345 ^ diff], np.uint64).view(np.int64)
    collisions = {
        start
        for start, mask in ring.bucket_masks(min(chain_length, ring.segments))
        if not diff & mask
    }
    pair = (np.array([0]), np.array([1]))
    edges = [
        next(
            ring.verify(pa.table({"node": fingerprints, "start": [start] * 2}), [pair])
        )[0]
        for start in collisions
    ]
    assert any(map(len, edges)) == (len(flipped_bits) <= max_distance)


def test_chain_length_grows_with_corpus_size():
    assert [
        SegmentRing(4).chain_length_for(count) for count in (0, 10**7, 10**9, 10**11)
    ] == [3, 3, 4, 5]
    assert SegmentRing(0).chain_length_for(10**11) == 1


@pytest.mark.parametrize(
    "options", [{}, {"chain_length": 1, "block_rows": 5}, {"chain_length": 5}]
)
def test_duplicate_groups_match_brute_force(spark, options):
    rng = random.Random(0)
    mutated_words, texts = random_text(rng, 500).split(), [
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE  two",
        "Één",
        "één",
    ]
    for _ in range(120):
        mutated_words[rng.randrange(500)] = random_text(rng, 1)
        texts.append(" ".join(mutated_words))
    texts += [random_text(rng, 30) for _ in range(40)] + [texts[50]] * 60
    ids = rng.sample(range(-100, 1000), len(texts))
    texts, ids = texts + texts[-1:], ids + ids[-1:]

    fingerprint_by_text = {text: reference_simhash(text) for text in set(texts)}
    fingerprints = [fingerprint_by_text[text] for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = sorted(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_connected_components(ids, edges),
            strict=True,
        )
    )
    assert len({row[2] for row in expected}) < len(fingerprint_by_text) - 50
    session = session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    assert (
        sorted(
            near_duplicates(documents(session, texts, doc_id=ids), **options).collect()
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_deduplication_keeps_one_document_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    corpus = documents(
        spark,
        ["a b", "A  b", "A  b", None, "", "other", "a b"],
        doc_id=[5, 3, 3, 1, 2, 9, None],
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect()) == [
        (0, "a b"),
        (1, None),
        (3, "A  b"),
        (9, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
