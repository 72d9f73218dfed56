"""Tests that token ids match the reference tokenizer and that packed sequences round-trip to their documents."""

import os
import random
import string
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doordrop.llm import tokenizing
from doordrop.llm.cutting_stock import (
    best_fit_decreasing,
    solve_pricing_problem,
    plan_sequences,
    solve_lp_relaxation,
)
from doordrop.llm.jobs import TOKENIZER_FILE
from doordrop.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from doordrop.llm.tokenizing import Encoder
from tests.helpers import SMALL_TASK_SETTINGS, session_with_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!é1sT\N{NO-BREAK SPACE}\x85\x1f\N{GRINNING FACE}",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=10),
    max_size=6,
)


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def as_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_ids_match(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
        assert list(map(as_ids, encoded)) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def test_encoder_memory_usage_is_bounded():
    rng = random.Random(0)
    tokenizer_json = tokenizer_file().read_text("utf-8")
    batches = [
        pa.array([" ".join(random_words(rng, 10_000))], pa.binary()) for _ in range(5)
    ]
    memory_usage = []
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            assert all(encoder.encode(texts))
            memory_usage.append(
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - arrow_baseline
            )
    finally:
        tracemalloc.stop()
    assert memory_usage[-1] - memory_usage[0] < 1 << 20 and max(memory_usage) < 48 << 20


@pytest.mark.parametrize(
    ("limit", "room"), [("_CACHE_BYTES", 400), ("_CACHE_FRAGMENTS", 16)]
)
def test_token_ids_are_correct_after_cache_overflow(monkeypatch, limit, room):
    monkeypatch.setattr(tokenizing, limit, room)
    rng = random.Random(0)
    tokenizer_json = tokenizer_file().read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = [*random_words(rng, 40), "long" * 200]
    for _ in range(300):
        texts = [
            " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 5, 30])))
            for _ in range(2)
        ]
        encoded = encoder.encode(pa.array(texts, pa.binary()))
        assert list(map(as_ids, encoded)) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_pricing_finds_highest_value_configuration_per_length():
    assert solve_pricing_problem(
        np.array([0, 0, 0, 0.3, 0.45, 0, 0.5, 0.9, 0, 0, 0])
    ) == {(7, 3), (4, 3, 3), (6, 4)}


def test_lp_plan_beats_best_fit_decreasing_worst_case():
    demand = np.zeros(101, int)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert best_fit_decreasing(demand).total() == 11_000
    assert sum(solve_lp_relaxation(demand).values()) == pytest.approx(9000, rel=1e-3)
    assert plan_sequences(demand).total() <= 9001


@settings(database=None, deadline=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**10]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    demand = np.array([0, *counts])
    plan = plan_sequences(demand)
    assigned = np.zeros_like(demand)
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) <= len(counts)
        np.add.at(assigned, list(configuration), n_sequences)
    assert (assigned == demand).all() and plan.total() <= best_fit_decreasing(
        demand
    ).total() * 1.001 + 1


def test_packed_sequences_preserve_document_tokens(spark):
    rng, capacity = random.Random(0), 64
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(random_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    texts += ["a much copied text"] * 100
    doc_ids = [*range(len(texts) - 2), None, 250]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts, doc_id=doc_ids).repartition(3),
        tokenizer_file(),
        capacity,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "0 AS slice", "0 AS number"), capacity
    )
    sequences = {
        row.sequence_id: as_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts, strict=True):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(tokens) % capacity or capacity, len(tokens), capacity)]
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(tokens)], strict=True)
        ):
            expected[doc_id, chunk_index, start, tuple(tokens[start:end])] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == capacity and len(lengths) <= sum(lengths) / capacity + 2


def test_chunks_with_skewed_doc_id_are_spread_across_partitions(spark):
    session = session_with_settings(
        spark, SMALL_TASK_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    chunks_df = session.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "16 AS length"
    )
    actual = (
        pack_chunks(chunks_df, 64)
        .selectExpr("sequence_id", "offset", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in actual) == [
        (i // 4, i % 4 * 16) for i in range(4000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 2000


def test_packing_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(
        tokenize_and_chunk(documents(spark, []), tokenizer_file())
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_chunks(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "2049 AS length")
        )


def brute_force_min_sequences(lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count by trying each chunk in every open sequence and in a new one."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def test_small_plans_are_within_one_sequence_of_optimal():
    rng, gap_counts = random.Random(0), Counter()
    for _ in range(25):
        lengths = rng.choices(range(3, 13), k=10)
        gap_counts[
            plan_sequences(np.bincount(lengths, minlength=21)).total()
            - brute_force_min_sequences(lengths, 20)
        ] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 22
