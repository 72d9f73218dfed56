"""Tests for the prefix trie and tree contraction against sequential implementations. All turns are synthetic."""

import random

import pyarrow as pa
import pytest

from doordrop.llm import tree_contraction
from doordrop.llm.jobs import summarize_trie
from doordrop.llm.prefix_trie import build_prefix_trie
from doordrop.llm.tree_contraction import compute_subtree_totals
from doordrop.llm.turns import digest_turns
from doordrop.sources.scratch import materialize
from tests.helpers import SMALL_TASK_SETTINGS, session_with_settings
from tests.llm.chats import group_sorted_turns, table, reference_trie_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


def forest(spark, parents: list[int | None], weights: list[int | None]):
    nodes = {"node": range(len(parents)), "parent": parents, "weight": weights}
    child_counts = {"n_children": [parents.count(node) for node in nodes["node"]]}
    return materialize(spark.createDataFrame(pa.table(nodes | child_counts)))


@pytest.fixture
def rounds(monkeypatch) -> list:
    calls, original_rake = [], tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction, "_rake", lambda *args: calls.append(1) or original_rake(*args)
    )
    return calls


def test_deep_forest_contracts_in_few_rounds(spark, rounds):
    rng = random.Random(0)
    # A long chain, a star, a chain with a leaf on every node, an isolated root, and random branches on all of them.
    parents = [
        None,
        *range(399),
        None,
        *[400] * 199,
        None,
        *(600 + (n - 1) // 2 * 2 for n in range(1, 200)),
        None,
    ]
    parents += [rng.randrange(801 + n) for n in range(100)]
    weights = [rng.choice([None, -3, 1, 1000]) for _ in parents]
    expected = [weight or 0 for weight in weights]
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            expected[parent] += expected[node]
    assert sorted(
        compute_subtree_totals(forest(spark, parents, weights), ["weight"]).collect()
    ) == list(enumerate(expected))
    assert len(rounds) < 20


def test_cycle_raises_value_error(spark):
    with pytest.raises(ValueError, match="cycle"):
        compute_subtree_totals(forest(spark, [1, 2, 0, 0], [1] * 4), ["weight"])


@pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_SETTINGS], ids=["ordinary", "oversized"]
)
def test_trie_matches_reference_implementation(spark, monkeypatch, rounds, settings):
    monkeypatch.setattr("doordrop.llm.digests.VALUES_PER_PART", 25)
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, None, 1]),
            rng.choice(["user", None, ""]),
            rng.choice(EDGE_CASE_TEXTS[:5]),
        )
        for conv_id in range(-40, 120)
        for turn in range(rng.randrange(1, 6))
    ]
    rows += [
        (conv_id, turn, "user", "hello")
        for conv_id in range(900, 1100)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", str(turn % 2))
        for conv_id in (2064, 2040)
        for turn in range(conv_id - 2000)
    ]
    rows += [
        (3000, 0, "a", "b"),
        (3001, 0, "ab", ""),
        (3002, 0, "a", "b"),
        (3002, 0, "a", "b"),
        (None, 0, "a", "b"),
    ]
    rows += [
        (conv_id, 0, "user", EDGE_CASE_TEXTS[-1] + suffix)
        for conv_id, suffix in ((4000, ""), (4001, ""), (4002, "!"))
    ]
    summary_df = summarize_trie(
        digest_turns(
            table(session_with_settings(spark, settings), rng.sample(rows, len(rows)))
        )
    )
    assert sorted(summary_df.collect()) == reference_trie_rows(group_sorted_turns(rows))
    assert [dtype for _, dtype in summary_df.dtypes] == ["bigint"] * 7 + [
        "string"
    ] and len(rounds) <= 9


def test_empty_conversation_ends_at_root_and_empty_input_has_no_nodes(spark):
    turns = digest_turns(table(spark, [(5, 0, "user", "hi")]))
    trie = build_prefix_trie(turns.union(turns.selectExpr("3L", "0L", "NULL", "NULL")))
    assert sorted(trie.nodes.collect()) == [
        (3, 0, None, 2, 1, 1, 0),
        (5, 1, 3, 1, 0, 1, 0),
    ]
    assert sorted(trie.endings.collect()) == [(3, 3, 0), (5, 5, 1)]
    assert summarize_trie(digest_turns(table(spark, []))).isEmpty()
