"""Test branch selection against a leaf-to-root traversal, and chat template round trips. All turns are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from doordrop.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    format_reply_trees,
    extract_loss_text,
)
from doordrop.llm.jobs import summarize_formatted_chats
from doordrop.sources.scratch import materialize
from tests.helpers import SMALL_TASK_SETTINGS, rows, session_with_settings
from tests.llm.chats import reference_chat_digests, group_sorted_turns, table
from tests.llm.corpus import EDGE_CASE_TEXTS, physical_plan

MESSAGE_SCHEMA = pa.schema(
    {
        "tree_id": pa.string(),
        "message_id": pa.int64(),
        "parent_id": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "score": pa.float64(),
    }
)
DELIMITER_FRAGMENTS = [
    "\\",
    "#",
    "###",
    " ",
    ": ",
    ":",
    "</turn>",
    "<",
    "/turn>",
    "\n",
    "<|s|>",
    "<|e|>",
    "|>",
    "$0",
    "\N{ROCKET}",
]


def reference_best_paths(messages: list[tuple], branches: int) -> list[tuple]:
    trees = defaultdict(dict)
    for tree_id, message_id, parent_id, _, text, score in messages:
        trees[tree_id][message_id] = (parent_id, text, score or 0)
    best_paths = []
    for tree_id, tree in trees.items():
        paths = []
        for leaf in tree.keys() - {parent for parent, _, _ in tree.values()}:
            path, node_id = [], leaf
            while node_id in tree and len(path) <= len(tree):
                path.insert(0, tree[node_id])
                node_id = tree[node_id][0]
            if node_id not in tree:
                paths.append(
                    (
                        -sum(node[2] for node in path) / len(path),
                        -len(path),
                        leaf,
                        [node[1] for node in path],
                    )
                )
        best_paths += [
            (tree_id, rank, -path[0], path[3])
            for rank, path in enumerate(sorted(paths)[:branches], start=1)
        ]
    return sorted(best_paths)


@pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_SETTINGS], ids=["ordinary", "oversized"]
)
def test_best_branches_match_leaf_to_root_traversal(spark, settings):
    rng = random.Random(0)
    parents = {
        f"tree {n}": [rng.randrange(i) if i else None for i in range(n + 1)]
        for n in range(25)
    }
    parents |= {
        "chain": [None, *range(63)],
        "star": [None, *[0] * 200],
        "lost root": [77, 0, 1, 2, None, 4],
        "cycle": [1, 2, 0, 0, None, 5],
    }
    messages = [
        (
            tree_id,
            message_id,
            parent_id,
            "user",
            f"{tree_id} says {message_id}",
            rng.choice([None, -1, 0.5, 2]),
        )
        for tree_id, parent_ids in parents.items()
        for message_id, parent_id in enumerate(parent_ids)
    ]
    ignored = [
        (None, 1, None, "user", "x", 1),
        ("star", None, 0, "user", "x", 9),
        ("chain", 5, None, "user", "x", -9),
    ]
    input_df = table(
        session_with_settings(spark, settings),
        messages + messages[::9] + ignored,
        MESSAGE_SCHEMA,
    )
    formatted_df = format_reply_trees(input_df, branches=3).selectExpr(
        "*", f"{ChatTemplate().read_turns('text')} AS turns"
    )
    results = rows(formatted_df, "tree_id", "branch")
    actual = [
        (
            row["tree_id"],
            row["branch"],
            row["score"],
            [turn["text"] for turn in row["turns"]],
        )
        for row in results
    ]
    assert actual == reference_best_paths(messages, 3)
    assert all(row["n_turns"] == len(row["turns"]) for row in results)


def test_formats_conversation_with_single_shuffle(spark):
    turns = [
        (1, 1, "assistant", r"\### a </turn>"),
        (1, None, "user", None),
        (1, 2, "assistant", "ü"),
    ]
    formatted_df = format_conversations(table(spark, turns))
    exchanges = re.findall(r"\w*Exchange", physical_plan(formatted_df))
    assert exchanges == ["Exchange", "BroadcastExchange"]
    assert (
        "tied_bucket" in physical_plan(formatted_df).partition("BroadcastExchange")[2]
    )
    assert (
        re.findall(
            r"\w*Exchange", physical_plan(summarize_formatted_chats(formatted_df))
        )
        == exchanges
    )
    (chat,) = formatted_df.collect()
    assert (
        chat.text
        == "### user: </turn>\n### assistant: \\\\#\\## a <\\/turn></turn>\n### assistant: ü</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        r"\\#\## a <\/turn>",
        "ü",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|s|>", "|>", "<|e|>")],
    ids=["plain", "tokens"],
)
def test_turns_round_trip_without_delimiter_injection(spark, template):
    rng = random.Random(2)

    def make_fuzz_text() -> str:
        return "".join(rng.choices(DELIMITER_FRAGMENTS, k=rng.randrange(8)))

    turns = [
        (
            conv_id,
            rng.choice([turn, turn, 1, None]),
            rng.choice(["assistant", None, make_fuzz_text()]),
            make_fuzz_text(),
        )
        for conv_id in range(-5, 300)
        for turn in range(rng.randrange(1, 9))
    ]
    turns += (
        [(400, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
        + turns[:20]
        + [(None, 0, "user", "x")]
    )
    formatted_df = materialize(
        format_conversations(table(spark, turns), template, turns_per_part=3)
    )
    expected = group_sorted_turns(turns)
    assert [
        row[:5]
        for row in sorted(summarize_formatted_chats(formatted_df, template).collect())
    ] == reference_chat_digests(expected)

    texts = defaultdict(str)
    for part in rows(
        formatted_df.selectExpr(
            "*", f"{extract_loss_text('text', 'loss_spans')} AS loss"
        ),
        "conv_id",
        "part",
    ):
        texts[part["conv_id"]] += part["text"]
        escaped_loss_text = "".join(
            part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
        )
        assert re.sub(r"(?s)\\(.)", r"\1", escaped_loss_text) == part["loss"]
    for delimiter in (template.opening.strip(), template.closing.strip()):
        assert {conv_id: text.count(delimiter) for conv_id, text in texts.items()} == {
            conv_id: len(conv_turns) for conv_id, conv_turns in expected.items()
        }


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert summarize_formatted_chats(format_conversations(table(spark, []))).isEmpty()
    assert format_reply_trees(table(spark, [], MESSAGE_SCHEMA)).isEmpty()
    for delimiters in ({"opening": "# "}, {"separator": "::"}, {"closing": "\\n"}):
        with pytest.raises(ValueError):
            ChatTemplate(**delimiters)
