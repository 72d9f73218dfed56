"""Conversation test helpers and pure-Python reference implementations. All turns are synthetic."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import with_conflicting_columns

CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

Turn = tuple[str, str]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = CONVERSATION_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose name collisions."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    conflicting_names = (
        "position",
        "digest",
        "depth",
        "count",
        "part",
        "ancestor",
        "content_id",
        "tied_bucket",
    )
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return with_conflicting_columns(
        df.selectExpr("*", *(f"'mine' AS {name}" for name in conflicting_names))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[Turn]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie_rows(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Return one row per prefix trie node, with totals aggregated bottom-up."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[prefix], [
            nodes[child] for child in children[prefix]
        ]
        nodes[prefix] = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(child_nodes),
            sum(child[5] for child in child_nodes) or 1,
            sum(child[6] for child in child_nodes)
            + (len(ids) - 1) * len(prefix[-1][1] if prefix else ""),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        children[prefix[:-1]].append(prefix)
    return sorted(nodes.values())


def reference_chat_digests(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Return each conversation's turn count and digest, plus the length and digest of its assistant text."""
    digests = []
    for conv_id, turns in sorted(conversations.items()):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests
