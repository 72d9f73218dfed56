"""Find common conversation prefixes and measure how much text prefix sharing would save.

Each distinct prefix of turns is a trie node, whose members are the conversations that start with it. A node is
identified by its ``depth`` and minimum member id, ``conv_id``. Subtree totals are computed by
:mod:`doordrop.llm.tree_contraction`. Only turn digests are shuffled, never the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from doordrop.functions.sql import Sql, with_columns, struct, aggregate_by
from doordrop.llm.tree_contraction import compute_subtree_totals
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize

_HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, plus ``endings``, which maps each conversation (``member``) to its terminal node."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(turns: DataFrame) -> PrefixTrie:
    """Build a conversation prefix trie from turns in the format of :func:`doordrop.llm.turns.digest_turns`.

    Each node has ``parent_conv_id`` (null for the root), ``n_convs`` (member count) and ``n_children``. Two totals
    cover its subtree, including the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums the length
    of each node's last turn, in code points, multiplied by ``n_convs - 1``.

    A row with ``position`` 0 is only a placeholder for its conversation, so one without turns ends at the root. Null
    roles and texts are treated as empty, texts are never truncated, ties are ordered by role and text, duplicate rows
    count as additional turns, and rows with a null ``conv_id`` are dropped. Empty input produces no nodes, not even
    a root. Other columns are ignored.
    """
    prefixes = materialize(
        apply_by_group_size(
            _with_root_rows(turns), "conv_id", _prefixes, sized_like=turns
        )
    )
    nodes = materialize(
        aggregate_by(
            prefixes,
            ["prefix", "shorter", "depth", "n_chars"],
            conv_id="min(conv_id)",
            n_convs="count(*)",
        )
    )
    # Salt the joins: a common prefix is a hot key for both its children and the conversations that end there.
    join_on_prefix = SaltedJoin("prefix", nodes, row_count="max(n_convs)")
    node_ids = nodes.select("prefix", "conv_id")

    children = nodes.selectExpr(
        "shorter AS prefix", "conv_id AS own_id", "depth", "n_chars", "n_convs"
    )
    edges = materialize(
        join_on_prefix(children, node_ids, "own_id", "left").selectExpr(
            f"{struct(conv_id='own_id', depth='depth')} AS node",
            f"IF(depth = 0, NULL, {struct(conv_id='conv_id', depth='depth - 1')}) AS parent",
            "n_convs",
            "(n_convs - 1) * n_chars AS saved_tokens",
        )
    )
    child_counts = aggregate_by(
        edges.selectExpr("parent AS node"), ["node"], n_children="count(*)"
    )
    node_stats = edges.join(child_counts, "node", "left").fillna({"n_children": 0})
    node_stats = materialize(
        with_columns(node_stats, n_leaves="bigint(n_children = 0)")
    )
    totals = compute_subtree_totals(
        node_stats, ["n_leaves", "saved_tokens"], _contraction_priority
    )
    nodes_with_totals = node_stats.drop("n_leaves", "saved_tokens").join(totals, "node")
    endings = prefixes.filter("is_whole").selectExpr(
        "prefix", "conv_id AS member", "depth"
    )
    return PrefixTrie(
        nodes=nodes_with_totals.selectExpr(
            "node.*",
            "parent.conv_id AS parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        endings=join_on_prefix(endings, node_ids, "member").select(
            "member", "conv_id", "depth"
        ),
    )


def _with_root_rows(turns: DataFrame) -> DataFrame:
    """Return the turns plus one root row at ``depth`` 0 per conversation."""
    turn_rows = turns.filter("position > 0").selectExpr(
        "conv_id", "bigint(position) AS depth", "digest", "n_chars"
    )
    root_rows = (
        turns.select("conv_id").distinct().selectExpr("*", "0L", "binary(NULL)", "0")
    )
    return turn_rows.union(root_rows).filter("conv_id IS NOT NULL")


def _prefixes(turns: DataFrame, per_conversation: GroupStrategy) -> DataFrame:
    """Compute a 128-bit key for each conversation prefix from a running sum of position-dependent turn hashes."""
    hashed = with_columns(turns, hashed="md5(concat(binary(string(depth)), digest))")
    lanes = {
        lane: f"coalesce(cast(conv(substring(hashed, {1 + 16 * i}, 16), 16, 10) AS decimal(20)), 0)"
        for i, lane in enumerate(_HASH_LANES)
    }
    running_sums = per_conversation.with_running_sums(
        with_columns(hashed, **lanes).drop("hashed", "digest"),
        {f"{lane}_sum": lane for lane in _HASH_LANES},
        ["depth"],
    )

    def hash_prefix(sum_template: str) -> Sql:
        return f"unhex(md5(concat_ws(' ', {', '.join(sum_template.format(lane) for lane in _HASH_LANES)})))"

    return per_conversation.with_aggregates(
        running_sums, length="max(depth)"
    ).selectExpr(
        "conv_id",
        "depth",
        "n_chars",
        f"{hash_prefix('{0}_sum')} AS prefix",
        f"{hash_prefix('{0}_sum - {0}')} AS shorter",
        "depth = length AS is_whole",
    )


def _contraction_priority(node: Sql) -> Sql:
    """Return the largest power of two dividing the node's depth, so each round exactly halves an unbranched chain."""
    return f"IF({node}.depth = 0, {1 << 62}, {node}.depth & -{node}.depth)"
