"""Compute subtree sums over a forest in O(log n) join rounds using parallel tree contraction.

Propagating sums up level by level takes as many rounds as the forest is deep. Instead, each round *rakes* all
leaves into their parents and then *compresses* chains of single-child nodes by splicing out a set of non-adjacent
nodes. Once only roots remain, the rounds are expanded in reverse order, and each spliced node's total is derived
from its child's.

During contraction, each node tracks an ``own`` amount, which includes everything raked into it, and a ``carried``
amount for the nodes spliced out between it and its parent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from doordrop.functions.sql import Sql, with_columns, aggregate_by
from doordrop.sources.scratch import materialize, materialize_with_metrics

_IS_ACTIVE = "NOT spliced"


def compute_subtree_totals(
    nodes: DataFrame,
    amounts: Sequence[str],
    splice_order: Callable[[Sql], Sql] = lambda node: "0",
) -> DataFrame:
    """Sum each column in ``amounts`` over every ``node`` and its descendants.

    ``nodes`` must be materialized and contain a unique ``node`` of any type, its ``parent`` (null for roots) and
    ``n_children``. Null amounts count as 0. ``splice_order`` builds a sort expression from a node id: among adjacent
    nodes in a chain, the lowest is spliced out first, with ties broken by hash. Raises ``ValueError`` on a cycle.

    Child amounts are pre-aggregated before the shuffle and all join keys are unique, so a node may have any
    number of children.
    """
    state = nodes.selectExpr(
        "node",
        "parent",
        "n_children AS children",
        "false AS spliced",
        *(f"coalesce({name}, 0) AS own_{name}" for name in amounts),
        *(f"0L AS carried_{name}" for name in amounts),
    )
    rounds, remaining = [(state, 0)], True
    while remaining:
        contracted = _compress(
            _rake(state.filter(_IS_ACTIVE), amounts),
            amounts,
            splice_order,
            seed=len(rounds),
        )
        state, (remaining, num_spliced, num_self_loops) = materialize_with_metrics(
            contracted,
            unsettled=f"count_if(children > 0 AND {_IS_ACTIVE})",
            spliced="count_if(spliced)",
            looped="count_if(node = parent)",
        )
        if num_self_loops:
            raise ValueError("The parent links form a cycle.")
        rounds.append((state, num_spliced))

    totals = None
    for state, num_spliced in reversed(rounds):
        leaves = state.filter("children = 0").selectExpr(
            "node", *(f"own_{name} AS {name}" for name in amounts)
        )
        totals = leaves if totals is None else totals.union(leaves)
        if num_spliced:
            totals = materialize(
                totals.union(_expand(state.filter("spliced"), totals, amounts))
            )
    return totals


def _rake(live: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents. For a node left with one ``child``, record it and the sums ``between`` them."""
    child_stats = aggregate_by(
        live,
        ["parent"],
        left="count_if(children > 0)",
        child="max(node) FILTER (WHERE children > 0)",
        **{
            f"raked_{name}": f"sum(IF(children = 0, own_{name} + carried_{name}, 0))"
            for name in amounts
        },
        **{
            f"between_{name}": f"sum(IF(children > 0, carried_{name}, 0))"
            for name in amounts
        },
    )
    internal_nodes = live.filter("children > 0").select(
        "node", "parent", *_prefixed_columns(amounts, "own", "carried")
    )
    return internal_nodes.join(
        child_stats.withColumnRenamed("parent", "node"), "node"
    ).selectExpr(
        "node",
        "parent",
        "left AS children",
        "child",
        *(f"own_{name} + raked_{name} AS own_{name}" for name in amounts),
        *_prefixed_columns(amounts, "carried", "between"),
    )


def _compress(
    raked: DataFrame,
    amounts: Sequence[str],
    splice_order: Callable[[Sql], Sql],
    seed: int,
) -> DataFrame:
    """Mark single-child nodes that rank below both neighbours as ``spliced``, and reparent their children."""

    def rank(node: str) -> Sql:
        return f"named_struct('seniority', {splice_order(node)}, 'draw', xxhash64({node}, {seed}))"

    is_local_min = f"{rank('node')} < least({rank('parent')}, {rank('child')})"
    marked = with_columns(
        raked, spliced=f"children = 1 AND parent IS NOT NULL AND {is_local_min}"
    )
    parent_updates = marked.filter("spliced").selectExpr(
        "child AS node",
        "parent AS grandparent",
        *(f"own_{name} + carried_{name} AS bypassed_{name}" for name in amounts),
    )
    return with_columns(
        marked.join(parent_updates, "node", "left"),
        parent="coalesce(grandparent, parent)",
        **{
            f"carried_{name}": f"carried_{name} + coalesce(bypassed_{name}, 0)"
            for name in amounts
        },
    ).select(marked.columns)


def _expand(spliced: DataFrame, totals: DataFrame, amounts: Sequence[str]) -> DataFrame:
    return spliced.join(totals.withColumnRenamed("node", "child"), "child").selectExpr(
        "node", *(f"own_{name} + between_{name} + {name} AS {name}" for name in amounts)
    )


def _prefixed_columns(amounts: Sequence[str], *prefixes: str) -> list[str]:
    return [f"{prefix}_{name}" for prefix in prefixes for name in amounts]
