"""Convert reply trees into training conversations with a reversible chat template and a loss mask.

Each message references only its parent. Pointer-jumping self-joins compute every message's depth and path score
from the root, and the leaves of each tree are ranked by that score. Applying the same joins in reverse expands each
selected path into its messages. These joins shuffle only IDs; the texts are shuffled once, for formatting.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    with_columns,
    with_column_no_pushdown,
    literal,
    struct,
    aggregate_by,
)
from doordrop.llm.text import excerpt, let, prefix_scan, with_excerpts
from doordrop.llm.turns import split_turns
from doordrop.operators.groups import (
    GroupStrategy,
    apply_by_group_size,
    get_max_group_rows,
)
from doordrop.operators.joins import SaltedJoin
from doordrop.sources.scratch import materialize, materialize_with_metrics

TURNS_PER_PART = 1_000

_PATH_COLUMNS = ("tree_id", "branch", "score", "n_turns")
# Number of joins between materializations during path expansion.
_JOINS_PER_WRITE = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each delimiter.
    This makes delimiters in the output unambiguous, and unescaping restores the original text. The loss mask covers
    only ``trained_roles``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(delim) < 2 or "\\" in delim
            for delim in (self.opening.strip(), self.separator, self.closing.strip())
        ):
            raise ValueError(
                "Each mark needs at least two characters, and none may be a backslash."
            )
        if any(
            delim.endswith(delim[:n])
            for delim in (self.separator, self.closing)
            for n in range(1, len(delim))
        ):
            raise ValueError(
                "A separator or closing that ends as it begins could be found too early."
            )

    def lead(self, role: Sql) -> Sql:
        """Build the turn prefix: opening delimiter, escaped role and separator."""
        return f"concat({literal(self.opening)}, {self.escape(role, self.separator)}, {literal(self.separator)})"

    def escape(self, text: Sql, *extra_delims: str) -> Sql:
        """Escape backslashes, the opening and closing delimiters, and any ``extra_delims`` in ``text``."""
        delims = (self.opening.strip(), self.closing.strip(), *extra_delims)
        pattern = "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(delim[0])}(?={re.escape(delim[1:])})"
                    for delim in delims
                ),
            ]
        )
        return f"regexp_replace({text}, {literal(pattern)}, {literal(r'$0\\')})"

    def read_turns(self, text: Sql) -> Sql:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
        split_expr = f"split(substring(written, {len(self.opening) + 1}), {literal(re.escape(self.separator))}, 2)"
        turn = let(
            "halves",
            split_expr,
            struct(role=_unescape("halves[0]"), text=_unescape("halves[1]")),
        )
        return f"transform(array_remove(split({text}, {literal(re.escape(self.closing))}), ''), written -> {turn})"


def extract_loss_text(text: Sql, spans: Sql) -> Sql:
    """Extract, unescape and concatenate the spans of formatted text covered by the loss mask."""
    span_texts = (
        f"transform({spans}, span -> {_unescape(excerpt('span.start', 'span.end'))})"
    )
    return with_excerpts(text, f"array_join({span_texts}, '')")


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    Input rows have ``tree_id``, ``message_id`` (scoped to the tree), ``parent_id``, ``role``, ``text`` and ``score``.
    Returns ``tree_id``, a 1-based ``branch``, its ``score`` and ``n_turns``, the formatted ``text``, and
    ``loss_spans``: the ``start`` and ``end`` code point offsets of each trained turn's text. Conversations longer than
    ``turns_per_part`` turns are split across rows; concatenate their texts in ``part`` order, from 1 to ``n_parts``.

    See :func:`select_top_paths` for tie-breaking and invalid parent references. Null roles and texts become empty
    strings, and texts are never truncated. Messages are deduplicated by highest score, then highest parent, role and
    text. Empty input returns no rows, and other columns are ignored.
    """
    valid_df = messages.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).selectExpr(
        "tree_id",
        "message_id",
        "struct(nanvl(coalesce(double(score), 0D), 0D) AS score, parent_id) AS precedence",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    edges = aggregate_by(valid_df, ["tree_id", "message_id"], best="max(precedence)")
    steps = select_top_paths(
        edges.selectExpr("tree_id", "message_id", "best.*", "message_id AS content_id"),
        branches,
    )
    return _format_paths(
        steps,
        valid_df.withColumnRenamed("message_id", "content_id"),
        template,
        turns_per_part,
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format linear conversations in the same way as :func:`format_reply_trees`.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and each replies to the previous turn. Null turns
    sort first, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped.
    """
    turn_order, texts = split_turns(conversations)
    edges = turn_order.selectExpr(
        "conv_id AS tree_id",
        "position AS message_id",
        "nullif(position - 1, 0) AS parent_id",
        "0D AS score",
        "content_id",
    )
    contents = texts.selectExpr(
        "conv_id AS tree_id", "content_id", "0 AS precedence", "role", "text"
    )
    formatted_df = _format_paths(
        select_top_paths(edges), contents, template, turns_per_part
    )
    return formatted_df.withColumnRenamed("tree_id", "conv_id")


def select_top_paths(edges: DataFrame, branches: int = 1) -> DataFrame:
    """Materialize the ``position`` and ``content_id`` of each step on the top-scoring paths of every tree.

    ``edges`` has one row per ``tree_id`` and ``message_id``, with ``parent_id``, ``score`` and ``content_id``. Paths
    are ranked by mean message score, with ties broken by longest path and then lowest leaf ID. A message whose
    parent is null or missing is a root. Messages whose ancestor chain contains a cycle are excluded.
    """
    jump_tables, resolved_df = _build_ancestor_tables(edges)
    parents = jump_tables[0].selectExpr("tree_id", "ancestor AS message_id").distinct()
    leaves = with_columns(
        resolved_df.join(parents, ["tree_id", "message_id"], "anti"),
        score="total / length",
    )
    # Spark applies the row_number limit before the shuffle, so no task receives all leaves of a large tree.
    order_by = "score DESC, length DESC, message_id"
    ranked_df = with_columns(
        leaves, branch=f"row_number() OVER (PARTITION BY tree_id ORDER BY {order_by})"
    )
    steps = ranked_df.filter(f"branch <= {branches}").selectExpr(
        "tree_id",
        "branch",
        "score",
        "length AS n_turns",
        "length AS position",
        "message_id",
    )
    for level in reversed(range(len(jump_tables) - 1)):
        ancestor_step = struct(
            position=f"position - {1 << level}", message_id="ancestor"
        )
        pair = f"slice(array(struct(position, message_id), {ancestor_step}), 1, IF(position > {1 << level}, 2, 1))"
        ancestors = (
            jump_tables[level]
            .filter("ancestor IS NOT NULL")
            .select("tree_id", "message_id", "ancestor")
        )
        steps = steps.join(ancestors, ["tree_id", "message_id"], "left").selectExpr(
            *_PATH_COLUMNS, f"inline({pair})"
        )
        if level and level % _JOINS_PER_WRITE == 0:
            steps = materialize(steps)
    content_ids = jump_tables[0].select("tree_id", "message_id", "content_id")
    return materialize(
        steps.join(content_ids, ["tree_id", "message_id"]).drop("message_id")
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ``ancestor`` tables for distances 1, 2, 4, ... and each message's path ``length`` and ``total`` score.

    A message is updated in each pointer-jumping iteration until its path reaches a root.
    """
    initial_df = edges.selectExpr(
        "tree_id",
        "message_id",
        "parent_id AS ancestor",
        "1L AS length",
        "score AS total",
        "content_id",
    )
    level_df, (n_unresolved,) = materialize_with_metrics(
        initial_df, climbing="count(ancestor)"
    )
    max_tree_size = (
        aggregate_by(
            level_df.groupBy("tree_id").count(), [], size="coalesce(max(count), 0)"
        )
        .first()
        .size
    )
    jump_tables = [level_df]
    resolved_df = level_df.drop("content_id").filter("ancestor IS NULL")
    while n_unresolved and 1 << (len(jump_tables) - 1) <= max_tree_size:
        unresolved_df = level_df.drop("content_id").filter("ancestor IS NOT NULL")
        nodes = unresolved_df.selectExpr(
            f"{struct(tree='tree_id', id='ancestor')} AS meeting", "* EXCEPT (ancestor)"
        )
        ancestors = unresolved_df.union(resolved_df).selectExpr(
            f"{struct(tree='tree_id', id='message_id')} AS meeting",
            "struct(ancestor, length, total) AS above",
        )
        if max_tree_size > get_max_group_rows(edges.sparkSession):
            joined_df = SaltedJoin("meeting", nodes)(
                nodes, ancestors, "message_id", "left"
            )
        else:
            joined_df = nodes.join(ancestors, "meeting", "left")
        next_level_df = joined_df.selectExpr(
            "tree_id",
            "message_id",
            "above.ancestor",
            "length + coalesce(above.length, 0) AS length",
            "total + coalesce(above.total, 0) AS total",
        )
        level_df, (n_unresolved,) = materialize_with_metrics(
            next_level_df, climbing="count(ancestor)"
        )
        jump_tables.append(level_df)
        resolved_df = resolved_df.union(level_df.filter("ancestor IS NULL"))
    return jump_tables, resolved_df


def _format_paths(
    steps: DataFrame, contents: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Join texts to path steps and format the turns of each path. Normal-sized trees need only one shuffle."""
    group_keys = [*_PATH_COLUMNS, "part"]

    def collect_turns(df: DataFrame, _: GroupStrategy) -> DataFrame:
        joined_df = aggregate_by(
            df,
            ["tree_id", "content_id"],
            content="max(content)",
            steps="collect_list(step)",
        )
        turns = with_columns(
            joined_df.selectExpr(
                "tree_id", "content.role", "content.text", "inline(steps)"
            ),
            part=f"(position - 1) DIV {turns_per_part} + 1",
            turn=struct(
                position="position",
                lead=template.lead("role"),
                body=template.escape("text"),
                is_trained=f"array_contains({literal(template.trained_roles)}, role)",
            ),
        )
        return aggregate_by(turns, group_keys, turns="sort_array(collect_list(turn))")

    step_rows = steps.selectExpr(
        "tree_id",
        "content_id",
        f"struct({', '.join(_PATH_COLUMNS[1:])}, position) AS step",
    )
    text_rows = contents.selectExpr(
        "tree_id", "content_id", "struct(precedence, role, text) AS content"
    )
    parts = apply_by_group_size(
        step_rows.unionByName(text_rows, allowMissingColumns=True),
        "tree_id",
        collect_turns,
    )

    closing_len = len(template.closing)
    end_offsets = prefix_scan(
        f"transform(turns, turn -> length(turn.lead) + length(turn.body) + {closing_len})"
    )
    span = struct(
        start=f"ends[at] - {closing_len} - length(turn.body)",
        end=f"ends[at] - {closing_len}",
    )
    # A constant n_parts lets Spark prune downstream multipart branches, which would recompute all the formatting.
    has_multipart = not steps.filter(f"n_turns > {turns_per_part}").isEmpty()
    n_parts = f"(n_turns - 1) DIV {turns_per_part} + 1" if has_multipart else "1L"
    return with_column_no_pushdown(parts, "ends", end_offsets).selectExpr(
        *group_keys,
        f"{n_parts} AS n_parts",
        f"array_join(transform(turns, turn -> concat(turn.lead, turn.body, {literal(template.closing)})), '') AS text",
        f"array_compact(transform(turns, (turn, at) -> IF(turn.is_trained, {span}, NULL))) AS loss_spans",
    )


def _unescape(text: Sql) -> Sql:
    return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, '$1')"
