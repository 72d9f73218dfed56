"""Order conversation turns, shuffling their text only when needed to break ties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import Sql, with_columns, to_columns, struct
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.sources.scratch import materialize

# Content hash of a turn's role and text. Both must be non-null.
TURN_DIGEST = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"

_TIE_BUCKET = f"pmod(hash(conv_id, turn), {1 << 20})"


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``. Drop null ids and fill null roles and texts with ``''``."""
    return conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )


def digest_turns(conversations: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each row's ``conv_id``, 1-based ``position``, ``digest`` and ``n_chars``.

    Rows are ordered by ``turn`` (nulls first), with ties broken by role and then text. Duplicates are separate turns.
    Text is shuffled only for tied rows, and conversations too large for one task are numbered across several.
    """
    turns = normalize_turns(conversations)
    return _number_turns(
        _join_tied_buckets(turns, _find_tied_buckets(turns)),
        turns,
        digest=TURN_DIGEST,
        n_chars="length(text)",
    )


def split_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's ``position`` (as in :func:`digest_turns`), and its ``role`` and ``text``.

    Both include the join keys ``conv_id`` and ``content_id``. The latter holds only ``turn`` unless rows may be tied
    on it, since digests are incompressible and would take more space than all other ids in every downstream shuffle.
    """
    turns = normalize_turns(conversations)
    keyed = with_columns(
        _join_tied_buckets(turns, materialize(_find_tied_buckets(turns))),
        content_id=struct(
            turn="turn", digest=f"IF(tied_bucket IS NULL, NULL, {TURN_DIGEST})"
        ),
    )
    return _number_turns(keyed, turns, content_id="content_id"), keyed.select(
        "conv_id", "content_id", "role", "text"
    )


def _find_tied_buckets(turns: DataFrame) -> DataFrame:
    """Return the hash buckets containing duplicate ``(conv_id, turn)`` keys. The total number of buckets is fixed."""
    ties = turns.groupBy("conv_id", "turn").count().filter("count > 1")
    return ties.selectExpr(f"{_TIE_BUCKET} AS tied_bucket").distinct()


def _join_tied_buckets(turns: DataFrame, tied_buckets: DataFrame) -> DataFrame:
    return turns.join(
        F.broadcast(tied_buckets), F.expr(f"{_TIE_BUCKET} = tied_bucket"), "left"
    )


def _number_turns(
    turns: DataFrame, size_reference: DataFrame, /, **columns: Sql
) -> DataFrame:
    """Materialize ``conv_id``, ``position`` and ``columns`` for each turn. ``turns`` must include ``tied_bucket``."""
    tie_break_expr = "IF(tied_bucket IS NULL, NULL, struct(role, text))"
    projected = turns.select(
        "conv_id", "turn", *to_columns({"tie_break": tie_break_expr} | columns)
    )

    def add_position(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return strategy.with_rank(df, "position", ["turn", "tie_break"])

    numbered = apply_by_group_size(
        projected, "conv_id", add_position, sized_like=size_reference
    )
    return materialize(numbered.select("conv_id", "position", *columns))
