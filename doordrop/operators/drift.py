"""List the individual differences between pairs of runs. See :mod:`doordrop.operators.comparison` for counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    with_columns,
    case_when,
    literal,
    struct,
    aggregate_by,
)
from doordrop.operators.comparison import (
    IN_BOTH,
    PRESENCE,
    SUMMARY_CHECKS,
    align_routes,
    align_summaries,
    differs,
)
from doordrop.operators.joins import SaltedJoin
from doordrop.schema import HEADINGS
from doordrop.sources.scratch import materialize

NOT_COMPARABLE = "not_comparable"

_VALUE_TYPES = {
    "original_number": "double",
    "current_number": "double",
    "original_text": "string",
    "current_text": "string",
}


def incomparable_differences(pairs: DataFrame) -> DataFrame:
    """Return a single difference row for each of ``pairs``, marking it as not comparable."""
    return pairs.selectExpr(
        "pair_id",
        "'run' AS part",
        "'' AS item",
        f"inline(array({_difference_struct(literal(NOT_COMPARABLE))}))",
    )


def route_differences(
    routes: DataFrame, comparable: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """List geocodes found in only one run, and differing values in the columns that both runs share."""
    types = dict(routes.dtypes)
    checks = {
        name: differs(name, None if types[name] == "string" else literal(EPSILON))
        for name in columns
    }
    aligned = align_routes(routes, comparable, columns)
    diffs = materialize(
        aligned.selectExpr(
            "pair_id",
            "'ranked' AS part",
            "geocode AS item",
            _explode_differences(checks, types, HEADINGS),
        )
    )
    diffs_with_headings = SaltedJoin("pair_id", diffs)(
        diffs, comparable.select("pair_id", "shared"), "item"
    )
    return diffs_with_headings.filter(
        "field = '' OR array_contains(shared, field)"
    ).drop("shared")


def summary_differences(
    notes: DataFrame, audit: DataFrame, comparable: DataFrame
) -> DataFrame:
    """List profile notes and audit lines found in only one run, and the differing fields of those in both."""
    diffs_expr = _explode_differences(
        SUMMARY_CHECKS, dict(notes.dtypes + audit.dtypes), {}
    )
    return align_summaries(notes, audit, comparable).selectExpr(
        "pair_id", "'summary' AS part", "label AS item", diffs_expr
    )


def dashboard_differences(diffs: DataFrame) -> DataFrame:
    """Convert the output of :func:`doordrop.operators.comparison.diff_dashboards` to the common difference schema."""
    diff_struct = _difference_struct(
        "IF(endswith(difference, '_only'), difference, 'changed')",
        field="string(place)",
        original_number="original_amount",
        current_number="current_amount",
        original_text="original_label",
        current_text="current_label",
    )
    return diffs.selectExpr(
        "pair_id",
        "'dashboard' AS part",
        "panel AS item",
        f"inline(array({diff_struct}))",
    )


def summarize_pair_parity(
    pairs: DataFrame, differences: DataFrame, reordered: DataFrame
) -> DataFrame:
    """Return each pair's verdict, its difference count, and whether both runs rank routes in the same order."""
    counts = aggregate_by(
        differences, ["pair_id"], found="count(*)", refused="bool_or(part = 'run')"
    )
    verdict = case_when(
        ("refused", NOT_COMPARABLE), ("found > 0", "different"), otherwise="parity"
    )
    return (
        pairs.join(counts, "pair_id", "left")
        .join(with_columns(reordered, moved="true"), "pair_id", "left")
        .selectExpr(
            "pair_id",
            f"{verdict} AS verdict",
            "IF(refused, NULL, coalesce(found, 0)) AS difference_count",
            "IF(refused, NULL, moved IS NULL) AS same_order",
        )
    )


def _difference_struct(difference: Sql, field: Sql = "''", **values: Sql) -> Sql:
    typed_values = {
        name: f"{dtype}({values.get(name, 'NULL')})"
        for name, dtype in _VALUE_TYPES.items()
    }
    return struct(field=field, difference=difference, **typed_values)


def _explode_differences(
    checks: Mapping[str, Sql],
    types: Mapping[str, str],
    display_names: Mapping[str, str],
) -> Sql:
    """Build a SQL generator over aligned rows that emits one row if a side is missing, else one per differing field."""

    def build_field_diff(name: str) -> Sql:
        value_type = "text" if types[name] in ("string", "boolean") else "number"
        values = {
            f"{side}_{value_type}": f"{side}.{name}" for side in ("original", "current")
        }
        return f"IF({checks[name]}, {_difference_struct(literal('changed'), literal(display_names.get(name, name)), **values)}, NULL)"

    return f"inline(IF({IN_BOTH}, array_compact({array(map(build_field_diff, checks))}), array({_difference_struct(PRESENCE)})))"
