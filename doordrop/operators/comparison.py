"""Compare the routes, summaries and dashboards of pairs of runs.

``pairs`` has the columns ``pair_id``, ``original_id``, ``current_id`` and ``float_tolerance``.
"""

from collections.abc import Sequence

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
    total,
)
from doordrop.operators.joins import STORED_ROUTE_COUNT, SaltedJoin
from doordrop.operators.specs import has
from doordrop.schema import headings

DEFAULT_TOLERANCE = 1e-6
# Floating-point sums of large amounts differ in their last digits depending on summation order.
RELATIVE_TOLERANCE = 1e-12

PRESENCE = case_when(
    ("current IS NULL", "original_only"),
    ("original IS NULL", "current_only"),
    otherwise="both",
)
IN_BOTH = "original IS NOT NULL AND current IS NOT NULL"
_DIFF_COUNTS = ("key_diffs", "cell_diffs", "summary_diffs", "dashboard_diffs")
# Approximate maximum row counts of a summary and a dashboard, regardless of run size. Used only to size joins.
_SUMMARY_LINES, _DASHBOARD_FIGURES = 20, 120


def align_runs(
    rows: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order_by: Sql = "0",
    sized_like: DataFrame | None = None,
    row_count: Sql = "count(*)",
) -> DataFrame:
    """Return one row per pair and key in either run, with ``fields`` in the structs ``original`` and ``current``.

    A side is null if its run lacks the key. Duplicate keys resolve to the row with the highest ``order_by``.
    ``sized_like`` is a cheap DataFrame used to size the join. It either has the same number of rows per
    upload as ``rows``, or provides that number through the aggregate ``row_count``.
    """
    sides = _explode_pair_sides(pairs)
    salted_join = SaltedJoin(
        "upload_id", rows if sized_like is None else sized_like, sides, row_count
    )
    last_record = f"max_by(struct({', '.join(fields)}), {order_by})"
    return aggregate_by(
        salted_join(rows, sides, ", ".join([*keys, order_by])),
        ["pair_id", *keys],
        original=f"{last_record} FILTER (WHERE is_original)",
        current=f"{last_record} FILTER (WHERE NOT is_original)",
    )


def _explode_pair_sides(pairs: DataFrame) -> DataFrame:
    sides = [
        struct(upload_id="original_id", is_original="true"),
        struct(upload_id="current_id", is_original="false"),
    ]
    return pairs.selectExpr("pair_id", f"inline({array(sides)})")


def _route_size_options(comparable: DataFrame) -> dict:
    """Return :func:`align_runs` sizing options based on the route counts from :func:`get_comparable_pairs`."""
    sizes = (
        struct(upload_id=f"{side}_id", route_count=f"{side}_count")
        for side in ("original", "current")
    )
    return {
        "sized_like": comparable.selectExpr(f"inline({array(sizes)})"),
        "row_count": STORED_ROUTE_COUNT,
    }


def _fixed_size_options(rows: int, pairs: DataFrame) -> dict:
    """Return :func:`align_runs` sizing options for a table with approximately ``rows`` rows per run."""
    return {"sized_like": get_paired_upload_ids(pairs), "row_count": f"max({rows}L)"}


def differs(field: str, tolerance: Sql | None = None) -> Sql:
    """Build a null-safe predicate that is true when ``field`` differs between the sides of an aligned row."""
    original = f"original.{field}"
    current = f"current.{field}"
    not_equal = f"NOT {original} <=> {current}"
    return (
        f"({not_equal})"
        if tolerance is None
        else f"coalesce(abs({original} - {current}) > {tolerance}, {not_equal})"
    )


def _amount_differs(field: str, tolerance: Sql) -> Sql:
    magnitude = f"greatest(abs(original.{field}), abs(current.{field}))"
    return differs(field, f"{tolerance} + {RELATIVE_TOLERANCE} * {magnitude}")


# Mismatch predicate for each field of a profile note or audit line.
SUMMARY_CHECKS = {
    name: differs(name)
    for name in ("profile_mode", "has_outliers", "clipped_count", "preview")
} | {
    name: _amount_differs(name, literal(EPSILON))
    for name in ("ideal", "lower_fence", "upper_fence")
}


def align_routes(
    routes: DataFrame, comparable: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Align ranked routes by geocode, treating a null geocode as ``''`` and keeping the last-ranked duplicate."""
    keyed = routes.fillna({"geocode": ""})
    return align_runs(
        keyed,
        comparable,
        ["geocode"],
        ["row_no", *columns],
        "route_rank",
        **_route_size_options(comparable),
    )


def align_summaries(notes: DataFrame, audit: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align profile notes and audit lines by their ``label``."""
    lines = notes.withColumnRenamed("note", "label").unionByName(
        audit.withColumnRenamed("heading", "label"), allowMissingColumns=True
    )
    return align_runs(
        lines,
        pairs,
        ["label"],
        list(SUMMARY_CHECKS),
        **_fixed_size_options(_SUMMARY_LINES, pairs),
    )


def get_paired_upload_ids(pairs: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of both sides of each pair."""
    return _explode_pair_sides(pairs).select("upload_id")


def get_comparable_pairs(
    pairs: DataFrame, reports: DataFrame, content_key: Sql = "upload_id"
) -> DataFrame:
    """Return the pairs whose runs both have a geocode column, with their common headings in ``shared``.

    ``is_identical`` is true if the expression ``content_key`` has the same value for both. ``original_count``
    and ``current_count`` are their route counts, used to size joins without scanning the routes.
    """
    reports_with_geocode = reports.filter(has("geocode"))
    for side in ("original", "current"):
        metadata = struct(
            placed="placed", content=content_key, route_count="route_count"
        )
        pairs = pairs.join(
            reports_with_geocode.selectExpr(
                f"upload_id AS {side}_id", f"{metadata} AS {side}"
            ),
            f"{side}_id",
        )
    return with_columns(
        pairs,
        shared="array_intersect(original.placed, current.placed)",
        is_identical="original.content <=> current.content",
        original_count="original.route_count",
        current_count="current.route_count",
    ).drop("original", "current")


def compare_keys(routes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return which of each pair's reports contain each geocode. A null geocode is treated as ``''``."""
    keys = routes.select("upload_id", "geocode").fillna({"geocode": ""}).distinct()
    sides = _explode_pair_sides(pairs)
    presence = case_when(
        ("every(is_original)", "original_only"),
        ("NOT any(is_original)", "current_only"),
        otherwise="both",
    )
    pair_keys = SaltedJoin("upload_id", routes, sides)(keys, sides, "geocode")
    return aggregate_by(pair_keys, ["pair_id", "geocode"], presence=presence)


def compare_routes(
    routes: DataFrame, comparable: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each pair's unmatched geocodes, matched geocodes and ``mismatches`` per shared heading."""
    types = dict(routes.dtypes)
    mismatch_counts = array(
        f"count_if({IN_BOTH} AND {differs(name, None if types[name] == 'string' else literal(EPSILON))})"
        for name in columns
    )
    pair_counts = aggregate_by(
        align_routes(routes, comparable, columns),
        ["pair_id"],
        key_diffs=f"count_if(NOT ({IN_BOTH}))",
        compared_count=f"count_if({IN_BOTH})",
        by_heading=f"map_from_arrays({literal(headings(tuple(columns)))}, {mismatch_counts})",
    )
    mismatch = struct(
        heading="heading", mismatch_count="coalesce(by_heading[heading], 0L)"
    )
    return comparable.join(pair_counts, "pair_id", "left").selectExpr(
        "pair_id",
        "coalesce(key_diffs, 0) AS key_diffs",
        "coalesce(compared_count, 0) AS compared_count",
        f"transform(shared, heading -> {mismatch}) AS mismatches",
    )


def diff_summaries(
    notes: DataFrame, audit: DataFrame, comparable: DataFrame
) -> DataFrame:
    """Count the differing fields of profile notes and audit lines, per pair and label."""
    return align_summaries(notes, audit, comparable).selectExpr(
        "pair_id",
        "label",
        f"{PRESENCE} AS presence",
        f"IF({IN_BOTH}, {total(f'int({check})' for check in SUMMARY_CHECKS.values())}, 1) AS diff_count",
    )


def diff_dashboards(dashboards: DataFrame, comparable: DataFrame) -> DataFrame:
    """Return the dashboard values that differ beyond each pair's tolerance. ``$`` in labels is ignored."""
    tolerance = f"coalesce(float_tolerance, {DEFAULT_TOLERANCE})"
    label_differs = f"NOT replace(original.label, '$') <=> replace(current.label, '$') OR {differs('detail')}"
    diff_type = case_when(
        (label_differs, "label"), (_amount_differs("amount", tolerance), "amount")
    )
    size_options = _fixed_size_options(_DASHBOARD_FIGURES, comparable)
    return (
        align_runs(
            dashboards,
            comparable,
            ["panel", "place"],
            ["label", "amount", "detail"],
            **size_options,
        )
        .join(comparable.select("pair_id", "float_tolerance"), "pair_id")
        .selectExpr(
            "pair_id",
            "panel",
            "place",
            f"IF({IN_BOTH}, {diff_type}, {PRESENCE}) AS difference",
            "original.label AS original_label",
            "current.label AS current_label",
            "original.amount AS original_amount",
            "current.amount AS current_amount",
        )
        .filter("difference IS NOT NULL")
    )


def reordered_pairs(routes: DataFrame, comparable: DataFrame) -> DataFrame:
    """Return the ``pair_id`` of each pair whose runs have different geocodes at any rank."""
    aligned = align_runs(
        routes,
        comparable,
        ["route_rank"],
        ["geocode"],
        **_route_size_options(comparable),
    )
    return aligned.filter("NOT original <=> current").select("pair_id").distinct()


def verdicts(
    pairs: DataFrame,
    routes: DataFrame,
    summaries: DataFrame,
    dashboards: DataFrame,
    reordered: DataFrame,
) -> DataFrame:
    """Aggregate the differences into one verdict per pair. A change in order alone doesn't break parity."""
    cell_diffs = (
        "aggregate(mismatches.mismatch_count, 0L, (so_far, count) -> so_far + count)"
    )
    diff_counts = (
        routes.selectExpr("pair_id", "key_diffs", f"{cell_diffs} AS cell_diffs")
        .join(
            aggregate_by(summaries, ["pair_id"], summary_diffs="sum(diff_count)"),
            "pair_id",
            "left",
        )
        .join(
            aggregate_by(dashboards, ["pair_id"], dashboard_diffs="count(*)"),
            "pair_id",
            "left",
        )
        .join(with_columns(reordered, same_order="false"), "pair_id", "left")
        .fillna({"summary_diffs": 0, "dashboard_diffs": 0, "same_order": True})
    )
    verdict = case_when(
        ("key_diffs IS NULL", "not_comparable"),
        (f"{total(_DIFF_COUNTS)} = 0", "parity"),
        otherwise="different",
    )
    return (
        pairs.select("pair_id")
        .join(diff_counts, "pair_id", "left")
        .selectExpr("pair_id", f"{verdict} AS verdict", *_DIFF_COUNTS, "same_order")
    )


def rank_shifts(
    routes: DataFrame, pairs: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Compare the rank, score and status of geocodes in both runs. A positive ``rank_gain`` is an improvement."""
    fields = ["route_rank", "composite_score", "status"]
    return (
        align_runs(
            routes.filter("geocode IS NOT NULL"),
            pairs,
            ["geocode"],
            fields,
            "route_rank",
            sized_like,
        )
        .filter(IN_BOTH)
        .selectExpr(
            "pair_id",
            "geocode",
            "original.route_rank AS original_rank",
            "current.route_rank AS current_rank",
            "original.route_rank - current.route_rank AS rank_gain",
            "original.composite_score AS original_score",
            "current.composite_score AS current_score",
            "original.status != current.status AS status_changed",
        )
    )
