"""Normalize requested weights over the score components available for each upload."""

from pyspark.sql import DataFrame

from doordrop.categories import USES_VEHICLE_SCORE
from doordrop.errors import ErrorCode
from doordrop.functions.sql import (
    EPSILON,
    Sql,
    with_columns,
    case_when,
    literal,
    is_in_null_safe,
    struct,
)
from doordrop.schema import COMPONENTS, HEADINGS, headings

# Weights must sum to within 0.01 of 1, plus a margin for floating-point error.
SUM_TOLERANCE = 0.010000001


def weights_error(count: Sql, weight_sum: Sql) -> Sql:
    """Return an error code if the weights are missing or don't sum to 1, otherwise null."""
    return case_when(
        (f"{count} = 0", ErrorCode.WEIGHTS_REQUIRED),
        (f"abs({weight_sum} - 1) > {literal(SUM_TOLERANCE)}", ErrorCode.WEIGHTS_SUM),
    )


def is_available_component(component: Sql) -> Sql:
    """Check whether a component is a column of the upload or a derived score allowed for it.

    A derived score keeps its weight even when it can't be computed.
    """
    return f"""(coalesce(array_contains(headers, {component}), false)
        OR {is_in_null_safe(component, headings(("penetration_score", "match_score")))}
        OR ({component} = {literal(HEADINGS["vehicle_score"])} AND {USES_VEHICLE_SCORE}))"""


def normalized_weight(weight: Sql, total: Sql, count: Sql) -> Sql:
    """Divide a weight by ``total``, clamping negatives to 0. Fall back to ``1 / count`` if all are 0."""
    return f"IF({total} > {EPSILON}, greatest({weight}, 0D) / {total}, 1D / {count})"


def available_weight_totals(weights: Sql) -> Sql:
    """Compute the ``total`` and ``count`` of the weights for available components."""
    available_weights = f"map_values(map_filter({weights}, (component, weight) -> {is_available_component('component')}))"
    merge_expr = struct(
        total="so_far.total + greatest(weight, 0D)", count="so_far.count + 1"
    )
    return f"aggregate({available_weights}, {struct(total='0D', count='0')}, (so_far, weight) -> {merge_expr})"


def term_weights(weights: Sql, totals: Sql) -> Sql:
    """Return the effective weights as an array in ``COMPONENTS`` order.

    ``totals`` is the result of :func:`available_weight_totals`. A column that the run doesn't scale
    has no score term, so its weight is dropped rather than redistributed.
    """
    has_term = f"(array_contains(scaled, heading) OR heading = {literal(HEADINGS['match_score'])})"
    weight = f"{weights}[heading]"
    return f"""transform({literal(headings(COMPONENTS))}, heading -> IF(
        {weight} IS NOT NULL AND {has_term},
        {normalized_weight(weight, f"{totals}.total", f"{totals}.count")}, 0D))"""


def effective_weights(jobs: DataFrame) -> DataFrame:
    """Return one row per requested weight, redistributing the weights of missing columns."""
    entries = with_columns(jobs, _kept=available_weight_totals("weights")).selectExpr(
        "*", "explode(weights) AS (component, weight)"
    )
    return with_columns(entries, kept=is_available_component("component")).selectExpr(
        "upload_id",
        "component",
        "weight",
        "kept",
        f"IF(kept, {normalized_weight('weight', '_kept.total', '_kept.count')}, NULL) AS effective_weight",
    )
