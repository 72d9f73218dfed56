"""Compute a composite score from each route's scaled columns and rank routes within each upload.

A *run* is an accepted report together with its settings. All statistics are computed per run, so runs
are independent of each other.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from doordrop.categories import DEFAULT_PRESET, USES_VEHICLE_SCORE
from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    case_when,
    literal,
    struct,
    total,
)
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.derived import PENETRATION_SCORE
from doordrop.operators.eligibility import INCLUDED, LIMIT_CONTEXT, mark_eligibility
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.joins import join_uploads
from doordrop.operators.profiles import (
    PROFILE_CONTEXT,
    with_attribute_values,
    match_score,
    run_driver_expr,
    with_ideals,
    with_profile_settings,
)
from doordrop.operators.scaling import (
    CLIPPED_CELLS,
    column_fences,
    scale_range_exprs,
    scaled,
    with_quartiles,
)
from doordrop.operators.specs import has
from doordrop.operators.weights import (
    effective_weights,
    available_weight_totals,
    term_weights,
)
from doordrop.schema import (
    COMPONENTS,
    DRIVERS,
    HEADINGS,
    PENETRATION_INPUTS,
    PREDICTORS,
    ROUTE_HEADERS,
    SCALABLE_COLUMNS,
    SHARES,
    headings,
)
from doordrop.settings import Preset
from doordrop.sources.scratch import materialize

SCORE_INPUTS = (*PREDICTORS, *SHARES, "selected")
RANKING_COLUMNS = (
    "row_no",
    "geocode",
    "composite_score",
    "status",
    "penetration_flag",
    "route_rank",
)

# The unweighted score term for each component. Distance is inverted so nearer routes score higher, and
# a null distance gets the maximum value.
TERMS = {column: f"coalesce(norms.{column}, 0D)" for column in SCALABLE_COLUMNS} | {
    "distance_miles": "(1D - norms.distance_miles)",
    "match_score": "coalesce(match_score, 0D)",
}

# Included routes first, then score descending. Round to nine decimals so floating-point error can't break ties.
RANK_ORDER = (f"status != '{INCLUDED}'", "-floor(composite_score * 1e9 + 0.5D)")

SCORE_RANGE = {"low": "min(composite_score)", "high": "max(composite_score)"}

_ROW_COLUMNS = (
    *ROUTE_HEADERS,
    "penetration_score",
    "vehicle_score",
    "penetration_flag",
)
_IS_TOP_QUARTILE = f"{run_driver_expr()} >= {run_driver_expr('{}_quartiles[2]')}"


def plan_runs(accepted_reports: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Add profile settings, ``scaled`` headings and ``term_weights`` to accepted reports.

    The preset determines which columns are scaled, regardless of the job's weights. Unknown presets
    fall back to the default preset.
    """
    preset_cases = [(is_preset(preset), list(preset.weights)) for preset in presets]
    default_cases = [
        (f"category = {literal(preset.category)}", list(preset.weights))
        for preset in presets
        if preset.name == DEFAULT_PRESET
    ]
    runs = with_columns(
        with_profile_settings(accepted_reports),
        scaled=scaled_headings(case_when(*preset_cases, *default_cases, otherwise=[])),
        _kept=available_weight_totals("weights"),
    )
    return with_columns(runs, term_weights=term_weights("weights", "_kept")).drop(
        "_kept"
    )


def is_preset(preset: Preset) -> Sql:
    """Return a predicate that matches reports using this preset. Assumes a known category."""
    return (
        f"(category = {literal(preset.category)} AND preset <=> {literal(preset.name)})"
    )


def scaled_headings(preset_components: Sql) -> Sql:
    """Return an expression for the headings to scale, given an array of the preset's components."""
    predictors = literal(
        [HEADINGS[column] for column in PREDICTORS if column != "distance_miles"]
    )
    preset_independent_rules = {
        "distance_miles": "true",
        "penetration_score": " AND ".join(map(has, PENETRATION_INPUTS)),
        "vehicle_score": USES_VEHICLE_SCORE,
    }
    extra_headings = array(
        case_when((condition, HEADINGS[column]))
        for column, condition in preset_independent_rules.items()
    )
    available_predictors = f"array_intersect({predictors}, headers)"
    return f"concat(array_intersect({available_predictors}, {preset_components}), array_compact({extra_headings}))"


def with_score_terms(
    route_rows: DataFrame,
    runs: DataFrame,
    finalize: Callable[[DataFrame, GroupStrategy], DataFrame],
    passthrough_columns: Sequence[str] = (),
    fenced: bool = False,
    **run_exprs: Sql,
) -> DataFrame:
    """Compute each route's score terms and apply ``finalize`` to the result.

    ``finalize`` runs while the rows are still grouped by upload, so ranking needs no additional
    shuffle. Besides ``upload_id`` and ``row_no`` it can use:

    * ``status``, ``match_score``, and each scalable column with its ``<column>_quartiles``;
    * the structs ``norms`` and ``ideals``, and the array ``fences`` if ``fenced`` is set;
    * the struct ``route``, with the cleaned ``passthrough_columns``;
    * ``category``, ``term_weights`` and the named ``run_exprs``, which are SQL expressions over ``runs``.

    Columns are packed into structs because windows and sorts copy a struct as a single value.
    """

    def compute_terms(rows: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        routes = with_quartiles(
            _derive_route_features(
                rows, runs, per_upload, passthrough_columns, run_exprs
            ),
            per_upload,
            SCALABLE_COLUMNS,
        )
        routes = with_columns(
            routes,
            **scale_range_exprs(SCALABLE_COLUMNS),
            leads=_IS_TOP_QUARTILE,
            fences=_fences() if fenced else "NULL",
        )
        routes = with_ideals(with_columns(routes, norms=_norms()), per_upload)
        return finalize(with_columns(routes, match_score=match_score()), per_upload)

    return apply_by_group_size(
        _select_inputs(route_rows, passthrough_columns),
        "upload_id",
        compute_terms,
        clean_routes,
        needed=runs,
    )


def _select_inputs(
    route_rows: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    required_columns = {*SCORE_INPUTS, *passthrough_columns}
    return route_rows.selectExpr(
        "upload_id", "row_no", *(c for c in ROUTE_HEADERS if c in required_columns)
    )


def _derive_route_features(
    routes: DataFrame,
    runs: DataFrame,
    per_upload: GroupStrategy,
    passthrough_columns: Sequence[str],
    run_exprs: Mapping[str, Sql],
) -> DataFrame:
    """Join cleaned routes to their run settings and derive the row-level features."""
    scale_flags = struct(
        **{
            name: f"array_contains(scaled, {literal(HEADINGS[name])})"
            for name in SCALABLE_COLUMNS
        }
    )
    run_exprs = {"term_weights": "term_weights", "scales": scale_flags, **run_exprs}
    settings = runs.selectExpr(
        "upload_id",
        *PROFILE_CONTEXT,
        *LIMIT_CONTEXT,
        *(f"{sql} AS {name}" for name, sql in run_exprs.items()),
    )
    routes = with_columns(
        mark_eligibility(with_attribute_values(per_upload.attach(routes, settings))),
        penetration_score=f"IF(scales.penetration_score, {PENETRATION_SCORE}, NULL)",
    )
    profile_columns = ("category", "comparable", "ideals", "driver_no", "children")
    passthrough_exprs = (
        [f"struct({', '.join(passthrough_columns)}) AS route"]
        if passthrough_columns
        else []
    )
    return per_upload.pin(
        routes.selectExpr(
            "upload_id",
            "row_no",
            "status",
            *SCALABLE_COLUMNS,
            *profile_columns,
            *run_exprs,
            *passthrough_exprs,
        )
    )


def _norms() -> Sql:
    """Build the ``norms`` struct. Unscaled columns are null, except penetration score (0), which reports always show."""
    unscaled_defaults = {"penetration_score": "0D"}
    return struct(
        **{
            name: f"IF(scales.{name}, {scaled(name)}, {unscaled_defaults.get(name, 'NULL')})"
            for name in SCALABLE_COLUMNS
        }
    )


def _fences() -> Sql:
    """Build the ``fences`` array, with nulls for columns that the run doesn't scale."""
    return array(
        f"IF(scales.{name}, {fence}, NULL)"
        for name in SCALABLE_COLUMNS
        for fence in column_fences(name)
    )


def weighted_sum(weights: Sql, terms: Sequence[Sql] = tuple(TERMS.values())) -> Sql:
    """Return an expression for the weighted sum of ``terms``. ``weights`` is an array in ``COMPONENTS`` order."""
    return total(f"{weights}[{index}] * {term}" for index, term in enumerate(terms))


# A route's composite score. Requires its score terms and the ``term_weights`` column.
COMPOSITE_SCORE = weighted_sum("term_weights")


def score(
    route_rows: DataFrame,
    runs: DataFrame,
    columns: Sequence[str] = (),
    enrich: Callable[[DataFrame, GroupStrategy], DataFrame] = lambda routes, _: routes,
) -> DataFrame:
    """Score and rank the routes of planned runs.

    Returns ``upload_id``, ``row_no``, ``composite_score``, ``status``, ``route_rank`` and the upload's
    ``route_count``. ``columns`` adds any column that has a report heading, the route's ``clipped`` cells,
    or a column that ``enrich`` derives from the scored rows of :func:`with_score_terms`.
    """
    output_columns = list(
        dict.fromkeys(("upload_id", "row_no", *columns, "composite_score", "status"))
    )
    passthrough_columns = [
        column for column in output_columns if column in _ROW_COLUMNS
    ]
    top_level_columns = dict.fromkeys(
        while_scoring(column).partition(".")[0] for column in output_columns
    )

    def score_and_rank(routes: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        clipped_exprs = (
            {"clipped": CLIPPED_CELLS} if "clipped" in output_columns else {}
        )
        scored = with_columns(routes, composite_score=COMPOSITE_SCORE, **clipped_exprs)
        enriched = enrich(scored, per_upload).selectExpr(*top_level_columns)
        ranked = per_upload.with_rank(
            enriched, "route_rank", [*RANK_ORDER, "row_no"], row_id="row_no"
        )
        return per_upload.regroup(ranked, "route_rank")

    return with_score_terms(
        route_rows,
        runs,
        score_and_rank,
        passthrough_columns,
        fenced="clipped" in output_columns,
    ).selectExpr(
        *(f"{while_scoring(column)} AS {column}" for column in output_columns),
        "route_rank",
        "group_size AS route_count",
    )


def while_scoring(column: str) -> Sql:
    """Resolve an output column to its field path in the intermediate rows of :func:`with_score_terms`."""
    if column in _ROW_COLUMNS:
        return f"route.{column}"
    return (
        f"norms.{column.removesuffix('_norm')}" if column.endswith("_norm") else column
    )


def with_score_range(scored: DataFrame, per_upload: GroupStrategy) -> DataFrame:
    """Add a ``score_range`` struct with the upload's minimum (``low``) and maximum (``high``) score."""
    return with_columns(
        per_upload.with_aggregates(scored, **SCORE_RANGE),
        score_range="struct(low, high)",
    ).drop(*SCORE_RANGE)


def route_terms(route_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each route's ``composite_score`` and its ``terms`` in ``COMPONENTS`` order, without ranking."""

    def select_terms(routes: DataFrame, _: GroupStrategy) -> DataFrame:
        return routes.selectExpr(
            "upload_id",
            "row_no",
            "route.geocode",
            "category",
            "match_score",
            f"{array(TERMS.values())} AS terms",
            f"{COMPOSITE_SCORE} AS composite_score",
        )

    return with_score_terms(route_rows, runs, select_terms, ["geocode"])


def compute_contributions(route_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per route and positively weighted component, with its contribution (weight * term)."""
    positive_weights = effective_weights(runs).filter("effective_weight > 0")
    term_index = f"int(array_position({literal(headings(COMPONENTS))}, component)) - 1"
    route_components = join_uploads(
        route_terms(route_rows, runs),
        with_columns(positive_weights, slot=term_index),
        sized_like=route_rows,
    )
    return with_columns(
        route_components, term="coalesce(get(terms, slot), 0D)"
    ).selectExpr(
        "upload_id",
        "row_no",
        "component",
        "effective_weight",
        "term",
        "effective_weight * term AS contribution",
    )


def score_pooled(route_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Score routes using scaling statistics pooled across a category's runs, and rank within the category.

    Weights, ideals and filters still apply per run.
    """
    pooled_runs = with_columns(runs, scaled=literal(headings(SCALABLE_COLUMNS)))
    key_columns = ("upload_id", "row_no", "category")

    def compute_match_scores(rows: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        routes = with_quartiles(
            _derive_route_features(rows, pooled_runs, per_upload, (), {}),
            per_upload,
            DRIVERS,
        )
        return with_ideals(
            with_columns(routes, leads=_IS_TOP_QUARTILE), per_upload
        ).selectExpr(
            *key_columns,
            *SCALABLE_COLUMNS,
            f"{match_score()} AS match_score",
            "term_weights",
            "status",
        )

    def score_and_rank(routes: DataFrame, per_category: GroupStrategy) -> DataFrame:
        norms = struct(**{name: scaled(name) for name in SCALABLE_COLUMNS})
        routes_with_ranges = with_columns(
            with_quartiles(routes, per_category, SCALABLE_COLUMNS),
            **scale_range_exprs(SCALABLE_COLUMNS),
        )
        scored = with_columns(routes_with_ranges, norms=norms).selectExpr(
            *key_columns, f"{COMPOSITE_SCORE} AS composite_score", "status"
        )
        sort_keys = [*RANK_ORDER, "upload_id", "row_no"]
        return per_category.with_rank(scored, "pooled_rank", sort_keys).drop(
            "group_size"
        )

    route_features = materialize(
        apply_by_group_size(
            _select_inputs(route_rows),
            "upload_id",
            compute_match_scores,
            clean_routes,
            needed=runs,
        )
    )
    return apply_by_group_size(route_features, "category", score_and_rank)
