"""Rescore reports under alternative settings. Each report is cleaned and scaled only once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doordrop.categories import NO_HISTORY_PRESET
from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    with_columns,
    case_when,
    literal,
    lookup,
    is_in_null_safe,
    struct,
    aggregate_by,
)
from doordrop.operators.groups import GroupStrategy, prefilter_by_key_hash
from doordrop.operators.joins import SaltedJoin
from doordrop.operators.profiles import (
    MEDIAN,
    top_route_values,
    learned_ideals,
    match_score,
)
from doordrop.operators.roi import (
    RATE_INPUTS,
    ROUTE_KEY,
    make_campaign_joiner,
    sum_exprs,
    with_rates,
)
from doordrop.operators.scoring import (
    RANK_ORDER,
    COMPOSITE_SCORE,
    TERMS,
    scaled_headings,
    weighted_sum,
    with_score_terms,
)
from doordrop.operators.screening import AVAILABLE_DRIVERS, settings_error
from doordrop.operators.specs import has
from doordrop.operators.weights import (
    is_available_component,
    available_weight_totals,
    term_weights,
)
from doordrop.schema import (
    COMPONENTS,
    DRIVERS,
    HEADINGS,
    PREDICTORS,
    SCALABLE_COLUMNS,
    headings,
)
from doordrop.settings import Preset
from doordrop.sources.scratch import materialize

# Maximum difference between recovered and known scores that still counts as a close match.
SCORE_TOLERANCE = 1e-6

_IN_TOP_QUARTILE = "route_rank <= (route_count + 3) DIV 4"


def score_scenarios(
    route_rows: DataFrame,
    runs: DataFrame,
    scenarios: DataFrame,
    scenario_weights: DataFrame,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Rescore and rerank each run with the weights of each of its scenarios, leaving other settings unchanged."""
    weights_by_scenario = _scenario_term_weights(runs, scenarios, scenario_weights)
    salted_join = SaltedJoin("upload_id", route_rows, scenarios)
    output_columns = ("row_no", "upload_id", *columns)

    def score_and_rank(routes: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        passthrough_exprs = (f"route.{column}" for column in columns)
        terms = routes.selectExpr(
            "row_no", "upload_id", *passthrough_exprs, "status", "norms", "match_score"
        )
        scenario_routes = salted_join(
            terms, weights_by_scenario, "row_no", hint="merge"
        )
        scored = scenario_routes.selectExpr(
            "scenario_id",
            *output_columns,
            "status",
            f"{COMPOSITE_SCORE} AS composite_score",
        )
        return per_upload.with_rank(
            scored, "route_rank", [*RANK_ORDER, "row_no"], within=["scenario_id"]
        )

    # Scenario IDs and run settings, like the weights, grow with the number of uploads, so neither is broadcast.
    # The join with the weights drops the prefilter's few false positives (runs without a scenario).
    candidate_runs = prefilter_by_key_hash(runs, "upload_id", scenarios).hint("merge")
    ranked = with_score_terms(route_rows, candidate_runs, score_and_rank, columns)
    return ranked.withColumnRenamed("group_size", "route_count")


def _scenario_term_weights(
    runs: DataFrame, scenarios: DataFrame, scenario_weights: DataFrame
) -> DataFrame:
    """Compute ``term_weights`` for each scenario with at least one component available in its accepted report.

    All inputs grow with the number of uploads, but are so much smaller on disk than in memory that Spark would
    collect them on the driver for a broadcast join. The merge hints force sort-merge joins instead.
    """
    scenario_runs = scenarios.select("scenario_id", "upload_id").join(
        runs.select("upload_id", "category", "headers", "scaled").hint("merge"),
        "upload_id",
    )
    # Collect only the few components that can have a term; the others still count towards the totals.
    weight_entries = f"collect_list(struct(component, weight)) FILTER (WHERE {is_in_null_safe('component', headings(COMPONENTS))})"
    totals = aggregate_by(
        scenario_weights.join(scenario_runs.hint("merge"), "scenario_id").filter(
            is_available_component("component")
        ),
        ["scenario_id", "upload_id", "scaled"],
        weights=f"map_from_entries({weight_entries})",
        kept=struct(total="sum(greatest(weight, 0D))", count="count(*)"),
    )
    return totals.selectExpr(
        "scenario_id", "upload_id", f"{term_weights('weights', 'kept')} AS term_weights"
    )


def rank_stability(scenario_scores: DataFrame) -> DataFrame:
    """Summarize each route's rank and score across its report's scenarios."""
    return aggregate_by(
        scenario_scores,
        ["upload_id", "row_no"],
        scenario_count="count(*)",
        best_rank="min(route_rank)",
        worst_rank="max(route_rank)",
        mean_score="avg(composite_score)",
        top_quarter_count=f"count_if({_IN_TOP_QUARTILE})",
    )


def backtest(
    scenario_scores: DataFrame, campaigns: DataFrame, summary: DataFrame
) -> DataFrame:
    """Aggregate the actual results of each scenario's top-quartile routes per campaign file."""
    top_routes = materialize(
        scenario_scores.filter(_IN_TOP_QUARTILE)
        .select("upload_id", "scenario_id", "geocode")
        .distinct()
    )
    results = make_campaign_joiner(top_routes, campaigns)(top_routes).join(
        summary, ROUTE_KEY, "left"
    )
    totals = aggregate_by(
        results.withColumnRenamed("upload_id", "roi_upload_id"),
        ["scenario_id", "roi_upload_id"],
        picked_count="count(geocode)",
        mailed_count="count(times_mailed)",
        **sum_exprs(*RATE_INPUTS),
    )
    return with_rates(totals)


@dataclass(frozen=True)
class _Candidate:
    """A preset and driver combination, with the name of its score column."""

    preset: str
    driver: str
    column: str

    def described(self, **fields: Sql) -> Sql:
        return struct(
            preset=literal(self.preset), driver=literal(HEADINGS[self.driver]), **fields
        )


def _candidate_scores(
    route_rows: DataFrame,
    runs: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str] = (),
) -> tuple[DataFrame, list[_Candidate]]:
    """Return routes with one score column per candidate (null if invalid for the report), and the candidates."""
    preset_names = sorted({preset.name for preset in presets} - {NO_HISTORY_PRESET})
    candidates = [
        _Candidate(name, driver, f"score_{index}_{driver}")
        for index, name in enumerate(preset_names)
        for driver in DRIVERS
    ]
    weight_columns = {
        name: f"weights_{index}" for index, name in enumerate(preset_names)
    }
    reports = with_columns(
        runs.filter(f"size({AVAILABLE_DRIVERS}) > 0"),
        scaled=scaled_headings(literal(headings(PREDICTORS))),
    )
    for name, column in weight_columns.items():
        reports = _with_preset_weights(reports, column, name, presets)
    run_exprs = {column: column for column in weight_columns.values()}
    run_exprs["learns"] = struct(**{driver: has(driver) for driver in DRIVERS})

    def score_candidates(routes: DataFrame, per_upload: GroupStrategy) -> DataFrame:
        # Apply weights first, so the median step carries two values per preset instead of all norms and weights.
        routes = with_columns(
            routes,
            **{
                f"{w}_rest": weighted_sum(w, [TERMS[name] for name in SCALABLE_COLUMNS])
                for w in weight_columns.values()
            },
            **{
                f"{w}_match": f"{w}[{len(SCALABLE_COLUMNS)}]"
                for w in weight_columns.values()
            },
        )
        top_route_exprs = {}
        for driver in DRIVERS:
            top_route_exprs |= top_route_values(
                driver, f"{driver} >= {driver}_quartiles[2]"
            )
        ideals = {f"{driver}_ideals": learned_ideals(driver) for driver in DRIVERS}
        routes = with_columns(
            per_upload.with_quantiles(routes, top_route_exprs, [MEDIAN]), **ideals
        )
        routes = with_columns(
            routes,
            **{
                f"match_{d}": f"IF(learns.{d}, coalesce({match_score(f'{d}_ideals')}, 0D), NULL)"
                for d in DRIVERS
            },
        )
        score_exprs = (
            f"{weight_columns[c.preset]}_rest + {weight_columns[c.preset]}_match * match_{c.driver} AS {c.column}"
            for c in candidates
        )
        return routes.selectExpr(
            "upload_id",
            "row_no",
            *(f"route.{column}" for column in columns),
            *score_exprs,
        )

    # A sort-merge join sorts the routes before the preset weights widen them; a broadcast join would sort them after.
    return (
        with_score_terms(
            route_rows, reports.hint("merge"), score_candidates, columns, **run_exprs
        ),
        candidates,
    )


def _with_preset_weights(
    reports: DataFrame, column: str, preset_name: str, presets: Sequence[Preset]
) -> DataFrame:
    """Add a preset's ``term_weights`` as ``column``, or null if the report fails validation with that preset."""
    weights = lookup(
        "category",
        {
            preset.category: preset.weights
            for preset in presets
            if preset.name == preset_name
        },
    )
    is_valid = f"{weights} IS NOT NULL AND {settings_error(literal(preset_name), weights)} IS NULL"
    # Precompute the totals; inlined in the weights expression, they would be recomputed for every component.
    reports_with_totals = with_columns(reports, _kept=available_weight_totals(weights))
    return with_columns(
        reports_with_totals,
        **{column: f"IF({is_valid}, {term_weights(f'({weights})', '_kept')}, NULL)"},
    ).drop("_kept")


def preset_driver_scores(
    route_rows: DataFrame, runs: DataFrame, presets: Sequence[Preset]
) -> DataFrame:
    """Score each report with every preset that supports learned profiles, once per available driver."""
    scores, candidates = _candidate_scores(route_rows, runs, presets)
    candidate_structs = array(
        candidate.described(composite_score=candidate.column)
        for candidate in candidates
    )
    return (
        scores.selectExpr("upload_id", "row_no", f"inline({candidate_structs})")
        .filter("composite_score IS NOT NULL")
        .select("upload_id", "preset", "driver", "row_no", "composite_score")
    )


def recover_settings(
    route_rows: DataFrame,
    runs: DataFrame,
    presets: Sequence[Preset],
    known_scores: DataFrame,
) -> DataFrame:
    """Find the preset and driver that best reproduce each report's known scores.

    ``known_scores`` has ``upload_id``, ``geocode`` and ``composite_score``. Both sides are deduplicated
    by geocode within each report, keeping the lowest score.
    """
    scores, candidates = _candidate_scores(
        route_rows, runs.filter(has("geocode")), presets, ["geocode"]
    )
    deduped_scores = aggregate_by(
        scores.fillna({"geocode": ""}),
        ROUTE_KEY,
        **{c.column: f"min({c.column})" for c in candidates},
    )
    deduped_known_scores = aggregate_by(
        known_scores.fillna({"geocode": ""}), ROUTE_KEY, known="min(composite_score)"
    )
    max_diffs = aggregate_by(
        deduped_scores.join(deduped_known_scores, ROUTE_KEY),
        ["upload_id"],
        shared_count="count(*)",
        **{c.column: f"round(max(abs({c.column} - known)), 9)" for c in candidates},
    )
    # Structs compare field by field, so the field order determines how ties are broken.
    candidate_structs = array(
        struct(
            max_diff=f"IF({c.column} <= {EPSILON}, 0D, {c.column})",
            preset_no=lookup(
                "category",
                {p.category: p.number for p in presets if p.name == c.preset},
            ),
            preset=literal(c.preset),
            driver_no=literal(DRIVERS.index(c.driver)),
            driver=literal(HEADINGS[c.driver]),
        )
        for c in candidates
    )
    match_quality = case_when(
        ("best.max_diff = 0", "exact"),
        (f"best.max_diff <= {SCORE_TOLERANCE}", "close"),
        otherwise="no_match",
    )
    best_matches = with_columns(
        max_diffs.join(runs.select("upload_id", "category"), "upload_id"),
        best=f"explode(slice(array_sort(filter({candidate_structs}, c -> c.max_diff IS NOT NULL)), 1, 1))",
    )
    return best_matches.selectExpr(
        "upload_id",
        "best.preset",
        "best.driver",
        "best.max_diff",
        "shared_count",
        f"{match_quality} AS verdict",
    )
