"""Build ideal customer profiles and score how closely each route matches one.

A profile is either supplied with the job, or learned from the report itself: the medians of the
routes in the top quartile by one customer-history column, the *driver*.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.categories import (
    CATEGORIES,
    DYNAMIC_MODE,
    FIXED_MODE,
    KNOWN_CATEGORY,
    NO_HISTORY_PRESET,
    category_matches,
)
from doordrop.functions.cells import valid_year_or_null
from doordrop.functions.sql import (
    EPSILON,
    Sql,
    array,
    clamp,
    with_columns,
    literal,
    struct,
    aggregate_by,
    total,
)
from doordrop.operators.cleaning import clean_routes, convert_shares_to_fractions
from doordrop.operators.derived import VEHICLE_CONTEXT, VEHICLE_SCORE
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.joins import join_uploads
from doordrop.operators.screening import AVAILABLE_DRIVERS
from doordrop.operators.specs import has
from doordrop.schema import DEMOGRAPHICS, DRIVERS, HEADINGS, SHARES, headings
from doordrop.sources.scratch import materialize

# All profile attributes in report order, mapped to their labels in the report notes.
ATTRIBUTE_NOTE_LABELS = {
    "income": "Ideal Income:",
    "home_value": "Ideal Home Value:",
    "owner_occupied": "Ideal Owner Occupied:",
    "year_built": "Ideal Median Year Built:",
    "distance_miles": "Ideal Distance:",
    "vehicle_score": "Ideal Vehicle Density Score:",
    "children": "Ideal % Children:",
}
MODE_NOTE_LABEL = "Profile Mode Used:"
ATTRIBUTES = tuple(ATTRIBUTE_NOTE_LABELS)
ATTRIBUTE_INPUTS = (*DEMOGRAPHICS, "distance_miles", *SHARES)
TOP_QUARTILE = 0.75
MEDIAN = 0.5


def run_driver_expr(template: str = "{}") -> Sql:
    """Build an expression that applies ``template`` to the run's driver, or is null if the run has none."""
    return f"element_at({array(map(template.format, DRIVERS))}, driver_no)"


def _per_attribute(build_expr: Callable[[str], Sql]) -> Sql:
    return struct(**{attribute: build_expr(attribute) for attribute in ATTRIBUTES})


def _is_comparable(attribute: str) -> Sql:
    """Whether the upload has the attribute to compare with an ideal. Always true for the derived vehicle score."""
    return "true" if attribute == "vehicle_score" else has(attribute)


# Upload-level columns needed to match routes against ideals and to learn those ideals, respectively.
MATCH_CONTEXT = (
    *VEHICLE_CONTEXT,
    f"{_per_attribute(_is_comparable)} AS comparable",
    "ideals",
)
PROFILE_CONTEXT = (*MATCH_CONTEXT, "driver_no")

# Whether a run with resolved ideals has a profile match score.
HAS_USABLE_IDEAL = "({})".format(
    " OR ".join(
        f"(ideals.{name} IS NOT NULL AND {_is_comparable(name)})" for name in ATTRIBUTES
    )
)
# Whether a run with resolved ideals has any :func:`profile_notes`.
HAS_NOTES = f"((profile_mode != '') IS TRUE OR coalesce({', '.join(f'ideals.{n}' for n in ATTRIBUTES)}) IS NOT NULL)"


def is_profile_attribute(attribute: str) -> Sql:
    """Whether the attribute belongs to the profile of the row's category, which must be known."""
    if all(attribute in category.attributes for category in CATEGORIES):
        return "true"
    return category_matches(lambda category: attribute in category.attributes)


def as_ideal(attribute: str, value: Sql) -> Sql:
    """Convert a supplied or learned value to an ideal. Years must be whole numbers in the valid range."""
    return valid_year_or_null(value) if attribute == "year_built" else value


def with_profile_settings(jobs: DataFrame) -> DataFrame:
    """Filter jobs to known categories and resolve the profile settings that don't depend on route data.

    ``profile_mode`` becomes the effective mode, the ``ideals`` struct holds the supplied values, and
    ``driver_no`` is the 1-based index of the driver to learn from, if any.
    """

    def supplied_ideal_expr(name: str) -> Sql:
        value = as_ideal(name, f"ideal_values[{literal(HEADINGS[name])}]")
        return f"IF(profile_mode = '{FIXED_MODE}' AND {is_profile_attribute(name)}, {value}, NULL)"

    effective_mode = f"IF(preset = '{NO_HISTORY_PRESET}', '{FIXED_MODE}', profile_mode)"
    should_learn = f"profile_mode = '{DYNAMIC_MODE}' AND array_contains({AVAILABLE_DRIVERS}, driver)"
    return with_columns(
        with_columns(jobs.filter(KNOWN_CATEGORY), profile_mode=effective_mode),
        ideals=_per_attribute(supplied_ideal_expr),
        driver_no=f"IF({should_learn}, int(array_position({literal(headings(DRIVERS))}, driver)), NULL)",
    )


def with_attribute_values(routes: DataFrame) -> DataFrame:
    """Convert shares to fractions and add ``vehicle_score``. Expects cleaned routes with ``VEHICLE_CONTEXT``."""
    return with_columns(
        convert_shares_to_fractions(routes), vehicle_score=VEHICLE_SCORE
    )


def top_route_values(prefix: str, is_top_route: Sql) -> dict[str, Sql]:
    """Build a ``<prefix>_<attribute>`` expression per attribute: its value if ``is_top_route``, otherwise null."""
    return {
        f"{prefix}_{name}": f"IF({is_top_route}, {name}, NULL)" for name in ATTRIBUTES
    }


def learned_ideals(prefix: str) -> Sql:
    """Build the ideals struct from the medians of the :func:`top_route_values` with this prefix."""
    return _per_attribute(
        lambda name: f"IF({is_profile_attribute(name)}, {as_ideal(name, f'{prefix}_{name}[0]')}, NULL)"
    )


def with_ideals(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Populate ``ideals`` for runs that learn them, using their routes flagged by the ``leads`` column."""
    return _fill_ideals_from_medians(
        strategy.with_quantiles(routes, top_route_values("own", "leads"), [MEDIAN])
    )


def _fill_ideals_from_medians(medians: DataFrame) -> DataFrame:
    filled = with_columns(
        medians, ideals=f"IF(driver_no IS NULL, ideals, {learned_ideals('own')})"
    )
    return filled.drop(*(f"own_{name}" for name in ATTRIBUTES))


def match_score(
    ideals_column: str = "ideals", attribute_weights: Mapping[str, float] | None = None
) -> Sql:
    """Build an expression for the mean similarity to the usable ideals in a struct column; null if there are none.

    Only values below the ideal are penalised, or above it in the case of distance. Null values score 0.
    ``attribute_weights`` maps attribute columns to weights, which default to 1.
    """
    attribute_weights = attribute_weights or {}
    if unknown := attribute_weights.keys() - ATTRIBUTES:
        raise ValueError(
            f"Unknown attributes {sorted(unknown)}; choose from {ATTRIBUTES}."
        )
    terms, weights = [], []
    for name in ATTRIBUTES:
        ideal = f"{ideals_column}.{name}"
        weight = literal(float(attribute_weights.get(name, 1)))
        shortfall = (
            f"{name} - {ideal}" if name == "distance_miles" else f"{ideal} - {name}"
        )
        similarity = clamp(
            f"1D - ({shortfall}) / greatest(abs({ideal}), {EPSILON})", "0D", "1D"
        )
        terms.append(f"IF(comparable.{name}, {weight} * {similarity}, 0D)")
        weights.append(f"IF(comparable.{name} AND {ideal} IS NOT NULL, {weight}, 0D)")
    return f"try_divide({total(terms)}, {total(weights)})"


def compute_match_scores(
    routes: DataFrame, attribute_weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return match scores for routes with at least one usable ideal. Expects the ``MATCH_CONTEXT`` columns."""
    usable_count = total(
        f"int(comparable.{name} AND ideals.{name} IS NOT NULL)" for name in ATTRIBUTES
    )
    return routes.selectExpr(
        "upload_id",
        "row_no",
        f"{match_score(attribute_weights=attribute_weights)} AS match_score",
        f"{usable_count} AS attribute_count",
    ).filter("attribute_count > 0")


def _with_thresholds(
    routes: DataFrame, strategy: GroupStrategy, drivers: Sequence[str]
) -> DataFrame:
    thresholds = {f"{driver}_threshold": driver for driver in drivers}
    return strategy.with_quantiles(strategy.pin(routes), thresholds, [TOP_QUARTILE])


def _with_top_quartile_flag(
    routes: DataFrame, strategy: GroupStrategy, jobs: DataFrame
) -> DataFrame:
    routes = with_attribute_values(
        strategy.attach(routes, jobs.selectExpr("upload_id", *PROFILE_CONTEXT))
    )
    routes = _with_thresholds(
        with_columns(routes, own=run_driver_expr()), strategy, ["own"]
    )
    return with_columns(routes, leads="own >= own_threshold[0]")


def select_profile_inputs(route_rows: DataFrame) -> DataFrame:
    """Select the route columns needed to learn and match profiles."""
    return route_rows.selectExpr("upload_id", "row_no", *DRIVERS, *ATTRIBUTE_INPUTS)


def _apply_per_job(
    route_rows: DataFrame,
    jobs: DataFrame,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
) -> DataFrame:
    return apply_by_group_size(
        select_profile_inputs(route_rows),
        "upload_id",
        transform,
        clean_routes,
        needed=jobs,
    )


def top_quartile_routes(route_rows: DataFrame) -> DataFrame:
    """Return the routes at or above the exact 0.75 quantile for each upload and driver, including ties."""
    driver_structs = array(
        struct(
            driver=literal(HEADINGS[name]),
            driver_value=name,
            threshold=f"{name}_threshold[0]",
        )
        for name in DRIVERS
    )

    def unpivot_drivers(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        routes = _with_thresholds(rows, strategy, DRIVERS)
        return routes.selectExpr("upload_id", "row_no", f"inline({driver_structs})")

    return (
        apply_by_group_size(
            route_rows.select("upload_id", "row_no", *DRIVERS),
            "upload_id",
            unpivot_drivers,
            clean_routes,
        )
        .filter("driver_value >= threshold")
        .select("upload_id", "driver", "row_no", "driver_value", "threshold")
    )


def driver_profiles(route_rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the learned ideal for each job, driver in its file and attribute of its category."""

    def compute_medians(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        vehicle_context = jobs.selectExpr("upload_id", *VEHICLE_CONTEXT)
        return _top_route_medians(
            with_attribute_values(strategy.attach(rows, vehicle_context)), strategy
        )

    medians = _apply_per_job(route_rows, jobs, compute_medians)
    return _with_whole_years(
        unpivot_profiles(jobs, medians, route_count="coalesce({driver}_routes, 0)")
    )


def top_route_exprs_by_driver(
    threshold_template: str,
) -> tuple[dict[str, Sql], dict[str, Sql]]:
    """Return the :func:`top_route_values` and ``<driver>_routes`` count aggregates for every driver.

    In ``threshold_template``, ``{}`` is a placeholder for the driver.
    """
    value_exprs, count_exprs = {}, {}
    for driver in DRIVERS:
        is_top_route = f"{driver} >= {threshold_template.format(driver)}"
        value_exprs |= top_route_values(driver, is_top_route)
        count_exprs[f"{driver}_routes"] = f"count_if({is_top_route})"
    return value_exprs, count_exprs


def learned_profiles(runs: DataFrame) -> DataFrame:
    """Read :func:`driver_profiles` from the ``leaders`` column of completed runs that learned their ideals."""
    driver_structs = array(
        struct(
            driver=literal(HEADINGS[driver]),
            medians=f"slice(leaders.medians, {i * len(ATTRIBUTES) + 1}, {len(ATTRIBUTES)})",
            route_count=f"coalesce(leaders.counts[{i}], 0)",
        )
        for i, driver in enumerate(DRIVERS)
    )
    return _with_whole_years(
        _explode_profiles(
            runs.filter("driver_no IS NOT NULL"), driver_structs, ["route_count"]
        )
    )


def _top_route_medians(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
    value_exprs, count_exprs = top_route_exprs_by_driver("{}_threshold[0]")
    return strategy.quantiles(
        _with_thresholds(routes, strategy, DRIVERS),
        value_exprs,
        [MEDIAN],
        **count_exprs,
    )


def _with_whole_years(profiles: DataFrame) -> DataFrame:
    is_year = f"attribute = {literal(HEADINGS['year_built'])}"
    return with_columns(
        profiles, ideal=f"IF({is_year}, {valid_year_or_null('ideal')}, ideal)"
    )


def unpivot_profiles(jobs: DataFrame, medians: DataFrame, **metrics: str) -> DataFrame:
    """Unpivot per-upload medians of :func:`top_route_values` into one row per driver and attribute.

    ``metrics`` defines extra columns as SQL templates, with ``{driver}`` as a placeholder for the driver.
    """
    driver_structs = array(
        struct(
            driver=literal(HEADINGS[driver]),
            medians=array(f"{driver}_{name}[0]" for name in ATTRIBUTES),
            **{
                name: template.format(driver=driver)
                for name, template in metrics.items()
            },
        )
        for driver in DRIVERS
    )
    jobs_with_medians = jobs.select("upload_id", "category", "headers").join(
        medians, "upload_id", "left"
    )
    return _explode_profiles(jobs_with_medians, driver_structs, list(metrics))


def _explode_profiles(
    jobs: DataFrame, driver_structs: Sql, metric_columns: Sequence[str]
) -> DataFrame:
    attribute_structs = array(
        struct(
            attribute=literal(HEADINGS[name]),
            ideal=f"medians[{i}]",
            profiled=is_profile_attribute(name),
        )
        for i, name in enumerate(ATTRIBUTES)
    )
    return (
        jobs.selectExpr("upload_id", "category", "headers", f"inline({driver_structs})")
        .filter("array_contains(headers, driver)")
        .selectExpr(
            "upload_id", "driver", f"inline({attribute_structs})", *metric_columns
        )
        .filter("profiled")
        .drop("profiled")
    )


def resolve_ideals(route_rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Populate ``ideals`` for the jobs that learn them. Expects jobs with profile settings."""
    dynamic_jobs = jobs.filter("driver_no IS NOT NULL")

    def compute_medians(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        top_routes = _with_top_quartile_flag(rows, strategy, dynamic_jobs).filter(
            "leads"
        )
        return strategy.quantiles(top_routes, top_route_values("own", "true"), [MEDIAN])

    return _fill_ideals_from_medians(
        jobs.join(
            _apply_per_job(route_rows, dynamic_jobs, compute_medians),
            "upload_id",
            "left",
        )
    )


def resolve_placeholder_ideals(route_rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Like :func:`resolve_ideals`, but skip the medians, for callers that only check which ideals exist."""
    dynamic_jobs = jobs.filter("driver_no IS NOT NULL")

    def compute_placeholders(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        placeholder_exprs = {
            f"own_{name}": f"array(double(max({name})))" for name in ATTRIBUTES
        }
        return aggregate_by(
            _with_top_quartile_flag(rows, strategy, dynamic_jobs).filter("leads"),
            ["upload_id"],
            **placeholder_exprs,
        )

    return _fill_ideals_from_medians(
        jobs.join(
            _apply_per_job(route_rows, dynamic_jobs, compute_placeholders),
            "upload_id",
            "left",
        )
    )


def list_ideals(resolved_jobs: DataFrame) -> DataFrame:
    """Return one row per job and attribute with a non-null ideal."""
    ideal_structs = array(
        struct(
            attribute=literal(HEADINGS[name]),
            profile_mode="profile_mode",
            ideal=f"ideals.{name}",
        )
        for name in ATTRIBUTES
    )
    return resolved_jobs.selectExpr("upload_id", f"inline({ideal_structs})").filter(
        "ideal IS NOT NULL"
    )


def profile_notes(resolved_jobs: DataFrame) -> DataFrame:
    """Return numbered notes listing each report's profile mode and the ideals it used."""
    notes = [
        struct(
            note=literal(MODE_NOTE_LABEL),
            profile_mode="profile_mode",
            ideal="double(NULL)",
        )
    ]
    notes += [
        struct(note=literal(label), profile_mode="string(NULL)", ideal=f"ideals.{name}")
        for name, label in ATTRIBUTE_NOTE_LABELS.items()
    ]
    non_empty_notes = f"filter({array(notes)}, line -> line.profile_mode != '' OR line.ideal IS NOT NULL)"
    return resolved_jobs.selectExpr(
        "upload_id", f"posexplode({non_empty_notes}) AS (position, line)"
    ).selectExpr("upload_id", "position + 1 AS place", "line.*")


def profile_matches(
    route_rows: DataFrame,
    jobs: DataFrame,
    attribute_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score each route against its own job's ideals. Expects jobs with profile settings."""

    def score_routes(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return compute_match_scores(
            with_ideals(_with_top_quartile_flag(rows, strategy, jobs), strategy),
            attribute_weights,
        )

    return _apply_per_job(route_rows, jobs, score_routes)


def lookalike_matches(
    route_rows: DataFrame, accepted_jobs: DataFrame, driver: str = "house_count"
) -> DataFrame:
    """Match the routes of reports without customer history against their category's shared ideals.

    A shared ideal is the median of the ideals that the category's other reports learn from ``driver``.
    Reports are weighted equally, regardless of size.
    """
    seed_jobs = with_columns(
        accepted_jobs.filter(has(driver)),
        driver_no=literal(DRIVERS.index(driver) + 1),
        ideals=_per_attribute(lambda _: "double(NULL)"),
    )
    seed_ideals = materialize(
        resolve_ideals(route_rows, seed_jobs).select("category", "ideals.*")
    )

    def compute_medians(rows: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return strategy.quantiles(rows, {name: name for name in ATTRIBUTES}, [MEDIAN])

    category_ideals = apply_by_group_size(
        seed_ideals, "category", compute_medians
    ).selectExpr("category", f"{_per_attribute(lambda name: f'{name}[0]')} AS ideals")
    # Accepted reports belong to a few known categories, which bounds the broadcast size.
    no_history_jobs = accepted_jobs.filter(f"size({AVAILABLE_DRIVERS}) = 0").join(
        F.broadcast(category_ideals), "category"
    )
    match_context = no_history_jobs.selectExpr("upload_id", *MATCH_CONTEXT)
    return compute_match_scores(
        with_attribute_values(
            clean_routes(join_uploads(select_profile_inputs(route_rows), match_context))
        )
    )
