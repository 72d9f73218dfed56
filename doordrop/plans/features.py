"""Jobs that compute individual scoring features: scaled columns, derived scores, profiles and filters."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.categories import KNOWN_CATEGORY, USES_VEHICLE_SCORE
from doordrop.operators import eligibility, profiles, scaling
from doordrop.operators.cleaning import clean_routes, convert_shares_to_fractions
from doordrop.operators.derived import PENETRATION_SCORE, VEHICLE_CONTEXT, VEHICLE_SCORE
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.joins import join_uploads
from doordrop.operators.screening import accepted_reports
from doordrop.operators.specs import filter_score_uploads
from doordrop.plans.inputs import cleaned_routes, get_profile_jobs, get_score_jobs
from doordrop.schema import PENETRATION_INPUTS, PREDICTORS, VEHICLES
from doordrop.sources.tables import Tables

_FILTER_COLUMNS = tuple(dict.fromkeys(eligibility.LIMIT_COLUMNS.values()))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, outlier fences and scaling range per report and predictor."""

    def compute_fences(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return scaling.outlier_fences(routes, strategy, PREDICTORS)

    return _apply_per_upload(Tables(spark, data_dir), PREDICTORS, compute_fences)


def winsorize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each predictor to its outlier fences, keeping the original units for use in other models."""
    return _apply_per_predictor(Tables(spark, data_dir), scaling.winsorize, "clipped")


def scale_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each predictor and scale it to [0, 1] within its report."""
    return _apply_per_predictor(Tables(spark, data_dir), scaling.scale, "norm")


def _apply_per_predictor(
    tables: Tables, operator: Callable[..., DataFrame], suffix: str
) -> DataFrame:
    def apply_operator(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        routes = operator(routes, strategy, PREDICTORS)
        return routes.select(
            "upload_id", "row_no", *(f"{name}_{suffix}" for name in PREDICTORS)
        )

    return _apply_per_upload(tables, PREDICTORS, apply_operator)


def _apply_per_upload(
    tables: Tables,
    columns: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    needed: DataFrame | None = None,
) -> DataFrame:
    route_rows = tables.route_rows.select("upload_id", "row_no", *columns)
    return apply_by_group_size(
        route_rows, "upload_id", transform, clean_routes, needed=needed
    )


def penetration_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's raw and scaled penetration score: existing business per selected address."""

    def compute_scores(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return _compute_raw_and_scaled_scores(routes, strategy, PENETRATION_SCORE)

    return _apply_per_upload(
        Tables(spark, data_dir), PENETRATION_INPUTS, compute_scores
    )


def vehicle_density_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and scaled household vehicle density of each route in automotive reports."""
    tables = Tables(spark, data_dir)
    upload_context = tables.uploads.filter(USES_VEHICLE_SCORE).selectExpr(
        "upload_id", *VEHICLE_CONTEXT
    )

    def compute_scores(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return _compute_raw_and_scaled_scores(
            convert_shares_to_fractions(strategy.attach(routes, upload_context)),
            strategy,
            VEHICLE_SCORE,
        )

    return _apply_per_upload(tables, VEHICLES, compute_scores, needed=upload_context)


def _compute_raw_and_scaled_scores(
    routes: DataFrame, strategy: GroupStrategy, score_expr: str
) -> DataFrame:
    raw_scores = routes.selectExpr("upload_id", "row_no", f"{score_expr} AS raw_score")
    return scaling.scale(raw_scores, strategy, ["raw_score"]).selectExpr(
        *raw_scores.columns, "raw_score_norm AS scaled_score"
    )


def top_quartile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top-quartile routes for each customer-history column."""
    return profiles.top_quartile_routes(Tables(spark, data_dir).route_rows)


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's ideal customer profile per driver from the medians of its top-quartile routes."""
    tables = Tables(spark, data_dir)
    return profiles.driver_profiles(
        tables.route_rows, filter_score_uploads(tables.uploads).filter(KNOWN_CATEGORY)
    )


def resolve_ideals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ideal values that each report is scored against, whether supplied or learned."""
    tables = Tables(spark, data_dir)
    return profiles.list_ideals(
        profiles.resolve_ideals(tables.route_rows, get_profile_jobs(tables))
    )


def profile_match_score(
    spark: SparkSession,
    data_dir: str,
    attribute_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score each route's similarity to its report's ideal values. ``attribute_weights`` is keyed by column."""
    tables = Tables(spark, data_dir)
    return profiles.profile_matches(
        tables.route_rows, get_profile_jobs(tables), attribute_weights
    )


def lookalike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profile matches for businesses without customer history, using peers in the same category."""
    tables = Tables(spark, data_dir)
    return profiles.lookalike_matches(
        tables.route_rows, accepted_reports(tables.uploads)
    )


def mark_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each route passes its client's filters and whether its penetration is already high."""
    tables = Tables(spark, data_dir)
    limits = get_score_jobs(tables).selectExpr("upload_id", *eligibility.LIMIT_CONTEXT)
    flagged_routes = eligibility.mark_eligibility(
        join_uploads(cleaned_routes(tables, *_FILTER_COLUMNS), limits)
    )
    return flagged_routes.select("upload_id", "row_no", "status", "penetration_flag")


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes each filter excludes and those that would become eligible if only it were removed."""
    tables = Tables(spark, data_dir)
    limits = get_score_jobs(tables).selectExpr("upload_id", *eligibility.LIMIT_CONTEXT)
    routes = cleaned_routes(tables, *_FILTER_COLUMNS, "selected")
    return eligibility.eligibility_funnel(join_uploads(routes, limits), limits)
