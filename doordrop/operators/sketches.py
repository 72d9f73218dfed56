"""Approximate aggregations using mergeable sketches, which shuffle a summary per group instead of its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    literal,
    struct,
    aggregate_by,
)
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.derived import VEHICLE_CONTEXT
from doordrop.operators.joins import join_uploads
from doordrop.operators.profiles import (
    MEDIAN,
    TOP_QUARTILE,
    with_attribute_values,
    top_route_values,
    unpivot_profiles,
    select_profile_inputs,
)
from doordrop.operators.scaling import fences
from doordrop.schema import DRIVERS, HEADINGS, PREDICTORS
from doordrop.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# HyperLogLog distinct counts use 2 ** DISTINCT_PRECISION buckets, for a standard error of 0.8%.
DISTINCT_PRECISION = 14
PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def _approx_quantiles(value: Sql, fractions: Sequence[float]) -> Sql:
    return f"percentile_approx(double({value}), {literal(list(fractions))}, {QUANTILE_ACCURACY})"


def approx_outlier_fences(routes: DataFrame) -> DataFrame:
    """Estimate quartiles and outlier fences per upload and predictor, with the exact count, min and max."""
    predictor_stats = array(
        struct(
            heading=literal(HEADINGS[name]),
            value_count=f"count({name})",
            lowest=f"double(min({name}))",
            highest=f"double(max({name}))",
            quartiles=_approx_quantiles(name, [0.25, 0.75]),
        )
        for name in PREDICTORS
    )
    stats = aggregate_by(routes, ["upload_id"], columns=predictor_stats).selectExpr(
        "upload_id", "inline(columns)"
    )
    estimates = with_columns(
        stats.filter("value_count > 0"), q1="quartiles[0]", q3="quartiles[1]"
    ).drop("quartiles")
    lower, upper = fences("q1", "q3")
    return with_columns(estimates, lower_fence=lower, upper_fence=upper)


def approx_driver_profiles(route_rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate each driver's top-quartile threshold and the attribute medians of routes at or above it."""
    threshold_aggs, top_route_exprs = {}, {}
    for driver in DRIVERS:
        threshold_aggs[f"{driver}_threshold"] = (
            f"{_approx_quantiles(driver, [TOP_QUARTILE])}[0]"
        )
        threshold_aggs[f"{driver}_values"] = f"count({driver})"
        top_route_exprs |= top_route_values(driver, f"{driver} >= {driver}_threshold")
    # Sketch results depend on merge order, so materialize the thresholds before using them.
    thresholds = materialize(
        aggregate_by(
            clean_routes(route_rows.select("upload_id", *DRIVERS)),
            ["upload_id"],
            **threshold_aggs,
        )
    )
    upload_context = jobs.selectExpr("upload_id", *VEHICLE_CONTEXT).join(
        thresholds, "upload_id"
    )
    routes = join_uploads(
        clean_routes(select_profile_inputs(route_rows)), upload_context
    )
    medians = aggregate_by(
        with_attribute_values(routes),
        ["upload_id"],
        **{name: f"max({name})" for name in threshold_aggs},
        **{
            name: _approx_quantiles(sql, [MEDIAN])
            for name, sql in top_route_exprs.items()
        },
    )
    profiles = unpivot_profiles(
        jobs,
        medians,
        value_count="coalesce({driver}_values, 0)",
        threshold="{driver}_threshold",
    )
    return profiles.select(
        "upload_id", "driver", "attribute", "value_count", "threshold", "ideal"
    )


def approx_score_cutoffs(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``composite_score`` per ``category``."""
    category_stats = aggregate_by(
        scores,
        ["category"],
        route_count="count(*)",
        cutoffs=_approx_quantiles(
            "composite_score", [percentile / 100 for percentile in percentiles]
        ),
    )
    explode_expr = f"explode(map_from_arrays({literal(list(percentiles))}, cutoffs)) AS (percentile, cutoff)"
    return category_stats.selectExpr("*", explode_expr).select(
        "category", "percentile", "route_count", "cutoff"
    )


def approx_market_coverage(routes: DataFrame) -> DataFrame:
    """Estimate distinct route, ZIP code and city counts per state across all reports."""

    def approx_count_distinct(column: str) -> Sql:
        # Hash first because the sketch ignores empty strings, which must count as a value here.
        hashed_value = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return (
            f"hll_sketch_estimate(hll_sketch_agg({hashed_value}, {DISTINCT_PRECISION}))"
        )

    return aggregate_by(
        routes.fillna({"state_code": ""}),
        ["state_code"],
        row_count="count(*)",
        geocode_count=approx_count_distinct("geocode"),
        zip_count=approx_count_distinct("zip_code"),
        city_count=approx_count_distinct("city"),
    )
