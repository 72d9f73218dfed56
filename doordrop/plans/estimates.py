"""Approximate aggregations with known error, for when an exact result isn't worth the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.categories import KNOWN_CATEGORY
from doordrop.operators import sketches
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.scoring import route_terms
from doordrop.operators.specs import filter_score_uploads
from doordrop.plans.inputs import cleaned_routes, planned_runs
from doordrop.schema import PREDICTORS
from doordrop.sources.tables import Tables


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report's quartiles and outlier fences in a single pass."""
    route_rows = (
        Tables(spark, data_dir).spread("route_rows").select("upload_id", *PREDICTORS)
    )
    return sketches.approx_outlier_fences(clean_routes(route_rows))


def approx_driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's ideal customer profile per driver from approximate thresholds and medians."""
    tables = Tables(spark, data_dir)
    return sketches.approx_driver_profiles(
        tables.route_rows, filter_score_uploads(tables.uploads).filter(KNOWN_CATEGORY)
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate benchmark score percentiles for each category across all of its runs."""
    tables = Tables(spark, data_dir)
    return sketches.approx_score_cutoffs(
        route_terms(tables.route_rows, planned_runs(tables))
    )


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route, ZIP code and city counts per state across all reports."""
    routes = cleaned_routes(
        Tables(spark, data_dir), "state_code", "geocode", "zip_code", "city"
    )
    return sketches.approx_market_coverage(routes)
