"""Jobs that clean the raw tables into typed columns and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import cleaning, quality
from doordrop.operators.joins import join_uploads
from doordrop.schema import MAILING_MEASURES, PREDICTORS
from doordrop.sources.tables import Tables


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize route identifiers, parse numbers and years, and set invalid values to null."""
    tables = Tables(spark, data_dir)
    routes = cleaning.clean_routes(tables.spread("route_rows"))
    categories = tables.read("uploads").select("upload_id", "category")
    categorized = join_uploads(routes, categories, "left", sized_like=tables.route_rows)
    return cleaning.convert_shares_to_fractions(categorized).drop("category")


def clean_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each route's construction year and report its source format: year, serial date or date."""
    return cleaning.parse_year_built(
        Tables(spark, data_dir).route_rows.select("upload_id", "row_no", "year_built")
    )


def clean_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign rows with a normalized route key, numeric measures and a parsed mail date."""
    return cleaning.clean_mailings(Tables(spark, data_dir).mailings).select(
        "upload_id",
        "geocode",
        *MAILING_MEASURES,
        "response",
        "mailed_at",
        "received_at"
    )


def route_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells scored as missing per report and predictor, and report the first invalid one."""
    return quality.compute_cell_quality(Tables(spark, data_dir).spread("route_rows"))


def repeated_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate routes within each report, which are counted more than once in its totals."""
    route_rows = (
        Tables(spark, data_dir)
        .spread("route_rows")
        .select("upload_id", "row_no", "geocode", *PREDICTORS)
    )
    return quality.repeated_geocodes(cleaning.clean_routes(route_rows))
