"""Maintain a catalog of the latest demographics for each carrier route across all reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.cells import identifier
from doordrop.functions.sql import with_columns
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.joins import join_uploads
from doordrop.schema import DEMOGRAPHICS

# Sort keys that determine a route's latest listing, in order of precedence.
_RECENCY_COLUMNS = ("created_at", "upload_id", "row_no")
_ATTRIBUTE_COLUMNS = ("zip_code", "state_code", "city", *DEMOGRAPHICS)


def get_latest_listings(
    route_rows: DataFrame, accepted_uploads: DataFrame
) -> DataFrame:
    """Return the latest row per geocode from the accepted reports. Nulls are not filled from older rows."""
    listings = with_columns(
        join_uploads(route_rows, accepted_uploads.select("upload_id", "created_at")),
        route=identifier("geocode"),
    ).filter("route IS NOT NULL")
    recency_order = ", ".join(f"{column} DESC" for column in _RECENCY_COLUMNS)
    # Each task shuffles only its latest listing per route, and cleaning runs after deduplication.
    ranked = with_columns(
        listings, age=f"row_number() OVER (PARTITION BY route ORDER BY {recency_order})"
    )
    latest = ranked.filter("age = 1").select(
        "route", "upload_id", "row_no", "created_at", *_ATTRIBUTE_COLUMNS
    )
    return clean_routes(latest).withColumnRenamed("route", "geocode")


def filter_catalog_upserts(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the listings to upsert: those missing from the catalog or newer than the existing entry."""
    existing = catalog.select("geocode", F.struct(*_RECENCY_COLUMNS).alias("known"))
    should_upsert = F.col("known").isNull() | (
        F.struct(*_RECENCY_COLUMNS) > F.col("known")
    )
    return (
        listings.join(existing, "geocode", "left").filter(should_upsert).drop("known")
    )
