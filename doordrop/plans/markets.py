"""Market analysis across all reports: route catalog, territory overlap and demographic segments."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import catalog, segments, territory
from doordrop.operators.screening import accepted_reports
from doordrop.plans.inputs import cleaned_routes
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables


def upsert_route_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each route's latest demographics from accepted reports into the ``catalog`` store.

    Only routes that are new, or newer than their stored record, are written, so the upsert is
    idempotent and independent of report order.
    """
    store = Store(
        output_folder(spark, output_dir) / "catalog", key=["geocode"], index="routes"
    )
    upserts = _load_latest_listings(Tables(spark, data_dir))
    if not store.is_empty():
        upserts = catalog.filter_catalog_upserts(upserts, store.read("routes"))
    with store.batch() as batch:
        batch.write("routes", upserts)
    return store.read("routes")


@clears_scratch
def segment_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all known routes into eight demographic segments as a starting point for fixed profiles.

    Writes the segment assignments and each segment's size and mean to the ``segments`` store.
    """
    segmented = segments.with_segments(
        segments.scale_demographics(_load_latest_listings(Tables(spark, data_dir)))
    )
    store = Store(
        output_folder(spark, output_dir) / "segments", key=["segment"], index="means"
    )
    with store.batch(replaces_all=True) as batch:
        saved_tables = batch.write_all(
            routes=segmented, means=segments.describe_segments(segmented)
        )
    return saved_tables["routes"]


def _load_latest_listings(tables: Tables) -> DataFrame:
    return catalog.get_latest_listings(
        tables.route_rows, accepted_reports(tables.uploads)
    )


def territory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report pairs that share at least half their routes, indicating resubmissions or competitors."""
    return territory.find_overlapping_uploads(
        cleaned_routes(Tables(spark, data_dir), "geocode")
    )


def territory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports into markets (connected components of the overlap graph) to track their runs together."""
    return territory.group_into_markets(
        cleaned_routes(Tables(spark, data_dir), "geocode")
    )
