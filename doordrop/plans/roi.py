"""Compute mail campaign ROI per route and across clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import roi
from doordrop.operators.brackets import BRACKET_LOWER_BOUNDS
from doordrop.operators.cleaning import clean_mailings
from doordrop.operators.joins import filter_routes_by_uploads
from doordrop.operators.scoring import score
from doordrop.plans.inputs import (
    accepted_campaigns,
    cleaned_routes,
    get_parent_ids,
    planned_runs,
    summarize_raw_mailings,
)
from doordrop.plans.saved import load_parent_runs, write_roi
from doordrop.sources.scratch import clears_scratch, materialize
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables


@clears_scratch
def measure_roi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ROI by joining each campaign's results to the saved ranking of its parent run.

    Only the parent runs are read from the ``runs`` store; missing parents are scored first. The joined
    routes, campaign summaries and rejected files are written to the ``roi`` store.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    parent_runs = load_parent_runs(Store(output / "runs"), tables)
    with Store(output / "roi").batch() as batch:
        write_roi(batch, tables.uploads, tables.mailings, parent_runs)
    return batch.tables["routes"]


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign file by route, with response rate and return on ad spend."""
    return summarize_raw_mailings(Tables(spark, data_dir).mailings)


def roi_revenue_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by bracket for each ROI report, so clients without spend history also get a breakdown."""
    tables = Tables(spark, data_dir)
    routes = cleaned_routes(tables, "geocode", *BRACKET_LOWER_BOUNDS, "total_spend")
    campaigns = materialize(accepted_campaigns(tables))
    campaign_routes = roi.make_campaign_joiner(routes, campaigns)(routes, "row_no")
    return roi.revenue_brackets(
        campaign_routes, campaigns, summarize_raw_mailings(tables.mailings)
    )


def roi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's mail volume and monetary totals by whether they match a ranked route."""
    tables = Tables(spark, data_dir)
    routes = filter_routes_by_uploads(
        cleaned_routes(tables, "geocode"), get_parent_ids(tables.uploads)
    )
    return roi.reconcile_mailings(
        clean_mailings(tables.mailings), routes, accepted_campaigns(tables)
    )


def roi_by_rank_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign results by category and rank decile to check whether rank predicts response."""
    tables = Tables(spark, data_dir)
    return roi.aggregate_by_rank_decile(mailed_routes(tables, planned_runs(tables)))


def roi_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up campaign results across all clients by ZIP code, by state and overall."""
    tables = Tables(spark, data_dir)
    return roi.aggregate_by_geography(
        mailed_routes(tables, planned_runs(tables), ("state_code", "zip_code"))
    )


def mailed_routes(
    tables: Tables, runs: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each accepted campaign's per-route results, with the rank and ``columns`` from scoring ``runs``."""
    parent_rows = filter_routes_by_uploads(
        tables.route_rows, get_parent_ids(tables.uploads)
    )
    routes = score(parent_rows, runs, ("geocode", *columns))
    return roi.mailed_routes(routes, accepted_campaigns(tables), tables.mailings)
