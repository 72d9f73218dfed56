"""Input preparation steps shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import literal
from doordrop.operators import roi
from doordrop.operators.cleaning import clean_mailings, clean_routes
from doordrop.operators.profiles import (
    resolve_placeholder_ideals,
    with_profile_settings,
)
from doordrop.operators.scoring import plan_runs
from doordrop.operators.screening import accepted_reports, validate_campaigns
from doordrop.operators.specs import (
    parse_specs,
    filter_roi_uploads,
    filter_score_uploads,
)
from doordrop.sources.scratch import materialize
from doordrop.sources.tables import Tables


def create_upload_ids_df(spark: SparkSession, upload_ids: Sequence[int]) -> DataFrame:
    """Create a single-column DataFrame from a small list of upload IDs."""
    return spark.sql(
        f"SELECT explode(CAST({literal(list(upload_ids))} AS array<bigint>)) AS upload_id"
    )


def get_parent_ids(uploads: DataFrame) -> DataFrame:
    """Return the parent report's ``upload_id`` for each campaign file in ``uploads``."""
    return filter_roi_uploads(uploads).selectExpr("parent_id AS upload_id")


def cleaned_routes(tables: Tables, *columns: str) -> DataFrame:
    """Return all route rows with the given columns cleaned. Share columns keep the source file's unit."""
    return clean_routes(tables.route_rows.selectExpr("upload_id", "row_no", *columns))


def get_score_jobs(tables: Tables) -> DataFrame:
    """Return all route reports, including rejected ones, with their parsed specs."""
    return parse_specs(filter_score_uploads(tables.uploads))


def get_profile_jobs(tables: Tables) -> DataFrame:
    """Return route reports in known categories, including rejected ones, with their profile settings."""
    return with_profile_settings(get_score_jobs(tables))


def planned_runs(tables: Tables) -> DataFrame:
    """Plan a scoring run for each accepted report."""
    return plan_runs(accepted_reports(tables.uploads), tables.presets)


def placeholder_runs(tables: Tables) -> DataFrame:
    """Return planned runs with placeholders for learned ideal values, for jobs that need only the run structure."""
    return resolve_placeholder_ideals(tables.route_rows, planned_runs(tables))


def accepted_campaigns(tables: Tables) -> DataFrame:
    """Return the valid campaign files whose parent report was accepted."""
    return validate_campaigns(tables.uploads, accepted_reports(tables.uploads)).filter(
        "accepted"
    )


def campaign_results(
    tables: Tables, parent_runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the campaigns that pass validation against ``parent_runs``, and their mailing summaries."""
    campaigns = materialize(
        validate_campaigns(tables.uploads, parent_runs).filter("accepted")
    )
    return campaigns, materialize(
        roi.summarize_campaign_mailings(campaigns.select("upload_id"), tables.mailings)
    )


def summarize_raw_mailings(mailings: DataFrame) -> DataFrame:
    """Clean raw mailing rows and aggregate them by campaign and route."""
    return roi.campaign_summary(clean_mailings(mailings))
