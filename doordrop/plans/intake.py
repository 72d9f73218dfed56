"""Jobs that validate uploads and their job specs before scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import aggregate_by
from doordrop.operators import quality, screening, weights
from doordrop.operators.specs import LIMITS, parse_specs
from doordrop.plans.inputs import get_score_jobs
from doordrop.plans.saved import (
    CAMPAIGN_VALIDATION_COLUMNS,
    REPORT_VALIDATION_COLUMNS,
    rejected,
)
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing required columns and available filters for each report."""
    tables = Tables(spark, data_dir)
    row_counts = aggregate_by(tables.route_rows, ["upload_id"], row_count="count(*)")
    return screening.validate(tables.uploads.join(row_counts, "upload_id", "left"))


def parse_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's JSON spec into typed parameters and a report label."""
    return parse_specs(Tables(spark, data_dir).uploads).select(
        "upload_id",
        "job_mode",
        "spec_ok",
        "weight_count",
        "weight_sum",
        *LIMITS,
        "profile_mode",
        "driver",
        "report_label",
    )


def screen_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate route reports and quarantine invalid ones in ``report_screening/rejected``."""
    validated = screening.validate_reports(Tables(spark, data_dir).uploads)
    return _quarantine(
        Store(output_folder(spark, output_dir) / "report_screening"),
        validated,
        REPORT_VALIDATION_COLUMNS,
    )


def screen_roi_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate campaign files and quarantine invalid ones in ``campaign_screening/rejected``."""
    uploads = Tables(spark, data_dir).uploads
    validated = screening.validate_campaigns(
        uploads, screening.accepted_reports(uploads)
    )
    return _quarantine(
        Store(output_folder(spark, output_dir) / "campaign_screening"),
        validated,
        CAMPAIGN_VALIDATION_COLUMNS,
    )


def _quarantine(
    store: Store, validated: DataFrame, validation_columns: Sequence[str]
) -> DataFrame:
    with store.batch() as batch:
        jobs = batch.write("jobs", validated.select(*validation_columns))
        batch.write("rejected", rejected(jobs, validation_columns))
    return jobs


def effective_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's scoring weights after redistributing the weights of missing columns."""
    return weights.effective_weights(get_score_jobs(Tables(spark, data_dir)))


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize client headers to canonical column names to identify equivalent spellings."""
    return quality.canonical_headers(Tables(spark, data_dir).uploads)
