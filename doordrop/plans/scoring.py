"""Score and rank the routes in each report, persist the runs, and explain the scores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.labels import driver_label
from doordrop.functions.sql import literal, aggregate_by
from doordrop.operators import reach, scoring
from doordrop.operators.runs import with_warnings
from doordrop.operators.specs import filter_score_uploads
from doordrop.plans.inputs import placeholder_runs, planned_runs
from doordrop.plans.saved import (
    get_or_populate_run_store,
    load_and_inspect_runs,
    save_all_runs,
)
from doordrop.session import compiles_wide_rows
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Batch, Store, output_folder
from doordrop.sources.tables import Tables

# Maps each stored table of a run to its row count column.
_PART_COUNTS = {
    "routes": "route_count",
    "audit": "audit_count",
    "clipped": "clipped_count",
    "notes": "note_count",
    "profiles": "profile_count",
}


@clears_scratch
def score_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each client's routes by mailing priority. This is the main job.

    Each report is validated, cleaned, scaled, matched to its ideal customer profile, weighted and ranked using
    its own spec and statistics. The full run is written to the ``runs`` store: ranked routes with their
    cleaned and scaled columns, warnings, audits, notes and profiles. The store also records rejected uploads.
    A rerun overwrites an upload's rows.
    """
    return (
        _save_runs(spark, data_dir, output_dir)
        .tables["routes"]
        .select("upload_id", *scoring.RANKING_COLUMNS)
    )


@clears_scratch
def store_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and save as in :func:`score_routes`, then return a summary of each stored run."""
    return list_runs(_save_runs(spark, data_dir, output_dir).store)


def _save_runs(spark: SparkSession, data_dir: str, output_dir: str | None) -> Batch:
    return save_all_runs(
        Store(output_folder(spark, output_dir) / "runs"), Tables(spark, data_dir)
    )


@compiles_wide_rows
def verify_saved_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_store: str | None = None,
) -> DataFrame:
    """Check that each report's saved run is complete and its routes are unchanged since scoring.

    Run this after copying, restoring or pruning a store. Runs are read from the ``run_store`` folder, by default the
    ``runs`` store, which is populated first if empty. ``condition`` is whole, miscounted, incomplete or missing.
    """
    tables = Tables(spark, data_dir)
    store = get_or_populate_run_store(
        tables, output_folder(spark, output_dir), run_store
    )
    _, inspection_df = load_and_inspect_runs(
        store.snapshot(), filter_score_uploads(tables.uploads)
    )
    return inspection_df.select(
        "upload_id", "condition", "route_count", "found_count", "is_altered"
    )


def list_runs(store: Store) -> DataFrame:
    """Return one row per stored run, with its metadata and the row count read back from each table."""
    part_dfs = (
        store.read(part).selectExpr(
            "upload_id",
            f"{literal(part)} AS part",
            f"{'composite_score' if part == 'routes' else '0D'} AS score",
        )
        for part in _PART_COUNTS
    )
    count_exprs = {
        column: f"count_if(part = {literal(part)})"
        for part, column in _PART_COUNTS.items()
    }
    totals_df = aggregate_by(
        reduce(DataFrame.union, part_dfs),
        ["upload_id"],
        **count_exprs,
        score_sum="sum(score)",
    )
    metadata_df = store.read("runs").selectExpr(
        "upload_id",
        "category",
        "report_label",
        "profile_mode",
        "driver",
        f"{driver_label('driver')} AS driver_label",
    )
    return metadata_df.join(totals_df, "upload_id", "left").fillna(0)


def score_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List issues that silently degrade a run: dropped or ineffective weights, missing inputs, invalid settings."""
    tables = Tables(spark, data_dir)
    return with_warnings(placeholder_runs(tables), tables.presets).selectExpr(
        "upload_id", "inline(warnings)"
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each route's score into one row per weighted component. Contributions sum to the score."""
    tables = Tables(spark, data_dir)
    return scoring.compute_contributions(tables.route_rows, planned_runs(tables))


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of mail pieces needed to cover each ranking's included routes, in rank order."""
    tables = Tables(spark, data_dir)
    return reach.cumulative_reach(tables.route_rows, planned_runs(tables))


def score_pooled_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ranking per category on shared scales, for owners comparing multiple locations."""
    tables = Tables(spark, data_dir)
    return scoring.score_pooled(tables.route_rows, planned_runs(tables))
