"""Save and load scored runs and campaign ROI results.

These steps are shared by the batch, file, queue and streaming jobs.

A run store has the tables ``jobs``, ``rejected``, ``routes``, ``runs`` (metadata and warnings), ``audit``,
``clipped``, ``notes`` and ``profiles``. An ROI store has ``jobs``, ``rejected``, ``campaigns`` and ``routes``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from doordrop.errors import ERROR_MESSAGES, ErrorCode, JobError
from doordrop.operators.audits import audit_details
from doordrop.operators.inspection import (
    CONDITION_ERROR,
    DIGESTS,
    Condition,
    inspect_runs,
    restricted,
)
from doordrop.operators.joins import (
    STORED_ROUTE_COUNT,
    repartition_by_key,
    semi_join_uploads,
)
from doordrop.operators.roi import (
    MEASURED_COLUMNS,
    make_campaign_joiner,
    summarize_campaign_mailings,
    with_campaign_results,
)
from doordrop.operators.runs import (
    REPORT_COLUMNS,
    SAVED_COLUMNS,
    ScoredRuns,
    build_run_metadata,
    ranked_routes,
    score_runs,
    build_summary_tables,
    with_warnings,
)
from doordrop.operators.scoring import RANKING_COLUMNS, plan_runs
from doordrop.operators.screening import validate_campaigns, validate_reports
from doordrop.operators.specs import filter_score_uploads
from doordrop.plans.inputs import create_upload_ids_df, get_parent_ids, planned_runs
from doordrop.session import run_concurrently
from doordrop.settings import Preset
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import materialize_with_metrics
from doordrop.sources.store import Batch, Snapshot, Store
from doordrop.sources.tables import Tables

SUPPORTING_PARTS = ("audit", "clipped", "notes", "profiles")
RUN_PARTS = ("runs", "routes", *SUPPORTING_PARTS)
REPORT_VALIDATION_COLUMNS = (
    "upload_id",
    "accepted",
    "error_code",
    "missing_columns",
    "weight_sum",
)
CAMPAIGN_VALIDATION_COLUMNS = ("upload_id", "parent_id", "accepted", "error_code")


def rejected(validated: DataFrame, validation_columns: Sequence[str]) -> DataFrame:
    """Return the uploads that failed validation, with their error code and details."""
    return validated.filter("NOT accepted").select(*validation_columns).drop("accepted")


def write_runs(
    batch: Batch, uploads: DataFrame, route_rows: DataFrame, presets: Sequence[Preset]
) -> None:
    """Validate the reports in ``uploads``, quarantine invalid ones and write a complete run for each valid one.

    Routes are shuffled once, for scoring. The downstream tables are derived from the output of that pass.
    """
    jobs = batch.write(
        "jobs",
        validate_reports(repartition_by_key(uploads, "upload_id")),
        clustered=True,
    )
    run_plans = plan_runs(jobs.filter("accepted"), presets)
    routes, _ = run_concurrently(
        uploads.sparkSession,
        lambda: batch.write(
            "routes",
            ranked_routes(route_rows, run_plans, SAVED_COLUMNS),
            clustered=True,
        ),
        lambda: batch.write(
            "rejected", rejected(jobs, REPORT_VALIDATION_COLUMNS), clustered=True
        ),
    )

    def write_run_summaries() -> None:
        runs = batch.write(
            "runs",
            with_warnings(build_run_metadata(run_plans, routes), presets),
            clustered=True,
        )
        batch.write_all(clustered=True, **build_summary_tables(runs))

    run_concurrently(
        uploads.sparkSession,
        write_run_summaries,
        lambda: batch.write("clipped", audit_details(routes), clustered=True),
    )


def save_all_runs(store: Store, tables: Tables) -> Batch:
    """Score and save every report in the input tables."""
    with store.batch() as batch:
        write_runs(batch, tables.uploads, tables.route_rows, tables.presets)
    return batch


def get_or_populate_run_store(
    tables: Tables, output: Folder, run_store: str | None
) -> Store:
    """Return the store at ``run_store`` if given. Otherwise return the ``runs`` store, populating it if empty."""
    store = Store(
        Folder(tables.spark, str(run_store)) if run_store else output / "runs"
    )
    if not run_store and store.is_empty():
        save_all_runs(store, tables)
    return store


def load_saved_runs(store: Store, upload_ids: DataFrame) -> ScoredRuns:
    """Load the saved runs for ``upload_ids``, reading only the buckets that contain them."""
    return _read_run_parts(store.only(upload_ids).read)


def load_and_inspect_runs(
    snapshot: Snapshot, upload_ids: DataFrame
) -> tuple[ScoredRuns, DataFrame]:
    """Load the requested runs, tolerating missing files, and return them with their :func:`inspect_runs` results."""
    filtered_snapshot = snapshot.only(upload_ids)
    recovered_runs = _read_run_parts(filtered_snapshot.salvage)
    return recovered_runs, inspect_runs(
        recovered_runs, filtered_snapshot.salvage("jobs"), upload_ids
    )


def load_complete_runs(
    store: Store, upload_ids: DataFrame
) -> tuple[ScoredRuns, DataFrame]:
    """Return the requested runs that are complete, as saved, and the ``error_code`` for every requested ID."""
    recovered_runs, inspection = load_and_inspect_runs(store.snapshot(), upload_ids)
    is_complete = f"condition = '{Condition.WHOLE}'"
    inspected_runs, (changed_count,) = materialize_with_metrics(
        inspection.drop(*DIGESTS),
        changed=f"count_if(IF({is_complete}, NOT saved_range <=> score_range, accepted OR found_count > 0))",
    )
    complete_runs = inspected_runs.filter(is_complete)
    runs = (
        restricted(recovered_runs, complete_runs)
        if changed_count
        else ScoredRuns(complete_runs, recovered_runs.routes, recovered_runs.saved)
    )
    return runs, inspected_runs.selectExpr(
        "upload_id", f"{CONDITION_ERROR} AS error_code"
    )


def load_or_score_runs(
    tables: Tables, run_store: str | None, columns: Sequence[str] = REPORT_COLUMNS
) -> ScoredRuns:
    """Load the input reports' complete runs from ``run_store`` if given. Otherwise score the reports."""
    if run_store:
        return load_complete_runs(
            Store(Folder(tables.spark, str(run_store))),
            filter_score_uploads(tables.uploads),
        )[0]
    return score_runs(tables.route_rows, planned_runs(tables), columns)


def _read_run_parts(read_table: Callable[[str], DataFrame]) -> ScoredRuns:
    return ScoredRuns(
        read_table("runs"),
        read_table("routes"),
        {name: read_table(name) for name in SUPPORTING_PARTS},
    )


def load_run(store: Store, upload_id: int) -> dict[str, DataFrame]:
    """Load the tables of one complete run, keyed by name, reading only that run's bucket."""
    error_code = ErrorCode.RANKED_NOT_FOUND
    if not store.is_empty():
        run, inspection = load_and_inspect_runs(
            store.snapshot(), create_upload_ids_df(store.spark, [upload_id])
        )
        (error_code,) = inspection.selectExpr(CONDITION_ERROR).first()
    if error_code:
        raise JobError(
            ErrorCode(error_code), f"Upload {upload_id}. {ERROR_MESSAGES[error_code]}"
        )
    return {"runs": run.runs, "routes": run.routes, **run.saved}


def save_missing_parents(store: Store, tables: Tables) -> None:
    """Score and save the input campaigns' parent reports that are not yet in the store. Existing runs are unchanged."""
    parent_ids = get_parent_ids(tables.uploads)
    missing_parents = semi_join_uploads(tables.uploads, parent_ids)
    if not store.is_empty():
        missing_parents = missing_parents.join(
            store.only(parent_ids).salvage("jobs").filter("accepted"),
            "upload_id",
            "anti",
        )
    if (
        store.is_empty()
        or not validate_reports(missing_parents).filter("accepted").isEmpty()
    ):
        with store.batch() as batch:
            write_runs(batch, missing_parents, tables.route_rows, tables.presets)


def load_parent_runs(store: Store, tables: Tables) -> ScoredRuns:
    """Load the input campaigns' parent runs, backfilling missing ones with :func:`save_missing_parents`."""
    save_missing_parents(store, tables)
    return load_saved_runs(store, get_parent_ids(tables.uploads))


def write_roi(
    batch: Batch, uploads: DataFrame, mailings: DataFrame, parent_runs: ScoredRuns
) -> None:
    """Validate the campaign files in ``uploads`` against ``parent_runs`` and write ROI results for the valid ones."""
    jobs = batch.write("jobs", validate_campaigns(uploads, parent_runs.runs))
    campaigns = jobs.filter("accepted")
    summary, join_campaigns, _ = run_concurrently(
        uploads.sparkSession,
        lambda: batch.write(
            "campaigns",
            summarize_campaign_mailings(campaigns.select("upload_id"), mailings),
        ),
        lambda: make_campaign_joiner(parent_runs.runs, campaigns, STORED_ROUTE_COUNT),
        lambda: batch.write(
            "rejected", rejected(jobs, CAMPAIGN_VALIDATION_COLUMNS), clustered=True
        ),
    )
    route_results = with_campaign_results(
        join_campaigns(
            parent_runs.routes.select("upload_id", *RANKING_COLUMNS), "row_no"
        ),
        summary,
    )
    batch.write("routes", route_results.select("upload_id", *MEASURED_COLUMNS))
