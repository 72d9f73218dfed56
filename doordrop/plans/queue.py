"""Process all pending jobs in the ``uploads`` table in a single run."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import Sql, with_columns, literal, aggregate_by
from doordrop.operators.joins import semi_join_uploads
from doordrop.plans.inputs import get_parent_ids
from doordrop.plans.saved import load_saved_runs, write_roi, write_runs
from doordrop.session import compiles_wide_rows
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import materialize
from doordrop.sources.store import Batch, Store, output_folder
from doordrop.sources.tables import Tables

_STATE_COLUMNS = ("job_status", "attempts", "error_code", "total_rows")


@compiles_wide_rows
def run_pending_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run all queued jobs, and retry running jobs that have an expired lease and attempts remaining.

    Results are written to the ``runs`` and ``roi`` stores before outcomes are upserted into the
    ``queue`` store, so a failed run leaves its jobs pending and the next run overwrites their rows.
    Lease expiry is evaluated at ``now``, which defaults to the current UTC time. Returns the full
    queue, with ``processed`` flagging the jobs handled by this run.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = Store(output / "queue")
    queue = materialize(
        _resolve_queue_state(tables.uploads, store, now or datetime.now(UTC))
    )
    pending_uploads = semi_join_uploads(tables.uploads, queue.filter("processed"))
    state_updates = queue.filter("is_new AND NOT processed").selectExpr(
        "upload_id",
        "job_status",
        "attempts",
        "string(NULL) AS error_code",
        "bigint(NULL) AS total_rows",
    )
    if not queue.filter("processed").isEmpty():
        upload_ids = pending_uploads.select("upload_id").union(
            _unsaved_parents(pending_uploads, Store(output / "runs"))
        )
        outcomes = run_jobs(
            output,
            tables,
            semi_join_uploads(tables.uploads, upload_ids),
            pending_uploads,
        )
        attempts = queue.filter("processed").selectExpr(
            "upload_id", "attempts + 1 AS attempts"
        )
        state_updates = state_updates.unionByName(
            attempts.join(outcomes, "upload_id").select("upload_id", *_STATE_COLUMNS)
        )
    with store.batch() as batch:
        batch.write("jobs", state_updates)
    return queue.select("upload_id", "processed").join(store.read("jobs"), "upload_id")


def _resolve_queue_state(uploads: DataFrame, store: Store, now: datetime) -> DataFrame:
    """Resolve each job's state, preferring the stored state only if it has more attempts than ``uploads``."""
    queue = with_columns(uploads, attempts="bigint(attempts)", is_new="true")
    if not store.is_empty():
        stored_state = store.read("jobs").selectExpr(
            "upload_id", "struct(job_status, attempts) AS stored"
        )
        queue = with_columns(
            queue.join(stored_state, "upload_id", "left"),
            job_status="IF(stored.attempts > attempts, stored.job_status, job_status)",
            attempts="greatest(stored.attempts, attempts)",
        )
        queue = with_columns(
            queue, is_new="NOT stored <=> struct(job_status, attempts)"
        )
    is_retryable = f"job_status = 'RUNNING' AND locked_until < {literal(now)} AND attempts < max_attempts"
    return queue.selectExpr(
        "upload_id",
        "job_status",
        "attempts",
        "is_new",
        f"(job_status = 'QUEUED' OR {is_retryable}) IS TRUE AS processed",
    )


def _unsaved_parents(pending_uploads: DataFrame, run_store: Store) -> DataFrame:
    parent_ids = get_parent_ids(pending_uploads)
    return (
        parent_ids
        if run_store.is_empty()
        else parent_ids.join(
            run_store.only(parent_ids).read("runs"), "upload_id", "anti"
        )
    )


def run_jobs(
    output: Folder, tables: Tables, reports: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Score and save the route reports in ``reports``, then compute ROI for the files in ``campaigns``.

    Returns each job's outcome, read back from the written tables.
    """
    run_store = Store(output / "runs")
    with run_store.batch() as score_batch:
        write_runs(score_batch, reports, tables.route_rows, tables.presets)
    with Store(output / "roi").batch() as roi_batch:
        write_roi(
            roi_batch,
            campaigns,
            tables.mailings,
            load_saved_runs(run_store, get_parent_ids(campaigns)),
        )
    return _read_job_outcomes(score_batch, "score").unionByName(
        _read_job_outcomes(roi_batch, "roi", roi_revenue="sum(revenue)"),
        allowMissingColumns=True,
    )


def _read_job_outcomes(batch: Batch, mode: str, **extra_aggregations: Sql) -> DataFrame:
    aggregations = {
        "total_rows": "count(*)",
        "score_sum": "sum(composite_score)",
        **extra_aggregations,
    }
    upload_totals = aggregate_by(batch.tables["routes"], ["upload_id"], **aggregations)
    return (
        batch.tables["jobs"]
        .join(upload_totals, "upload_id", "left")
        .selectExpr(
            "upload_id",
            f"{literal(mode)} AS job_mode",
            "IF(accepted, 'COMPLETED', 'FAILED') AS job_status",
            "error_code",
            *(
                f"IF(accepted, coalesce({name}, 0), NULL) AS {name}"
                for name in aggregations
            ),
        )
    )
