"""Incrementally process the job queue and the route table."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators.joins import semi_join_uploads
from doordrop.operators.scoring import RANKING_COLUMNS
from doordrop.operators.specs import filter_roi_uploads
from doordrop.plans.queue import run_jobs
from doordrop.plans.saved import write_runs
from doordrop.session import compiles_wide_rows
from doordrop.sources.scratch import clears_scratch, materialize
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables
from doordrop.streaming.journal import iter_pending_deliveries


@compiles_wide_rows
@clears_scratch
def stream_upload_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each new upload in the queue as a job and record its outcome in the ``status`` store.

    Results are written to the ``runs`` and ``roi`` stores. An ROI job that arrives before its parent
    fails initially and is retried when the parent arrives.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = Store(output / "status")
    for delivery in iter_pending_deliveries(
        tables.stream("uploads"), store, filed_by="parent_id"
    ):
        parent_ids_df = delivery.rows.selectExpr("upload_id AS parent_id")
        retry_df = filter_roi_uploads(delivery.history(parent_ids_df)).join(
            parent_ids_df, "parent_id", "semi"
        )
        jobs_df = delivery.rows.unionByName(
            retry_df.join(delivery.rows, "upload_id", "anti")
        )
        outcomes_df = run_jobs(output, tables, delivery.rows, jobs_df)
        with store.batch(delivery.label) as batch:
            batch.write("jobs", outcomes_df)
    return store.read("jobs")


@clears_scratch
def stream_route_rescoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the rankings in the ``runs`` store as report rows arrive incrementally.

    New rows change a report's quartiles, ideal values and ranks, so each report with new rows is fully
    rescored. Other reports are left unchanged.
    """
    tables = Tables(spark, data_dir)
    store = Store(output_folder(spark, output_dir) / "runs")
    for delivery in iter_pending_deliveries(
        tables.stream("route_rows"), store, filed_by="upload_id"
    ):
        changed_ids_df = materialize(delivery.rows.select("upload_id").distinct())
        with store.batch(delivery.label) as batch:
            write_runs(
                batch,
                semi_join_uploads(tables.uploads, changed_ids_df),
                delivery.history(changed_ids_df),
                tables.presets,
            )
    return store.read("routes").select("upload_id", *RANKING_COLUMNS)
