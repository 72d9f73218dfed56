"""Compute scores and ROI for new inbox files. Each micro-batch reads only its own files and their parents."""

from pyspark.sql import DataFrame, SparkSession

from doordrop.errors import ErrorCode
from doordrop.operators.specs import filter_roi_uploads, filter_score_uploads
from doordrop.plans.files import (
    read_file_rankings,
    read_file_results,
    save_file_roi,
    save_file_runs,
    save_new_file_runs,
)
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables
from doordrop.streaming.journal import iter_deliveries_by_reference


@clears_scratch
def score_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new route file against its own statistics and write the results to the ``file_runs`` store."""
    tables = Tables(spark, data_dir)
    store = Store(output_folder(spark, output_dir) / "file_runs")
    for label, files_df in iter_deliveries_by_reference(tables, "inbox_files", store):
        save_file_runs(store, filter_score_uploads(files_df), tables, label)
    return read_file_rankings(store)


@clears_scratch
def roi_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ROI for each new campaign file against its parent's run and write it to the ``file_roi`` store.

    New route files that aren't in the ``file_runs`` store yet are scored first. A campaign file that
    arrives before its parent is buffered in the ``waiting_files`` store under the parent's ID, and is
    processed in the micro-batch that contains the parent.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    runs_store = Store(output / "file_runs")
    roi_store = Store(output / "file_roi")
    pending_store = Store(
        output / "waiting_files", key=("parent_id", "file_id"), index="changes"
    )
    for label, files_df in iter_deliveries_by_reference(
        tables, "inbox_files", pending_store
    ):
        save_new_file_runs(runs_store, files_df, tables)
        retry_df = _read_pending_child_files(
            pending_store, filter_score_uploads(files_df)
        )
        roi_files_df = filter_roi_uploads(files_df).unionByName(retry_df)
        rejected_df = save_file_roi(roi_store, roi_files_df, runs_store)[
            "rejected"
        ].withColumnRenamed("upload_id", "file_id")
        orphans_df = rejected_df.filter(
            f"error_code = '{ErrorCode.RANKED_NOT_FOUND}'"
        ).select(*pending_store.key)
        # The steps above are idempotent. Commit progress last, atomically with the pending state.
        with pending_store.batch(label) as batch:
            batch.write_all(
                changes=orphans_df.union(retry_df.select(*pending_store.key)),
                files=roi_files_df.join(orphans_df, "file_id", "semi"),
            )
    return read_file_results(roi_store)


def _read_pending_child_files(pending_store: Store, reports_df: DataFrame) -> DataFrame:
    if pending_store.is_empty():
        return reports_df.limit(0)
    return pending_store.only(reports_df.selectExpr("file_id AS parent_id")).read(
        "files"
    )
