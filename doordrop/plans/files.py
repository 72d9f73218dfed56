"""Jobs that ingest and process raw CSV files and XLSX workbooks.

A decoded file is treated as a regular upload, with its ``file_id`` used as the ``upload_id``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doordrop.functions.labels import file_format
from doordrop.operators.scoring import RANKING_COLUMNS
from doordrop.operators.screening import validate
from doordrop.operators.specs import filter_roi_uploads, filter_score_uploads
from doordrop.plans.inputs import get_parent_ids
from doordrop.plans.saved import load_saved_runs, write_roi, write_runs
from doordrop.schema import MAILING_HEADERS, ROUTE_HEADERS
from doordrop.session import run_concurrently
from doordrop.sources.files import DecodedFiles, decode_files
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import clears_scratch
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables


def drop_off_files(
    spark: SparkSession,
    data_dir: str,
    files: str,
    category: str | None = None,
    preset: str | None = None,
    job_spec: str | None = None,
    parent_id: int | None = None,
) -> DataFrame:
    """Append raw files to the ``inbox_files`` table and return their IDs.

    Files are treated as campaign files if ``parent_id`` is set, and as route reports otherwise. Each ID
    is a hash of the file and its job parameters, so resubmitting the same file and job is idempotent.
    """
    job_columns = {
        "kind": F.lit("score" if parent_id is None else "roi"),
        "parent_id": F.lit(parent_id).cast("bigint"),
        "category": F.lit(category).cast("string"),
        "preset": F.lit(preset).cast("string"),
        "input_ref": F.col("path"),
        "job_spec": F.lit(job_spec).cast("string"),
        "file_bytes": F.col("content"),
    }
    incoming_files = (
        spark.read.format("binaryFile")
        .load(files)
        .withColumns(job_columns)
        .selectExpr(
            f"shiftrightunsigned(xxhash64({', '.join(job_columns)}), 1) AS file_id",
            *job_columns,
            "convert_timezone('UTC', localtimestamp()) AS created_at",
        )
    )
    inbox = Folder(spark, str(data_dir)) / "inbox_files.parquet"
    new_files = (
        incoming_files.join(Tables(spark, data_dir).inbox_files, "file_id", "anti")
        if inbox.exists()
        else incoming_files
    )
    new_files.write.mode("append").parquet(inbox.path)
    return incoming_files.select("file_id", "input_ref")


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered rows of every readable CSV file as arrays of cells."""
    return decode_files(_filter_files_by_format(Tables(spark, data_dir), "csv")).rows()


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet: str | None = None
) -> DataFrame:
    """Return the numbered rows of ``sheet`` (default: the first sheet) from every readable workbook."""
    return decode_files(
        _filter_files_by_format(Tables(spark, data_dir), "xlsx"), sheet=sheet
    ).rows()


def _filter_files_by_format(tables: Tables, format_name: str) -> DataFrame:
    return _select_file_contents(
        tables.inbox_files.filter(f"{file_format('input_ref')} = '{format_name}'")
    )


def _select_file_contents(files: DataFrame) -> DataFrame:
    return files.select("file_id", "input_ref", "file_bytes")


@clears_scratch
def triage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's format, headers and row count, or its read error, to the ``triage`` store."""
    decoded = decode_files(
        _select_file_contents(Tables(spark, data_dir).inbox_files), with_rows=False
    )
    with _file_store(spark, output_dir, "triage").batch() as batch:
        manifest = batch.write("files", _build_file_manifest(decoded))
        batch.write("rejected", _filter_unreadable_files(manifest))
    return manifest


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report read errors, missing columns and available filters for each route report file."""
    reports = filter_score_uploads(Tables(spark, data_dir).inbox_files).drop("job_spec")
    uploads = (
        decode_files(reports, with_rows=False)
        .files()
        .withColumnRenamed("file_id", "upload_id")
    )
    return validate(uploads).withColumnRenamed("upload_id", "file_id")


@clears_scratch
def load_route_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest route reports of any format and column order into the ``route_landing`` store as raw strings."""
    files = filter_score_uploads(Tables(spark, data_dir).inbox_files)
    return _ingest_files(
        _file_store(spark, output_dir, "route_landing"), files, ROUTE_HEADERS
    )


@clears_scratch
def load_campaign_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest campaign files of any format and column order into the ``mailing_landing`` store as raw strings."""
    files = filter_roi_uploads(Tables(spark, data_dir).inbox_files)
    return _ingest_files(
        _file_store(spark, output_dir, "mailing_landing"), files, MAILING_HEADERS
    )


def _file_store(spark: SparkSession, output_dir: str | None, name: str) -> Store:
    return Store(
        output_folder(spark, output_dir) / name, key=["file_id"], index="files"
    )


def _build_file_manifest(decoded: DecodedFiles) -> DataFrame:
    return decoded.files().selectExpr(
        "file_id", "file_format", "read_error AS error_code", "headers", "row_count"
    )


def _filter_unreadable_files(manifest: DataFrame) -> DataFrame:
    return manifest.filter("error_code IS NOT NULL").select(
        "file_id", "file_format", "error_code"
    )


def _ingest_files(
    store: Store, files: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Decode files into the store and return its ``rows`` table.

    Headers are saved in the ``files`` table because a missing column looks the same as a blank one in ``rows``.
    """
    decoded = decode_files(_select_file_contents(files), columns)
    manifest = _build_file_manifest(decoded)
    with store.batch() as batch:
        batch.write_all(
            files=manifest,
            rejected=_filter_unreadable_files(manifest),
            rows=decoded.rows(columns),
        )
    return store.read("rows")


def to_upload_tables(
    decoded: DecodedFiles, columns: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Convert decoded files to DataFrames of uploads and their raw rows, keyed by ``upload_id``."""
    uploads = decoded.files()
    rows = decoded.rows(columns)
    return uploads.withColumnRenamed("file_id", "upload_id"), rows.withColumnRenamed(
        "file_id", "upload_id"
    )


def read_file_rankings(store: Store) -> DataFrame:
    """Read the ranked routes from a run store populated from files."""
    return store.read("routes").selectExpr("upload_id AS file_id", *RANKING_COLUMNS)


def read_file_results(store: Store) -> DataFrame:
    """Read the routes and their campaign results from an ROI store populated from files."""
    return store.read("routes").withColumnRenamed("upload_id", "file_id")


@clears_scratch
def score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw route report files into the ``file_runs`` store and return the ranked routes."""
    tables = Tables(spark, data_dir)
    store = Store(output_folder(spark, output_dir) / "file_runs")
    save_file_runs(store, filter_score_uploads(tables.inbox_files), tables)
    return read_file_rankings(store)


def save_file_runs(
    store: Store, files: DataFrame, tables: Tables, delivery_id: str | None = None
) -> dict[str, DataFrame]:
    """Score route files into a run store, saving cells from unrecognized columns to ``extras``.

    Returns the written tables.
    """
    decoded = decode_files(files, ROUTE_HEADERS)
    extra_cells = decoded.other_cells(ROUTE_HEADERS).withColumnRenamed(
        "file_id", "upload_id"
    )
    with store.batch(delivery_id) as batch:
        run_concurrently(
            tables.spark,
            lambda: write_runs(
                batch, *to_upload_tables(decoded, ROUTE_HEADERS), tables.presets
            ),
            lambda: batch.write("extras", extra_cells),
        )
    return batch.tables


def save_new_file_runs(store: Store, files: DataFrame, tables: Tables) -> None:
    """Score and save the route reports in ``files`` that are not yet in the store."""
    new_files = filter_score_uploads(files)
    if not store.is_empty():
        existing_jobs = store.only(new_files.selectExpr("file_id AS upload_id")).read(
            "jobs"
        )
        new_files = new_files.join(
            existing_jobs.selectExpr("upload_id AS file_id"), "file_id", "anti"
        )
    if store.is_empty() or not new_files.isEmpty():
        save_file_runs(store, new_files, tables)


@clears_scratch
def roi_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ROI from raw campaign files and write it to the ``file_roi`` store.

    Only the parent runs are read from the ``file_runs`` store. Missing parents are scored first.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output_dir)
    parent_ids = filter_roi_uploads(tables.inbox_files).selectExpr(
        "parent_id AS file_id"
    )
    run_store = Store(output / "file_runs")
    roi_store = Store(output / "file_roi")
    save_new_file_runs(
        run_store, tables.inbox_files.join(parent_ids, "file_id", "semi"), tables
    )
    save_file_roi(roi_store, tables.inbox_files, run_store)
    return read_file_results(roi_store)


def save_file_roi(
    roi_store: Store, files: DataFrame, run_store: Store
) -> dict[str, DataFrame]:
    """Compute and save ROI for campaign files against their parents in ``run_store``. Returns the written tables."""
    decoded, parent_runs = run_concurrently(
        roi_store.spark,
        lambda: decode_files(filter_roi_uploads(files), MAILING_HEADERS),
        lambda: load_saved_runs(run_store, get_parent_ids(files)),
    )
    with roi_store.batch() as batch:
        write_roi(batch, *to_upload_tables(decoded, MAILING_HEADERS), parent_runs)
    return batch.tables
