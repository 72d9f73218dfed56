"""Helpers for building input tables and files and comparing results."""

import csv
import io
import json
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from doordrop.cli import jobs
from doordrop.definitions import statements, steps
from doordrop.operators.groups import MAX_GROUP_ROWS_SETTING
from doordrop.schema import MAILING_HEADERS, ROUTE_HEADERS, TABLE_SCHEMAS
from doordrop.sources.folders import Folder
from doordrop.sources.store import Store

BASE_COLUMNS = (
    "geocode",
    "income",
    "home_value",
    "owner_occupied",
    "year_built",
    "distance_miles",
)
# Treat groups of over 50 rows as oversized, and disable coalescing so their slices run in separate tasks.
SMALL_TASK_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "50",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# The timestamp that the queue's SQL definition uses to check lease expiry.
QUEUE_TIME = datetime(2027, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table in ``data_dir``. Other tables are created empty if missing."""
    for table, ddl in TABLE_SCHEMAS.items():
        path = Path(data_dir) / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                (name, _ARROW_TYPES[dtype])
                for name, dtype in map(str.split, ddl.split(","))
            )
            pq.write_table(
                pa.Table.from_pylist(tables.get(table, []), schema),
                path / f"{uuid4().hex}.parquet",
            )
    return str(data_dir)


def make_report(
    upload_id: int, columns=BASE_COLUMNS, spec: dict | None = None, **overrides
) -> dict:
    """Build a queued route report, scored on income only unless ``spec`` overrides the weights."""
    return {
        "upload_id": upload_id,
        "kind": "score",
        "category": "Home Services",
        "preset": "Manual",
        "input_ref": f"uploads/{upload_id}.csv",
        "job_spec": json.dumps({"weights": {"$ Income": 1}} | (spec or {})),
        "created_at": datetime(2026, 1, 1),
        "headers": [ROUTE_HEADERS[column] for column in columns],
        "job_status": "QUEUED",
        "attempts": 0,
        "max_attempts": 3,
    } | overrides


def make_campaign(upload_id: int, parent_id: int | None, **overrides) -> dict:
    defaults = {
        "kind": "roi",
        "parent_id": parent_id,
        "job_spec": None,
        "headers": list(MAILING_HEADERS.values()),
    }
    return make_report(upload_id) | defaults | overrides


def routes(upload_id: int, **columns: list) -> list[dict]:
    """Build route rows from one list of values per column."""
    return [
        {"upload_id": upload_id, "row_no": row_no, "geocode": f"G{row_no}"}
        | {
            name: None if value is None else str(value)
            for name, value in zip(columns, values, strict=True)
        }
        for row_no, values in enumerate(zip(*columns.values(), strict=True))
    ]


def make_mailing(upload_id: int, geocode: str | None, **fields) -> dict:
    defaults = {
        "upload_id": upload_id,
        "campaigns": geocode,
        "received_at": datetime(2026, 2, 1),
    }
    return defaults | {name: str(value) for name, value in fields.items()}


def make_inbox_file(
    upload: dict, content: bytes | None, extension: str = "csv"
) -> dict:
    return upload | {
        "file_id": upload["upload_id"],
        "input_ref": f"inbox/file.{extension}",
        "file_bytes": content,
    }


def csv_bytes(records: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()


def build_sheet_xml(records: list[list]) -> str:
    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text, {"\r": "&#13;"})}</t></is></c>'
        )

    return "".join(
        f"<row>{''.join(map(render_cell, record))}</row>" for record in records
    )


def build_xlsx_bytes(
    shared_strings: str = "", method: int = zipfile.ZIP_DEFLATED, **sheets: str
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1), strict=True))
    tabs = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{rel_ns}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>{tabs}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        for name, xml in sheets.items():
            part = f"<worksheet {xmlns}><sheetData>{xml}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{sheet_ids[name]}.xml", part)
    return buffer.getvalue()


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting, value)
    return session


def count_spark_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the application has run so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def get_bytes_read(spark: SparkSession) -> int:
    """Return the number of bytes the application has read from files so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@contextmanager
def plans_run(spark: SparkSession):
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(queries))

    plans = []
    last_id = max((query.executionId() for query in list_executions()), default=-1)
    yield plans
    plans.extend(
        query.physicalPlanDescription()
        for query in list_executions()
        if query.executionId() > last_id
    )


def corrupt_other_buckets(store: Store, *keys: int) -> int:
    """Corrupt every data file outside the buckets of ``keys`` and return the number of files corrupted."""
    keys_df = store.spark.createDataFrame(pa.table({store.key[0]: keys}))
    key_buckets = {
        f"bucket={row.bucket}"
        for row in store.snapshot().commit.with_bucket(keys_df).collect()
    }
    other_files = [
        file
        for file in Path(store.folder.path).glob("*/batch=*/*/*.parquet")
        if file.parent.name not in key_buckets
    ]
    for file in other_files:
        file.write_bytes(b"made-up damage")
    return len(other_files)


def copy_store_with_changes(
    store: Store, path: Path, **transforms: Callable[[DataFrame], DataFrame]
) -> Store:
    """Copy the current snapshot to a new store, applying ``transforms`` to the named tables."""
    snapshot = store.snapshot()
    target_store = Store(Folder(store.spark, str(path)))
    tables = {table: snapshot.read(table) for table in snapshot.commit.schemas}
    with target_store.batch() as batch:
        batch.write_all(
            **tables
            | {
                table: transform(tables[table])
                for table, transform in transforms.items()
            }
        )
    return target_store


@contextmanager
def dying_before_commit_to(store: str, after: int = 0):
    """Simulate a job crash after its files are written but before the store commits them.

    The first ``after`` commits succeed.
    """
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"/{store}/" in folder.path and next(commit_counter) >= after:
            raise InterruptedError
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def run_jobs_concurrently(
    spark: SparkSession, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run jobs concurrently, since each leaves most cores idle. A job's error is raised when its result is read."""
    jobs_by_name = jobs()

    def run_job(name: str) -> pa.Table:
        options = {"now": QUEUE_TIME} if name == "run_pending_uploads" else {}
        return jobs_by_name[name](spark, data_dir, **options).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def rows(df: DataFrame, *order_by: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in rows(df, *(order_by or ("upload_id", "row_no")))]


def about(value):
    """Wrap a float for approximate comparison, and return any other value unchanged."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    result = actual if isinstance(actual, pa.Table) else actual.toArrow()
    schemas = [
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
        for table in (result, expected)
    ]
    assert schemas[0] == schemas[1]
    fields_floats_last = sorted(
        result.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_list(field.type)
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        assert result[field.name].to_pylist() == list(
            map(about, expected[field.name].to_pylist())
        ), field.name


class Definitions:
    """Evaluates the SQL definitions over a data directory in DuckDB, materializing each at most once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self._done = set()
        for table in TABLE_SCHEMAS:
            self.connection.register(
                table, pq.read_table(f"{data_dir}/{table}.parquet")
            )

    def table(self, name: str) -> pa.Table:
        for step in steps(name):
            if step not in self._done:
                self.connection.execute(f"CREATE TABLE {step} AS {statements()[step]}")
                self._done.add(step)
        return self.connection.sql(f"FROM {name}").to_arrow_table()

    def frame(self, name: str):
        return self.table(name).to_pandas()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()
