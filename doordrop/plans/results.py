"""Query and maintain stored results. For these jobs, ``data_dir`` is another job's output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doordrop.errors import ErrorCode, JobError
from doordrop.operators.scoring import RANKING_COLUMNS
from doordrop.plans.saved import load_run
from doordrop.schema import HEADINGS, RESULT_HEADINGS
from doordrop.sources.store import Store, open_store, output_folder


def show_run(spark: SparkSession, data_dir: str, upload_id: int) -> DataFrame:
    """Return the routes of a saved run, ordered by rank."""
    routes = load_run(Store(output_folder(spark, data_dir) / "runs"), upload_id)[
        "routes"
    ]
    return routes.select(*RANKING_COLUMNS).orderBy("route_rank")


def show_report(
    spark: SparkSession, data_dir: str, upload_id: int, store: str = "reports"
) -> DataFrame:
    """Return the ranked sheet of an exported score or ROI report, with typed columns named after its headings."""
    report_snapshot = open_store(spark, data_dir, store).lookup(upload_id)
    title_row = report_snapshot.read("titles").first()
    if title_row is None:
        raise JobError(
            ErrorCode.RANKED_NOT_FOUND, f"Upload {upload_id} has no exported report."
        )
    is_roi_report = "ranked_roi" in report_snapshot.commit.schemas
    source_columns = {
        heading: f"cells.{column}" for column, heading in HEADINGS.items()
    }
    if is_roi_report:
        source_columns |= {
            heading: column for column, heading in RESULT_HEADINGS.items()
        }
    columns = (
        F.expr(source_columns.get(heading, "string(NULL)")).alias(heading)
        for heading in title_row.headings
    )
    return (
        report_snapshot.read("ranked_roi" if is_roi_report else "ranked")
        .orderBy("route_rank")
        .select(*columns)
    )


def show_table(spark: SparkSession, data_dir: str, store: str, table: str) -> DataFrame:
    """Return the current rows of a table in a store, such as ``rejected`` in ``runs``."""
    return open_store(spark, data_dir, store).read(table)


def compact_store(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Compact a store into one batch to speed up reads after many small writes. Returns its index table."""
    target_store = open_store(spark, data_dir, store)
    target_store.compact()
    return target_store.read(target_store.index)
