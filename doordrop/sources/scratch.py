"""Intermediate tables, kept in the cluster's shared checkpoint folder so they outlive executors."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from doordrop.functions.sql import Sql, to_columns
from doordrop.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[Folder | None] = ContextVar("job_folder", default=None)


def scratch_folder(spark: SparkSession) -> Folder:
    """The application's own folder, which all executors can reach. It is removed when the application ends."""
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared = tempfile.gettempdir()
    return _application_folder(spark, shared)


@cache
def _application_folder(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, shared).new_temporary("doordrop")


def clears_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job whose result is read from a store: remove its intermediate tables as soon as it ends."""

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        folder = scratch_folder(spark).new_temporary(job.__name__)
        outer = _job_folder.set(folder)
        try:
            return job(spark, *args, **options)
        finally:
            _job_folder.reset(outer)
            folder.remove()

    return run


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` now and return a scan of the result, for several later steps to share."""
    folder = _job_folder.get() or scratch_folder(frame.sparkSession)
    return write_table(frame, (folder / uuid4().hex).path)


def materialize_with_metrics(
    frame: DataFrame, /, keep: Sql = "true", **aggregates: Sql
) -> tuple[DataFrame, Row]:
    """:func:`materialize` the rows to ``keep``, and take some ``aggregates`` of all rows without a further job."""
    observation = Observation()
    written = materialize(
        frame.observe(observation, *to_columns(aggregates)).filter(keep)
    )
    return written, Row(**observation.get)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to a path that doesn't exist yet, and return a scan of it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
