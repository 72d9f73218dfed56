"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doordrop.functions.sql import is_in
from doordrop.schema import TABLE_SCHEMAS
from doordrop.session import default_partition_count
from doordrop.settings import ReportLayout, Preset, read_layouts, read_presets
from doordrop.sources.folders import Folder

STEP_BYTES_SETTING = "spark.doordrop.maxBytesPerStep"
_STEP_BYTES_PER_CORE = 256 << 20

# The approximate size of a Parquet row group, which a scan can't split, and the minimum input size per task.
_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 64 << 10
# Co-locate adjacent routes so partial aggregation per upload still reduces the data before the shuffle.
_PARTITION_EXPRESSIONS = {
    "uploads": "hash(upload_id)",
    "inbox_files": "hash(file_id)",
    "route_rows": "hash(upload_id, row_no DIV 500)",
}


class Tables:
    """The tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{self.data_dir}/{table}.parquet")

    def spread(
        self, table: str, file_sizes: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Read a table, repartitioning it for parallelism if it is too small for Spark to split.

        This helps when processing a row costs far more than reading it, as in parsing. If ``file_sizes``
        (path to size in bytes) is given, only those files are read.
        """
        df = self.read(table)
        cores = self.spark.sparkContext.defaultParallelism
        if file_sizes is None:
            total_bytes = Folder(self.spark, f"{self.data_dir}/{table}.parquet").size()
        else:
            df = df.filter(is_in("_metadata.file_path", file_sizes))
            total_bytes = sum(file_sizes.values())
        num_partitions = min(cores, total_bytes // _TASK_BYTES)
        if num_partitions <= 1 or total_bytes >= cores * _SPLIT_BYTES:
            return df
        return df.repartition(num_partitions, F.expr(_PARTITION_EXPRESSIONS[table]))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream with size-limited micro-batches."""
        max_bytes = (
            self.spark.conf.get(STEP_BYTES_SETTING, None)
            or default_partition_count(self.spark) * _STEP_BYTES_PER_CORE
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", int(max_bytes)
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.data_dir}/{{{table}.parquet}}")

    @cached_property
    def uploads(self) -> DataFrame:
        return self.spread("uploads")

    @cached_property
    def route_rows(self) -> DataFrame:
        return self.read("route_rows")

    @cached_property
    def mailings(self) -> DataFrame:
        return self.read("mailings")

    @cached_property
    def inbox_files(self) -> DataFrame:
        return self.spread("inbox_files")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.read("scenarios")

    @cached_property
    def scenario_weights(self) -> DataFrame:
        return self.read("scenario_weights")

    @cached_property
    def run_pairs(self) -> DataFrame:
        return self.read("run_pairs")

    @cached_property
    def presets(self) -> tuple[Preset, ...]:
        return read_presets(self.read("preset_weights"))

    @cached_property
    def layouts(self) -> tuple[ReportLayout, ...]:
        return read_layouts(self.read("report_layouts"))
