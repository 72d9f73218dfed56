import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from doordrop.schema import TABLE_SCHEMAS
from doordrop.session import PREFERRED_SETTINGS
from tests.awkward import make_edge_case_tables
from tests.helpers import SMALL_TASK_SETTINGS, Definitions, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=PREFERRED_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate an estimate or a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def mixed_dir(sample, tmp_path_factory) -> str:
    """Create a data directory containing the sample tables plus edge-case uploads."""
    directory = tmp_path_factory.mktemp("mixed")
    write_tables(directory, **sample)
    return write_tables(directory, **make_edge_case_tables())


@pytest.fixture(scope="session")
def mixed(mixed_dir) -> Definitions:
    return Definitions(mixed_dir)


@pytest.fixture(scope="session")
def larger(larger_dir) -> Definitions:
    return Definitions(larger_dir)


@pytest.fixture
def data_dir(sample, tmp_path) -> str:
    """Create a data directory in which only the settings tables are populated."""
    return write_tables(
        tmp_path / "data",
        preset_weights=sample["preset_weights"],
        report_layouts=sample["report_layouts"],
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def small_tasks(spark):
    """Treat groups of over 50 rows as oversized, and disable coalescing so their slices run in separate tasks."""
    for setting, value in SMALL_TASK_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in SMALL_TASK_SETTINGS:
        spark.conf.unset(setting)
