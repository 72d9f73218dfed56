"""Test that exports avoid shuffling serialized text, which is several times larger than the source values."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from doordrop.cli import jobs
from doordrop.operators.groups import choose_partition_count
from doordrop.operators.joins import join_runs_by_page
from doordrop.session import with_shuffle_cleanup
from tests.helpers import (
    make_campaign,
    make_mailing,
    make_report,
    routes,
    rows,
    session_with_settings,
    write_tables,
)

# Columns that hold a serialized record or the JSON fragments concatenated to build it.
JSON_COLUMNS = {"record", "cells", "line"}


@pytest.fixture(scope="module")
def saved(spark, sample, tmp_path_factory) -> tuple[str, str]:
    """Return a data directory with one report and its campaign, and an output directory with the saved run."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        uploads=[make_report(1), make_campaign(2, 1)],
        route_rows=routes(1, income=[10, 30, 20]),
        mailings=[make_mailing(2, "G1", revenue=5)],
        **{table: sample[table] for table in ("preset_weights", "report_layouts")},
    )
    output_dir = str(tmp_path_factory.mktemp("output"))
    jobs()["score_routes"](spark, data_dir, output_dir)
    return data_dir, output_dir


@pytest.fixture
def writes_of(spark, saved, monkeypatch, capsys):
    """Return a job runner that reports the columns of each written table and of its upstream shuffles."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    def get_shuffle_columns(df) -> list[set[str]]:
        df.explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]

    def run_job(
        name: str, from_store: bool = True
    ) -> list[tuple[set[str], list[set[str]]]]:
        session = session_with_settings(
            spark, {"spark.sql.debug.maxToStringFields": "1000"}
        )
        jobs()[name](
            session, *saved, **({"run_store": f"{saved[1]}/runs"} if from_store else {})
        )
        return [(set(df.columns), get_shuffle_columns(df)) for df in written_dfs]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return run_job


def assert_records_not_shuffled(writes) -> None:
    shuffle_inputs = [
        shuffle
        for columns, shuffles in writes
        if columns & {"record", "page"}
        for shuffle in shuffles
    ]
    assert shuffle_inputs and not any(
        shuffle & JSON_COLUMNS for shuffle in shuffle_inputs
    )


def test_enables_shuffle_cleanup_and_preserves_caller_config(spark):
    caller_session = session_with_settings(
        spark, {"spark.doordrop.maxGroupRows": "7", "spark.sql.shuffle.partitions": "3"}
    )
    original_conf = caller_session.conf.getAll
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    assert (
        with_shuffle_cleanup(caller_session).conf.getAll == original_conf | cleanup_conf
    )
    assert caller_session.conf.getAll == original_conf


def test_partition_size_is_bounded_for_large_row_counts(spark):
    assert all(
        count / choose_partition_count(spark, count) <= 100_000
        for count in (10**7, 10**8, 10**9)
    )


@pytest.mark.parametrize("stated_count", [95, 20, 1])
def test_each_page_stays_in_one_partition_and_incorrect_count_drops_no_rows(
    spark, stated_count
):
    ranks_df = spark.range(1, 96, 1, 7).selectExpr(
        "1L AS upload_id", "id AS route_rank"
    )
    runs_df = spark.range(1).selectExpr(
        "1L AS upload_id", f"{stated_count}L AS route_count", "'a' AS label"
    )
    actual = rows(
        join_runs_by_page(ranks_df, runs_df, 10).selectExpr(
            "*", "spark_partition_id() AS task"
        ),
        "route_rank",
    )
    assert [(row["route_rank"], row["label"]) for row in actual] == [
        (rank, "a") for rank in range(1, 96)
    ]
    assert len({((row["route_rank"] - 1) // 10, row["task"]) for row in actual}) == 10
    assert (len({row["task"] for row in actual}) > 1) == (stated_count > 10)


def test_stored_tables_use_zstd_compression(saved):
    files = Path(saved[1], "runs", "routes").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
