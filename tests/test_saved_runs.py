"""Test that jobs on a store of 1,000 runs read only the runs they need and use them as saved."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from doordrop.functions.sql import with_columns
from doordrop.operators import drift, joins
from doordrop.plans.comparison import compare_saved_runs
from doordrop.plans.roi import measure_roi
from doordrop.plans.scoring import score_routes, verify_saved_runs
from doordrop.sources.folders import Folder
from doordrop.sources.records import read_sheet_records
from doordrop.sources.store import BUCKETS_SETTING, Store, open_store
from tests.helpers import (
    copy_store_with_changes,
    make_campaign,
    column,
    count_spark_jobs,
    local_path,
    make_mailing,
    make_report,
    routes,
    rows,
    session_with_settings,
    corrupt_other_buckets,
    write_tables,
)

RUN_IDS = range(1, 1001)


@pytest.fixture(scope="module")
def thousand_runs(spark, sample, tmp_path_factory) -> Store:
    """Build a store of runs with the same five routes, ranked from G4 down to G0. The income of G4 is clipped."""
    base_dir = tmp_path_factory.mktemp("thousand")
    data_dir = write_tables(
        base_dir / "data",
        uploads=[make_report(n) for n in RUN_IDS],
        route_rows=[
            row for n in RUN_IDS for row in routes(n, income=[10, 20, 30, 40, 1000])
        ],
        preset_weights=sample["preset_weights"],
    )
    score_routes(
        session_with_settings(spark, {BUCKETS_SETTING: "16"}), data_dir, str(base_dir)
    )
    return open_store(spark, str(base_dir), "runs")


@pytest.fixture
def own_copy(spark, thousand_runs, output_dir) -> Store:
    return Store(
        Folder(spark, shutil.copytree(thousand_runs.folder.path, f"{output_dir}/runs"))
    )


@pytest.fixture(scope="module")
def tampered(thousand_runs, tmp_path_factory) -> str:
    """Run 2 has a higher top score, 3 no audit, 4 a missing route, 5 no metadata, 6 no routes and 7 reversed ranks."""
    overrides = {
        "composite_score": "IF(upload_id = 2 AND route_rank = 1, 7D, composite_score)",
        "route_rank": "IF(upload_id = 7, 6 - route_rank, route_rank)",
    }
    return copy_store_with_changes(
        thousand_runs,
        tmp_path_factory.mktemp("tampered") / "runs",
        routes=lambda df: with_columns(df, **overrides).filter(
            "upload_id != 6 AND (upload_id != 4 OR row_no != 2)"
        ),
        audit=lambda df: df.filter("upload_id != 3"),
        runs=lambda df: df.filter("upload_id != 5"),
    ).folder.path


def snapshot_mtimes(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*")}


def test_saving_run_shuffles_routes_once_with_bounded_job_count(
    spark, sample_dir, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        plans[Path(path).parent.name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    initial_job_count = count_spark_jobs(spark)
    score_routes(spark, sample_dir).collect()
    assert count_spark_jobs(spark) - initial_job_count <= 20
    assert plans["routes"].count("Exchange hashpartitioning(upload_id") == 1
    assert not any(
        "Exchange" in plans[part]
        for part in ("clipped", "audit", "notes", "profiles", "rejected")
    )
    assert "findings#" in plans["runs"] and "home_value#" not in plans["runs"]


def test_campaign_reads_only_parent_bucket_without_counting_routes(
    spark, own_copy, data_dir, output_dir, monkeypatch
):
    assert corrupt_other_buckets(own_copy, 7) >= 15 * 5
    scanned_files = []
    original_heavy_keys = joins._heavy_keys

    def spy_heavy_keys(key, sizes_df, *args):
        scanned_files.extend(sizes_df.inputFiles())
        return original_heavy_keys(key, sizes_df, *args)

    monkeypatch.setattr(joins, "_heavy_keys", spy_heavy_keys)
    write_tables(
        data_dir,
        uploads=[make_campaign(2000, 7)],
        mailings=[make_mailing(2000, "G3", mailing_qty=50, responded=2)],
    )
    # With a limit of two rows per task, the metadata's route count of five makes the parent a skewed key.
    roi_df = measure_roi(
        session_with_settings(spark, {"spark.doordrop.maxGroupRows": "2"}),
        data_dir,
        output_dir,
    )
    assert column(roi_df, "response_pct") == [None, None, None, 4, None]
    assert any("/runs/runs/" in file for file in scanned_files) and not any(
        "/runs/routes/" in file for file in scanned_files
    )


def test_verify_saved_runs_reports_status_of_each_run(spark, tampered, data_dir):
    write_tables(data_dir, uploads=[make_report(n) for n in (1, 2, 3, 4, 5, 6, 5000)])
    assert sorted(verify_saved_runs(spark, data_dir, run_store=tampered).collect()) == [
        (1, "whole", 5, 5, False),
        (2, "whole", 5, 5, True),
        (3, "incomplete", 5, 5, False),
        (4, "miscounted", 5, 4, True),
        (5, "incomplete", None, 5, None),
        (6, "missing", 5, 0, True),
        (5000, "missing", None, 0, None),
    ]


def test_only_pairs_with_unequal_digests_are_aligned(
    spark, own_copy, tampered, data_dir, output_dir, monkeypatch
):
    corrupt_other_buckets(own_copy, 9)
    write_tables(
        data_dir,
        run_pairs=[
            {"pair_id": n, "original_id": 9, "current_id": n} for n in range(1, 9)
        ],
    )
    aligned_pair_ids = []
    original_route_differences = drift.route_differences

    def spy_route_differences(routes_df, pairs_df, columns):
        aligned_pair_ids.extend(column(pairs_df, "pair_id", "pair_id"))
        assert routes_df.count() == 5 + 5 + 4 + 5
        return original_route_differences(routes_df, pairs_df, columns)

    monkeypatch.setattr(drift, "route_differences", spy_route_differences)
    diff_df = compare_saved_runs(spark, data_dir, output_dir, current_store=tampered)
    assert aligned_pair_ids == [2, 4, 7]
    assert sorted(
        row[:5] for row in diff_df.filter("part != 'dashboard'").collect()
    ) == [
        (2, "ranked", "G4", "Composite Score", "changed"),
        (3, "run", "", "", "not_comparable"),
        (4, "ranked", "G2", "", "original_only"),
        *((n, "run", "", "", "not_comparable") for n in (5, 6)),
    ]
    verdicts = rows(
        open_store(spark, output_dir, "saved_comparisons").read("verdicts"), "pair_id"
    )
    assert [
        (row["pair_id"], row["same_order"])
        for row in verdicts
        if row["verdict"] == "parity"
    ] == [
        (1, True),
        (7, False),
        (8, True),
    ]


def read_exported_files(
    spark, output_dir: str, store_name: str, upload_id: int
) -> tuple[dict, bytes | None, dict[str, list]]:
    """Read an upload's JSON document, the workbook it references and its records by part from the exported files."""
    upload_store = open_store(spark, output_dir, store_name).lookup(upload_id)
    (path,) = (
        local_path(row.path)
        for row in upload_store.read("artifacts").filter("sheet IS NULL").collect()
    )
    document = json.loads(path.read_text())
    records_by_part = {}
    for page in rows(upload_store.read("files"), "part", "page"):
        records_by_part.setdefault(page["part"], []).extend(
            map(json.loads, local_path(page["path"]).read_bytes().splitlines())
        )
    workbook = (
        path.with_name(document["artifacts"]["xlsx"]).read_bytes()
        if "artifacts" in document
        else None
    )
    return document, workbook, records_by_part


def read_sheet_column(
    workbook: bytes, sheet: str, column_name: str
) -> list[float | None]:
    header, *records = read_sheet_records(workbook, sheet)
    return [
        cell and float(cell)
        for cell in (record[header.index(column_name)] for record in records)
    ]
