"""Tests for the result store: overwriting by key, crash recovery, and loading a single run."""

import json
import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from doordrop.errors import ErrorCode, JobError
from doordrop.functions.sql import with_columns
from doordrop.operators.joins import repartition_by_key
from doordrop.plans.comparison import compare_saved_runs
from doordrop.plans.markets import upsert_route_catalog
from doordrop.plans.saved import RUN_PARTS, load_run
from doordrop.plans.scoring import score_routes, store_runs
from doordrop.session import run_concurrently
from doordrop.sources.folders import Folder
from doordrop.sources.scratch import (
    CHECKPOINT_SETTING,
    clears_scratch,
    materialize,
    scratch_folder,
)
from doordrop.sources.store import BUCKETS_SETTING, Store, open_store, output_folder
from tests.helpers import (
    copy_store_with_changes,
    column,
    make_report,
    routes,
    rows,
    session_with_settings,
    corrupt_other_buckets,
    write_tables,
)


@pytest.fixture
def store(spark, output_dir) -> Store:
    return Store(output_folder(spark, output_dir) / "runs")


def write_batch(
    store: Store, keys: list[int], *values: tuple[int, str], crash: bool = False
) -> None:
    with store.batch() as batch:
        batch.write(
            "jobs",
            store.spark.createDataFrame([(key,) for key in keys], "upload_id long"),
        )
        batch.write(
            "values",
            store.spark.createDataFrame(values, "upload_id long, value string"),
        )
        if crash:
            raise InterruptedError


def test_batch_overwrites_only_listed_keys(store):
    write_batch(store, [1, 2, 3], (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    write_batch(store, [1, 3], (1, "e"))
    with pytest.raises(InterruptedError):
        write_batch(store, [1, 2], (2, "half-written"), crash=True)
    for _ in range(2):
        assert sorted(store.read("values").collect()) == [(1, "e"), (2, "c")]
        assert store.lookup(2).read("values").collect() == [(2, "c")]
        assert (
            store.lookup(3).read("values").isEmpty()
            and store.lookup(9).read("jobs").isEmpty()
        )
        store.compact()
    assert (
        len({Path(file).parents[1] for file in store.read("values").inputFiles()}) == 1
    )


def test_conflicting_concurrent_write_fails_and_can_be_retried(spark, store):
    with pytest.raises(FileExistsError), store.batch() as slower_batch:
        slower_batch.write("jobs", spark.range(1).toDF("upload_id"))
        write_batch(store, [1], (1, "faster"))
    assert store.read("jobs").collect() == [(1,)]
    write_batch(store, [0], (0, "slower"))
    assert sorted(store.read("values").collect()) == [(0, "slower"), (1, "faster")]


@pytest.mark.parametrize(
    ("listed_keys", "pruning"), [(10, r"bucket#\d+ (=|IN)"), (1, "dynamicpruning")]
)
def test_key_filter_prunes_unrelated_buckets(
    spark, store, monkeypatch, capsys, listed_keys, pruning
):
    monkeypatch.setattr("doordrop.sources.store.MAX_LISTED_KEYS", listed_keys)
    write_batch(
        store, list(range(100)), *((key, "old") for key in range(100) if key != 5)
    )
    write_batch(store, [7, 8], (7, "new"), (8, "new"))
    assert corrupt_other_buckets(store, 5, 7, 30) >= 10
    keys_df = (
        spark.range(100)
        .filter("id IN (5, 7, 30)")
        .selectExpr("explode(array(int(id), NULL)) AS upload_id")
    )
    values_df = store.only(keys_df).read("values")
    values_df.explain("formatted")
    assert re.search(f"PartitionFilters: .*{pruning}", capsys.readouterr().out)
    assert sorted(values_df.collect()) == [(7, "new"), (30, "old")]


def test_writes_one_file_per_bucket_regardless_of_input_partitioning(spark, store):
    keys_df = spark.range(1000, numPartitions=7).toDF("upload_id")
    with store.batch() as batch:
        shuffled_df = batch.write("jobs", keys_df)
        prepartitioned_df = batch.write(
            "values", repartition_by_key(keys_df, "upload_id"), True
        )
    assert (
        len(shuffled_df.inputFiles())
        == len(prepartitioned_df.inputFiles())
        == store.snapshot().commit.buckets
    )


def test_read_opens_one_commit_marker_and_compaction_rebuckets(
    spark, store, monkeypatch
):
    for step in range(6):
        write_batch(store, [step % 4], (step % 4, str(step)))
    expected = sorted((step % 4, str(step)) for step in range(2, 6))
    opened_files, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: opened_files.append(name) or read_text(folder, name),
    )
    assert sorted(store.read("values").collect()) == expected
    assert len(opened_files) == 1

    Store(
        Folder(
            session_with_settings(spark, {BUCKETS_SETTING: "100"}), store.folder.path
        )
    ).compact()
    assert store.snapshot().commit.buckets == 128
    assert sorted(store.read("values").collect()) == expected
    assert store.lookup(1).read("values").collect() == [(1, "5")]


def test_load_run_returns_all_parts_or_raises_not_found(
    spark, sample, data_dir, output_dir, store, tmp_path
):
    write_tables(
        data_dir,
        uploads=[
            make_report(1),
            make_report(2),
            make_report(3),
            make_report(4, category="Bakery"),
        ],
        route_rows=[
            row for n in (1, 2, 3) for row in routes(n, income=[10, 20, 30, 40, 1000])
        ],
    )
    store_runs(spark, data_dir, output_dir)
    revised_dir = write_tables(
        tmp_path / "revised",
        uploads=[make_report(2), make_report(3, job_spec="{}")],
        route_rows=routes(2, income=[1]),
        preset_weights=sample["preset_weights"],
    )
    score_routes(spark, revised_dir, output_dir)

    run = load_run(store, 1)
    assert tuple(run) == RUN_PARTS
    assert column(run["routes"], "route_rank") == [5, 4, 3, 2, 1]
    assert [
        (row.original_value, row.clipped_value) for row in run["clipped"].collect()
    ] == [(1000, 70)]
    assert column(store.read("routes"), "upload_id") == [1] * 5 + [2]
    assert column(store.read("clipped"), "upload_id") == [1]
    assert load_run(store, 2)["audit"].count() == 5

    shutil.rmtree(max(Path(store.folder.path, "runs").iterdir()))
    expected_errors = {2: ErrorCode.RUN_PARTS_NOT_FOUND} | dict.fromkeys(
        (3, 4, 5), ErrorCode.RANKED_NOT_FOUND
    )
    for upload_id, code in expected_errors.items():
        with pytest.raises(JobError) as exc_info:
            load_run(store, upload_id)
        assert exc_info.value.code == code


def test_modified_stored_value_is_reported_as_drift(
    spark, data_dir, output_dir, store, tmp_path
):
    write_tables(
        data_dir,
        uploads=[make_report(n) for n in (1, 2, 3)],
        route_rows=[row for n in (1, 2, 3) for row in routes(n, income=[10, 20])],
        run_pairs=[
            {"pair_id": n, "original_id": n, "current_id": n} for n in (1, 2, 3, 4)
        ],
    )
    score_routes(spark, data_dir, output_dir)
    modified_store = copy_store_with_changes(
        store,
        tmp_path / "copy",
        routes=lambda df: with_columns(
            df, income="IF(upload_id = 2 AND row_no = 0, 11D, income)"
        ),
        audit=lambda df: df.filter("upload_id != 3"),
    )
    commits_before = sorted(tmp_path.rglob("_commits/*"))

    drift_df = compare_saved_runs(
        spark,
        data_dir,
        str(tmp_path.parent / "drift"),
        store.folder.path,
        modified_store.folder.path,
    )
    assert sorted(drift_df.collect()) == [
        (2, "ranked", "G0", "$ Income", "changed", 10, 11, None, None),
        *((n, "run", "", "", "not_comparable", None, None, None, None) for n in (3, 4)),
    ]
    verdicts = rows(
        open_store(spark, tmp_path.parent / "drift", "saved_comparisons").read(
            "verdicts"
        ),
        "pair_id",
    )
    assert [tuple(row.values())[1:] for row in verdicts[:3]] == [
        ("parity", 0, True),
        ("different", 1, True),
        ("not_comparable", None, None),
    ]
    assert not json.loads(
        next((tmp_path.parent / "drift").rglob("parity.json")).read_text()
    )["all_parity"]
    assert sorted(tmp_path.rglob("_commits/*")) == commits_before


def test_late_arriving_report_does_not_overwrite_newer_catalog_rows(
    spark, tmp_path, output_dir
):
    upserts = [
        (1, 2026, [None, 20]),
        (2, 2025, [1, 2, 3]),
        (3, 2027, [100]),
        (1, 2026, [None, 20]),
    ]
    income_snapshots = []
    for step, (upload_id, year, incomes) in enumerate(upserts):
        uploads = [make_report(upload_id, created_at=datetime(year, 1, 1))]
        input_dir = write_tables(
            tmp_path / str(step),
            uploads=uploads,
            route_rows=routes(upload_id, income=incomes),
        )
        income_snapshots.append(
            column(
                upsert_route_catalog(spark, input_dir, output_dir), "income", "geocode"
            )
        )
    assert income_snapshots == [[None, 20], [None, 20, 3], [100, 20, 3], [100, 20, 3]]


def test_job_clears_only_its_own_scratch_tables(spark):
    @clears_scratch
    def job(session):
        return run_concurrently(session, lambda: materialize(session.range(1)))[0]

    tables = materialize(spark.range(1)), job(spark), materialize(spark.range(1))
    assert [Folder(spark, table.inputFiles()[0]).exists() for table in tables] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_uses_shared_checkpoint_dir(spark, monkeypatch, tmp_path):
    settings = {CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default=None: settings.get(name, default),
    )
    assert Path(scratch_folder(spark).path).is_relative_to(tmp_path)

    settings.clear()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(spark)
