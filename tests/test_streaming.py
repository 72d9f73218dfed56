"""Check that streaming and queue jobs match batch results regardless of arrival order or failure point."""

import random
import re
import shutil
from pathlib import Path

import pytest

from doordrop.plans.queue import run_pending_uploads
from doordrop.plans.saved import RUN_PARTS, load_run
from doordrop.schema import MAILING_HEADERS, headings
from doordrop.sources.folders import Folder
from doordrop.sources.store import Store, open_store
from doordrop.sources.tables import STEP_BYTES_SETTING, Tables
from doordrop.streaming.arrivals import roi_arrivals, score_arrivals
from doordrop.streaming.campaigns import stream_campaign_summary, stream_weekly_response
from doordrop.streaming.journal import iter_pending_deliveries
from doordrop.streaming.uploads import stream_route_rescoring, stream_upload_queue
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    BASE_COLUMNS,
    Definitions,
    make_inbox_file,
    assert_same_rows,
    get_bytes_read,
    make_campaign,
    column,
    csv_bytes,
    dying_before_commit_to,
    make_mailing,
    plans_run,
    make_report,
    routes,
    rows,
    session_with_settings,
    write_tables,
)

EDGE_CASE_TABLES = make_edge_case_tables(seed=1, reports=20)


@pytest.mark.parametrize(
    ("job", "store", "definition"),
    [
        (stream_campaign_summary, "route_totals", "campaign_summary"),
        (stream_weekly_response, "week_totals", "weekly_response"),
    ],
)
def test_mailings_are_counted_exactly_once(
    spark, data_dir, output_dir, job, store, definition
):
    mailings = random.Random(0).sample(
        EDGE_CASE_TABLES["mailings"], len(EDGE_CASE_TABLES["mailings"])
    )
    assert job(spark, data_dir, output_dir).isEmpty()
    job(spark, write_tables(data_dir, mailings=mailings[::3]), output_dir)
    with dying_before_commit_to(store):
        job(spark, write_tables(data_dir, mailings=mailings[1::3]), output_dir)
    write_tables(data_dir, mailings=mailings[2::3])
    for _ in range(2):
        assert_same_rows(
            job(spark, data_dir, output_dir), Definitions(data_dir).table(definition)
        )


def test_only_reports_with_new_rows_are_rescored(spark, data_dir, output_dir):
    route_rows = EDGE_CASE_TABLES["route_rows"]
    write_tables(
        data_dir,
        uploads=[*EDGE_CASE_TABLES["uploads"], make_report(1)],
        route_rows=routes(1, income=[1]) + route_rows[1::2],
    )
    stream_route_rescoring(spark, data_dir, output_dir)
    ranking_df = stream_route_rescoring(
        spark, write_tables(data_dir, route_rows=route_rows[::2]), output_dir
    )
    assert_same_rows(ranking_df, Definitions(data_dir).table("score_routes"))
    all_versions_df = spark.read.parquet(f"{output_dir}/runs/routes")
    assert (
        all_versions_df.filter("upload_id = 1").count() == 1
        and all_versions_df.count() > ranking_df.count()
    )


def test_history_reads_only_journal_buckets_of_changed_uploads(
    spark, data_dir, output_dir, capsys
):
    write_tables(
        data_dir, route_rows=[row for n in range(60) for row in routes(n, income=[1])]
    )
    stream_df = Tables(spark, data_dir).stream("route_rows")
    (delivery,) = iter_pending_deliveries(
        stream_df, Store(Folder(spark, output_dir)), filed_by="upload_id"
    )
    history_df = delivery.history(spark.range(7, 8))
    history_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d+", capsys.readouterr().out)
    assert 7 in column(history_df, "upload_id") and history_df.count() < 15


def test_lists_only_committed_deliveries_without_scanning_journal(
    spark, data_dir, output_dir
):
    """Cover three micro-batches: one empty, one with a duplicate row, and one with an all-null row."""
    write_tables(data_dir, route_rows=routes(1, income=[1]) * 2)
    write_tables(data_dir, route_rows=[{}])
    session = session_with_settings(spark, {STEP_BYTES_SETTING: "1"})
    stream_df = Tables(session, data_dir).stream("route_rows")
    store = Store(Folder(session, output_dir))
    labels = [
        delivery.label
        for delivery in iter_pending_deliveries(stream_df, store, filed_by="upload_id")
    ]
    # Simulate files left by a micro-batch that crashed before committing.
    shutil.copytree(
        f"{output_dir}/journal/delivery={labels[0]}",
        f"{output_dir}/journal/delivery={labels[-1]}0",
    )

    with plans_run(spark) as plans:
        deliveries = list(
            iter_pending_deliveries(stream_df, store, filed_by="upload_id")
        )
    assert [delivery.label for delivery in deliveries] == sorted(labels)
    assert {
        tuple(row.upload_id for row in delivery.rows.collect())
        for delivery in deliveries
    } == {(1, 1), (None,)}
    assert not any("/journal" in plan for plan in plans)


def test_backlog_commits_in_bounded_batches_and_resumes_after_crash(
    spark, data_dir, output_dir
):
    rate_limited_session = session_with_settings(spark, {STEP_BYTES_SETTING: "1"})
    for _ in range(4):
        write_tables(data_dir, mailings=[make_mailing(1, "A", mailing_qty=5)] * 3)
    with dying_before_commit_to("route_totals", after=2):
        stream_campaign_summary(rate_limited_session, data_dir, output_dir)
    store = open_store(spark, output_dir, "route_totals")
    assert column(store.read("totals"), "times_mailed", "geocode") == [6]

    journal_files = sorted(
        Path(store.folder.path).glob("journal/delivery=*/*/*.parquet")
    )
    assert journal_files[1].parents[1].name == f"delivery={store.last_delivery()}"
    for processed_file in journal_files[:2]:
        processed_file.write_bytes(b"made-up damage")
    assert column(
        stream_campaign_summary(rate_limited_session, data_dir, output_dir),
        "mailing_qty",
        "geocode",
    ) == [60]
    assert len(store.snapshot().commit.batches["totals"]) == 4


def make_route_file(file_id: int, length: int = 2) -> dict:
    rng = random.Random(file_id)
    records = (
        [f"G{n}", *(rng.random() for _ in BASE_COLUMNS[1:])] for n in range(length)
    )
    return make_inbox_file(
        make_report(file_id), csv_bytes([headings(BASE_COLUMNS), *records])
    )


def make_campaign_file(file_id: int, parent_id: int, length: int = 1) -> dict:
    rng = random.Random(file_id)
    records = ([f"G{n}", 100, 1, 2, rng.random(), rng.random()] for n in range(length))
    return make_inbox_file(
        make_campaign(file_id, parent_id),
        csv_bytes([list(MAILING_HEADERS.values()), *records]),
    )


def test_new_files_are_scored_incrementally_without_being_copied(
    spark, data_dir, output_dir
):
    rate_limited_session = session_with_settings(spark, {STEP_BYTES_SETTING: "1"})
    for file_id in (1, 2):
        write_tables(data_dir, inbox_files=[make_route_file(file_id, length=500)])
    with dying_before_commit_to("file_runs", after=1):
        score_arrivals(rate_limited_session, data_dir, output_dir)
    assert open_store(spark, output_dir, "file_runs").read("routes").count() == 500
    assert (
        column(
            score_arrivals(rate_limited_session, data_dir, output_dir),
            "file_id",
            "file_id",
        )
        == [1] * 500 + [2] * 500
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(output_dir).glob("file_runs/journal/*/*/*.parquet")
        )
        < 10_000
    )


def test_bytes_read_per_delivery_do_not_grow_with_history(spark, data_dir, output_dir):
    def measure_bytes_read(*files: dict) -> int:
        write_tables(data_dir, inbox_files=list(files))
        bytes_before = get_bytes_read(spark)
        roi_arrivals(spark, data_dir, output_dir)
        return get_bytes_read(spark) - bytes_before

    measure_bytes_read(
        make_route_file(1), make_campaign_file(11, 2), make_campaign_file(12, 3)
    )
    baseline_bytes = measure_bytes_read(make_route_file(2), make_campaign_file(13, 1))
    parent_ids = range(1000, 1200)
    orphan_files = [
        make_campaign_file(2000 + n, 9000 + n, length=200) for n in range(100)
    ]
    history_bytes = measure_bytes_read(
        *(make_route_file(n, 200) for n in parent_ids),
        *(make_campaign_file(n + 500, n) for n in parent_ids),
        *orphan_files,
    )
    final_bytes = measure_bytes_read(make_route_file(3), make_campaign_file(14, 1))
    assert final_bytes - baseline_bytes < 0.01 * history_bytes

    roi_df = (
        open_store(spark, output_dir, "file_roi")
        .read("routes")
        .filter("upload_id < 100")
    )
    assert column(roi_df, "parent_id") == [2, 2, 3, 3, 1, 1, 1, 1]
    pending_df = open_store(spark, output_dir, "waiting_files").read("files")
    assert column(pending_df, "file_id", "file_id") == [
        file["file_id"] for file in orphan_files
    ]


def test_roi_job_completes_after_parent_arrives(spark, data_dir, output_dir):
    child_uploads = [
        upload for upload in EDGE_CASE_TABLES["uploads"] if "parent_id" in upload
    ]
    write_tables(data_dir, **EDGE_CASE_TABLES | {"uploads": child_uploads})
    assert set(
        column(
            stream_upload_queue(spark, data_dir, output_dir), "job_status", "upload_id"
        )
    ) == {"FAILED"}
    write_tables(
        data_dir,
        uploads=[
            upload
            for upload in EDGE_CASE_TABLES["uploads"]
            if upload not in child_uploads
        ],
    )
    with dying_before_commit_to("status"):
        stream_upload_queue(spark, data_dir, output_dir)
    expected = Definitions(data_dir)
    assert_same_rows(
        stream_upload_queue(spark, data_dir, output_dir), expected.table("job_outcomes")
    )
    assert_same_rows(
        open_store(spark, output_dir, "roi").read("routes"),
        expected.table("measure_roi"),
    )


def test_queue_recovers_after_crash_and_rerun_is_idempotent(
    spark, data_dir, output_dir
):
    uploads = [
        make_report(1, job_status="COMPLETED"),
        make_campaign(2, 1),
        make_report(3),
        make_report(4, headers=None),
    ]
    write_tables(
        data_dir,
        uploads=uploads,
        route_rows=routes(1, income=[1, 2]) + routes(3, income=[1]),
    )
    with dying_before_commit_to("queue"):
        run_pending_uploads(spark, data_dir, output_dir)
    first_run, second_run = (
        rows(run_pending_uploads(spark, data_dir, output_dir), "upload_id")
        for _ in range(2)
    )
    assert [tuple(row.values()) for row in first_run] == [
        (1, False, "COMPLETED", 0, None, None),
        (2, True, "COMPLETED", 1, None, 2),
        (3, True, "COMPLETED", 1, None, 1),
        (4, True, "FAILED", 1, "FILE_NOT_FOUND", None),
    ]
    assert second_run == [row | {"processed": False} for row in first_run]
    assert column(
        open_store(spark, output_dir, "runs").read("routes"), "upload_id"
    ) == [1, 1, 3]
    assert column(open_store(spark, output_dir, "roi").read("routes"), "upload_id") == [
        2,
        2,
    ]
    assert tuple(load_run(open_store(spark, output_dir, "runs"), 3)) == RUN_PARTS
