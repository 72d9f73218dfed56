"""Saved routes have dozens of columns, so jobs that read them must avoid interpreted execution and needless copies."""

import pytest

from doordrop.cli import jobs
from doordrop.operators.groups import MAX_GROUP_ROWS_SETTING
from doordrop.session import METHOD_LIMIT_SETTING, compiles_wide_rows
from doordrop.sources import scratch
from doordrop.sources.store import open_store
from tests.helpers import (
    make_campaign,
    column,
    make_mailing,
    plans_run,
    make_report,
    routes,
    session_with_settings,
    write_tables,
)


@pytest.fixture
def queued(data_dir) -> str:
    """Write a queued report and its campaign, pairing the report with itself and with a missing run."""
    return write_tables(
        data_dir,
        uploads=[
            upload | {"job_status": "QUEUED"}
            for upload in (make_report(1), make_campaign(2, 1))
        ],
        route_rows=routes(1, income=[10, 30, 20]),
        mailings=[make_mailing(2, "G1", revenue=5)],
        run_pairs=[
            {"pair_id": run_id, "original_id": 1, "current_id": run_id}
            for run_id in (1, 9)
        ],
    )


def test_caller_configured_method_limit_is_preserved(spark):
    session = session_with_settings(spark, {METHOD_LIMIT_SETTING: "20000"})
    assert compiles_wide_rows(lambda job_session: job_session)(session) is session


def test_compare_saved_runs_does_not_materialize_all_route_columns(
    spark, queued, output_dir, monkeypatch
):
    written_columns = []
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: written_columns.append(df.columns) or original_write(df, path),
    )
    jobs()["compare_saved_runs"](spark, queued, output_dir)
    assert written_columns and not any(
        "income_norm" in columns for columns in written_columns
    )


def test_edge_case_runs_are_compared_without_recounting_routes(
    spark, data_dir, output_dir
):
    """Run 1 has blank and duplicate geocodes, run 2 swaps two of them and run 3 is empty. Pair 2 is duplicated."""
    write_tables(
        data_dir,
        uploads=[make_report(n) for n in (1, 2, 3)],
        route_rows=[
            *routes(1, geocode=[None, " ", "A", "A"], income=[10, 30, 20, 40]),
            *routes(2, geocode=["A", " ", None, "A"], income=[10, 30, 20, 40]),
        ],
        run_pairs=[
            {"pair_id": run_id - 1, "original_id": 1, "current_id": run_id}
            for run_id in (2, 3, 3)
        ],
    )
    jobs()["score_routes"](spark, data_dir, output_dir)
    with plans_run(spark) as plans:
        diff_df = jobs()["compare_saved_runs"](
            session_with_settings(spark, {MAX_GROUP_ROWS_SETTING: "3"}),
            data_dir,
            output_dir,
        )

    # Duplicate geocodes are compared using their last-ranked row, so the swap changes both geocodes.
    assert sorted(row[:5] for row in diff_df.filter("part = 'ranked'").collect()) == [
        *(
            (1, "ranked", item, field, "changed")
            for item in ("", "A")
            for field in ("$ Income", "Composite Score")
        ),
        *((2, "ranked", item, "", "original_only") for item in ("", "", "A", "A")),
    ]
    verdicts_df = open_store(spark, output_dir, "saved_comparisons").read("verdicts")
    assert column(verdicts_df, "same_order", "pair_id") == [False] * 3
    # Routes are hashed, copied with pruned columns, then aligned. The runs are skewed, so the last two steps are salted.
    assert ["_salt" in plan for plan in plans if "/runs/routes/" in plan] == [
        False,
        True,
        True,
    ]
