"""Compare every SQL-expressible job with its DuckDB definition on sample and edge-case uploads."""

from collections import Counter

import pytest

from doordrop.cli import jobs
from doordrop.definitions import definition, statements
from tests.helpers import (
    SMALL_TASK_SETTINGS,
    assert_same_rows,
    run_jobs_concurrently,
    session_with_settings,
)

SQL_DEFINED_JOBS = sorted(jobs().keys() & statements().keys())
# These jobs are row-wise or aggregate-only, so they have no separate code path for oversized uploads.
SIZE_INDEPENDENT_JOBS = {
    "assign_brackets",
    "campaign_summary",
    "canonical_headers",
    "check_weights",
    "clean_mailings",
    "clean_routes",
    "clean_year_built",
    "customers_by_bracket",
    "dashboard_kpis",
    "effective_weights",
    "normalize_weights",
    "parse_job_specs",
    "repeated_geocodes",
    "revenue_by_bracket",
    "route_cell_quality",
    "screen_roi_uploads",
    "screen_score_uploads",
    "top_routes",
    "top_zips",
    "validate_uploads",
}


def selected(request, test_name: str) -> list[str]:
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]


@pytest.fixture(scope="module")
def results(spark, mixed_dir, request):
    return run_jobs_concurrently(
        spark,
        mixed_dir,
        ["compare_saved_runs", *selected(request, "test_job_matches_its_definition")],
    )


@pytest.fixture(scope="module")
def split_results(spark, mixed_dir, request):
    job_names = selected(request, "test_oversized_uploads_give_the_same_result")
    return run_jobs_concurrently(
        session_with_settings(spark, SMALL_TASK_SETTINGS), mixed_dir, job_names
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_its_definition(results, mixed, name):
    expected = mixed.table(name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_saved_run_diffs_match_parity_job_counts(results, mixed):
    diff_counts = Counter(
        (row["pair_id"], row["part"])
        for row in results["compare_saved_runs"].result().to_pylist()
    )
    for row in mixed.rows("compare_runs"):
        expected = [1, 0, 0, 0]
        if row["verdict"] != "not_comparable":
            expected = [
                0,
                row["key_diffs"] + row["cell_diffs"],
                row["summary_diffs"],
                row["dashboard_diffs"],
            ]
        assert [
            diff_counts[row["pair_id"], part]
            for part in ("run", "ranked", "summary", "dashboard")
        ] == expected


@pytest.mark.parametrize("name", sorted(set(SQL_DEFINED_JOBS) - SIZE_INDEPENDENT_JOBS))
def test_oversized_uploads_give_the_same_result(split_results, mixed, name):
    assert_same_rows(split_results[name].result(), mixed.table(name))


def test_large_tables_are_cleaned_before_shuffle(
    spark, mixed_dir, mixed, monkeypatch, capsys
):
    monkeypatch.setattr("doordrop.operators.groups._MIN_TASK_ROWS", 1)
    result_df = jobs()["cumulative_reach"](spark, mixed_dir)
    result_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("REPARTITION_BY_NUM", 1)
    assert "RLIKE(income" in pre_shuffle_plan
    assert_same_rows(result_df, mixed.table("cumulative_reach"))


def test_definition_runs_as_standalone_query(mixed):
    actual = mixed.connection.sql(
        f"SELECT count(*) FROM ({definition('score_routes')})"
    ).fetchall()
    assert actual == [(mixed.table("score_routes").num_rows,)]
