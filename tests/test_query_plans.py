"""Tests for physical plan structure, which determines how jobs behave on a cluster."""

import re

import pytest

from doordrop.cli import jobs
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.groups import MAX_GROUP_ROWS_SETTING
from doordrop.operators.roi import summarize_campaign_mailings
from doordrop.operators.runs import SAVED_COLUMNS, ranked_routes
from doordrop.operators.scoring import score
from doordrop.plans.inputs import accepted_campaigns, planned_runs
from doordrop.session import PREFERRED_SETTINGS
from doordrop.sources import scratch
from doordrop.sources.tables import Tables
from tests.helpers import make_report, routes, session_with_settings, write_tables

# Matches the semi join that prefilters uploads. Its broadcast side has a fixed size bound.
BUCKET_PREFILTER_PATTERN = r"BroadcastHashJoin .*_wanted_bucket.* LeftSemi"


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    yield explain
    for setting in settings:
        spark.conf.unset(setting)


def test_scoring_scans_and_shuffles_routes_once(spark, sample_dir, plan_of):
    tables = Tables(spark, sample_dir)
    plan = plan_of(score(tables.route_rows, planned_runs(tables)))
    assert plan.count("route_rows.parquet") == 1
    assert sorted(re.findall(r" Exchange \w+\((\w+)", plan)) == [
        "_wanted_bucket",
        "upload_id",
        "upload_id",
    ]
    assert "notes" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_routes",
        "score_scenarios",
        "roi_by_geography",
        "snap_weights",
        "rank_shifts",
    ],
)
def test_no_python_udf_cross_join_single_partition_or_unbounded_broadcast(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(jobs()[name](spark, sample_dir))
    assert not re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("BroadcastExchange") == len(
        re.findall(BUCKET_PREFILTER_PATTERN, plan)
    )


@pytest.mark.parametrize("name", ["score_scenarios", "scenario_rank_stability"])
def test_scenario_weights_are_not_broadcast_regardless_of_file_size(
    spark, sample_dir, capsys, name
):
    jobs()[name](spark, sample_dir).explain()
    assert not re.findall(r"BroadcastHashJoin \[scenario_id", capsys.readouterr().out)


@pytest.mark.parametrize("task_rows", [100, 4], ids=["plain", "salted"])
def test_rank_stability_does_not_broadcast_per_upload_or_per_scenario_tables(
    spark, data_dir, capsys, task_rows
):
    write_tables(
        data_dir,
        uploads=[make_report(1), make_report(2)],
        route_rows=routes(1, income=[10, 30, 20]) + routes(2, income=[5]),
        scenarios=[
            {"scenario_id": scenario_id, "upload_id": 1} for scenario_id in (1, 2)
        ],
        scenario_weights=[
            {
                "scenario_id": scenario_id,
                "place": 0,
                "component": "$ Income",
                "weight": 1.0,
            }
            for scenario_id in (1, 2)
        ],
    )
    session = session_with_settings(spark, {MAX_GROUP_ROWS_SETTING: str(task_rows)})
    stability_df = jobs()["scenario_rank_stability"](session, data_dir)
    ranks = sorted(
        (row.row_no, row.scenario_count, row.best_rank, row.worst_rank)
        for row in stability_df.collect()
    )
    assert ranks == [(0, 2, 3, 3), (1, 2, 1, 1), (2, 2, 2, 2)]

    stability_df.explain()
    joins = re.findall("BroadcastHashJoin .*", capsys.readouterr().out)
    # The only outer joins look up the slices of skewed uploads, which are counted before they are broadcast.
    assert (
        joins
        and [
            join
            for join in joins
            if not re.search(f"{BUCKET_PREFILTER_PATTERN}|LeftOuter", join)
        ]
        == []
    )


def pre_shuffle_plan(plan: str, table: str) -> str:
    """Return the plan fragment between a table's scan and its first shuffle."""
    return plan.partition(f"{table}.parquet")[0].rpartition(" Exchange ")[2]


@pytest.mark.parametrize(
    "name", ["resolve_ideals", "vehicle_density_score", "score_scenarios"]
)
def test_routes_are_filtered_by_upload_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        BUCKET_PREFILTER_PATTERN,
        pre_shuffle_plan(plan_of(jobs()[name](spark, sample_dir)), "route_rows"),
    )


def test_mailings_are_filtered_before_cleaning_and_aggregation(
    spark, sample_dir, plan_of
):
    tables = Tables(spark, sample_dir)
    plan = plan_of(
        summarize_campaign_mailings(accepted_campaigns(tables), tables.mailings)
    )
    assert re.search(
        f"(?s)partial_sum.*RLIKE.revenue.*{BUCKET_PREFILTER_PATTERN}",
        pre_shuffle_plan(plan, "mailings"),
    )


def test_oversized_upload_is_materialized_with_all_columns_once(
    spark, sample_dir, small_tasks, monkeypatch
):
    written_schemas = []
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: written_schemas.append(df.schema) or original_write(df, path),
    )
    tables = Tables(spark, sample_dir)
    ranked_routes(tables.route_rows, planned_runs(tables), SAVED_COLUMNS)
    assert sum("notes" in schema.simpleString() for schema in written_schemas) == 1


def test_job_leaves_session_config_unchanged(spark, sample_dir):
    session = spark.newSession()
    for setting in PREFERRED_SETTINGS:
        session.conf.unset(setting)
    original_conf = session.conf.getAll
    jobs()["outlier_fences"](session, sample_dir).count()
    assert session.conf.getAll == original_conf


def test_top_routes_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(jobs()["top_routes"](spark, sample_dir)),
    )


def test_cleaning_codegen_stays_within_jit_method_limit(spark, sample_dir, capsys):
    session = session_with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    clean_routes(Tables(session, sample_dir).route_rows).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
