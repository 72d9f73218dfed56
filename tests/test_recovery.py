"""Tests for recovering lost settings. Recovery scores every route many times, so scoring must be cheap."""

import re

import pytest

from doordrop.plans.scenarios import preset_driver_scores, recover_scenario
from doordrop.session import METHOD_LIMIT_SETTING
from tests.helpers import BASE_COLUMNS, make_report, routes, write_tables

WEIGHTS = {"$ Income": 0.5, "Customer Profile Match Score": 0.5}


@pytest.fixture
def odd_dir(tmp_path) -> str:
    """Report 1 has blank and duplicate geocodes, 2 only nulls and 3 no rows. Report 4 and its rows are duplicated."""
    spec = {
        "weights": WEIGHTS,
        "profile": {"mode": "Dynamic (from file)", "driver": "Total Visits"},
    }
    column_values = {
        "income": [10, 20, 30, 40],
        "house_count": [4, 3, 2, 1],
        "total_visits": [1, 2, 3, 4],
    }
    return write_tables(
        tmp_path,
        uploads=[
            make_report(n, (*BASE_COLUMNS, "house_count", "total_visits"), spec)
            for n in (1, 2, 3, 4, 4)
        ],
        route_rows=[
            *routes(1, geocode=[None, " ", "A", "A"], **column_values),
            *routes(2, income=[None]),
            *routes(4, **column_values) * 2,
        ],
        preset_weights=[
            {
                "category": "Home Services",
                "preset": "Manual",
                "preset_no": 1,
                "component": name,
                "weight": weight,
            }
            for name, weight in WEIGHTS.items()
        ],
    )


def test_settings_are_recovered_from_blank_and_duplicate_rows(spark, odd_dir):
    assert sorted(recover_scenario(spark, odd_dir).collect()) == [
        (1, "Manual", "Total Visits", 0, 2, "exact"),
        (2, "Manual", "House Count", 0, 1, "exact"),
        *[(4, "Manual", "Total Visits", 0, 4, "exact")] * 2,
    ]


def test_recovery_sets_method_limit_without_modifying_caller_session(spark, odd_dir):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_SETTING)
    original_conf = session.conf.getAll
    assert (
        recover_scenario(session, odd_dir).sparkSession.conf.get(METHOD_LIMIT_SETTING)
        == "8000"
    )
    assert session.conf.getAll == original_conf


def test_preset_weights_are_summed_once_and_not_broadcast(spark, odd_dir, capsys):
    preset_driver_scores(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"_kept#\d+\.total.* AS weights_0#", plan)
    assert "SortMergeJoin Inner" in plan and "BroadcastHashJoin Inner" not in plan
