"""Test that approximate aggregates match exact results within their documented error bounds."""

import numpy as np
import pytest

from doordrop.plans import estimates
from tests.helpers import Definitions, make_report, routes, rows, write_tables


def assert_quantile_in_bounds(estimate: float | None, values, quantile: float) -> None:
    values = values.dropna()
    if values.empty:
        assert estimate is None
        return
    rank_error = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([quantile - rank_error, quantile + rank_error], 0, 1)
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


@pytest.fixture(scope="module")
def large_dir(sample, tmp_path_factory) -> str:
    """Write the sample tables plus one report too large for the sketches to be exact."""
    rng, size = np.random.default_rng(0), 40_000
    numeric_cols = {
        name: rng.lognormal(5, 1, size).round(3)
        for name in ("income", "house_count", "distance_miles")
    }
    location_cols = {
        "state_code": rng.choice(["A", "a", None], size),
        "city": rng.choice(["", "x", None], size),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("large"), **sample)
    return write_tables(
        data_dir,
        uploads=[make_report(0, tuple(numeric_cols))],
        route_rows=routes(0, **numeric_cols, **location_cols),
    )


@pytest.fixture(scope="module")
def exact(large_dir) -> Definitions:
    return Definitions(large_dir)


def test_outlier_fences(spark, large_dir, exact):
    column_groups = (
        exact.frame("predictor_values").dropna().groupby(["upload_id", "heading"]).value
    )
    actual = rows(estimates.approx_outlier_fences(spark, large_dir))
    assert len(actual) == len(column_groups)
    for row in actual:
        values = column_groups.get_group((row["upload_id"], row["heading"]))
        iqr = row["q3"] - row["q1"]
        assert (row["value_count"], row["lowest"], row["highest"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quantile_in_bounds(row["q1"], values, 0.25)
        assert_quantile_in_bounds(row["q3"], values, 0.75)
        fences = (
            (row["q1"] - 1.5 * iqr, row["q3"] + 1.5 * iqr)
            if iqr > 1e-9
            else (None, None)
        )
        assert (row["lower_fence"], row["upper_fence"]) == fences


def test_driver_profiles(spark, large_dir, exact):
    wide_df = exact.frame("route_values").pivot(
        index=["upload_id", "row_no"], columns="heading", values="value"
    )
    actual = rows(estimates.approx_driver_profiles(spark, large_dir))
    assert len(actual) == exact.table("driver_profiles").num_rows
    for row in actual:
        upload_df = wide_df[
            wide_df.index.get_level_values("upload_id") == row["upload_id"]
        ]
        driver_values = upload_df[row["driver"]]
        assert row["value_count"] == driver_values.count()
        assert_quantile_in_bounds(row["threshold"], driver_values, 0.75)
        assert_quantile_in_bounds(
            row["ideal"],
            upload_df[row["attribute"]][driver_values >= row["threshold"]],
            0.5,
        )


def test_score_cutoffs(spark, larger_dir, larger):
    category_groups = (
        larger.frame("score_routes")
        .merge(larger.frame("store_runs"), on="upload_id")
        .groupby("category")
    )
    actual = rows(estimates.approx_score_cutoffs(spark, larger_dir))
    assert len(actual) == 7 * len(category_groups)
    for row in actual:
        values = category_groups.get_group(row["category"]).composite_score
        assert row["route_count"] == len(values)
        assert_quantile_in_bounds(row["cutoff"], values, row["percentile"] / 100)


def test_market_coverage(spark, large_dir, exact):
    state_groups = (
        exact.frame("clean_routes").fillna({"state_code": ""}).groupby("state_code")
    )
    actual = rows(estimates.approx_market_coverage(spark, large_dir))
    assert len(actual) == len(state_groups)
    for row in actual:
        state_df = state_groups.get_group(row["state_code"])
        assert row["row_count"] == len(state_df)
        assert [
            row["geocode_count"],
            row["zip_count"],
            row["city_count"],
        ] == pytest.approx(
            list(state_df[["geocode", "zip_code", "city"]].nunique()), rel=0.05
        )
