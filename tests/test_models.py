"""Test fitted models against NumPy on the same examples, or by their residual error."""

import numpy as np
import pandas as pd
import pytest

from doordrop.operators.least_squares import solve_shares
from doordrop.operators.response import FEATURE_COLUMNS, FEATURES, RIDGE_PENALTY
from doordrop.operators.segments import CLUSTER_FEATURES, with_segments
from doordrop.plans import markets, response, scenarios
from doordrop.sources.store import open_store
from tests.helpers import column, make_report, routes, write_tables


def build_training_examples(definitions) -> pd.DataFrame:
    mailed = definitions.frame("mailed_routes").query("0 <= response_rate <= 1")
    jobs = definitions.frame("upload_jobs").set_index("upload_id")
    features = definitions.frame("scale_predictors").rename(
        columns={"upload_id": "parent_id"}
    )
    return mailed.assign(
        category=mailed.parent_id.map(jobs.category),
        created_at=mailed.upload_id.map(jobs.created_at),
    ).merge(features, on=["parent_id", "row_no"])


def design_matrix(examples: pd.DataFrame) -> np.ndarray:
    return np.c_[np.ones(len(examples)), examples[list(FEATURE_COLUMNS)]]


def ridge(training: pd.DataFrame) -> np.ndarray:
    """Fit ridge regression by least squares on the weighted rows, with one extra row per penalised coefficient."""
    sqrt_weights = np.sqrt(training.mailing_qty / training.mailing_qty.sum()).to_numpy()
    matrix = np.r_[
        design_matrix(training) * sqrt_weights[:, None],
        np.sqrt(RIDGE_PENALTY) * np.eye(6)[1:],
    ]
    return np.linalg.lstsq(
        matrix, np.r_[training.response_rate * sqrt_weights, np.zeros(5)], rcond=None
    )[0]


def test_response_weights_match_numpy_ridge(spark, mixed_dir, mixed):
    actual = (
        response.learn_response_weights(spark, mixed_dir)
        .toPandas()
        .set_index(["category", "feature"])
    )
    categories = build_training_examples(mixed).groupby("category")
    assert len(actual) == 6 * len(categories) > 0
    for category, training in categories:
        fitted = actual.loc[category].loc[["intercept", *FEATURES]]
        assert list(fitted.coefficient) == pytest.approx(ridge(training), abs=1e-10)
        assert set(fitted.example_count) == {len(training)}


def test_predictions_beat_mean_baseline_on_holdout_campaigns(
    spark, larger_dir, larger, data_dir, output_dir
):
    predictions = response.predict_response(spark, larger_dir, output_dir).toPandas()
    assert (
        len(predictions) == larger.table("score_routes").num_rows
        and predictions.predicted_rate.between(0, 1).all()
    )
    labelled = build_training_examples(larger).merge(
        predictions.rename(columns={"upload_id": "parent_id"})
    )
    store = open_store(spark, output_dir, "response_model")
    reported_errors = (
        store.read("test_error").toPandas().set_index("category").test_error
    )
    model_loss = baseline_loss = 0
    for category, examples in labelled.groupby("category"):
        is_training = examples.created_at < response.DEFAULT_TEST_START
        training = examples[is_training]
        test = examples[~is_training]
        assert list(test.predicted_rate) == pytest.approx(
            (design_matrix(test) @ ridge(training)).clip(0, 1), abs=1e-10
        )
        losses = test.mailing_qty * (test.predicted_rate - test.response_rate) ** 2
        assert reported_errors[category] == pytest.approx(
            losses.sum() / test.mailing_qty.sum()
        )
        mean_rate = np.average(training.response_rate, weights=training.mailing_qty)
        model_loss += losses.sum()
        baseline_loss += (
            test.mailing_qty * (mean_rate - test.response_rate) ** 2
        ).sum()
    assert model_loss < baseline_loss

    write_tables(
        data_dir, uploads=[make_report(1)], route_rows=routes(1, income=[None, 1, 2])
    )
    null_income_rate, low_income_rate, high_income_rate = column(
        response.apply_response_model(spark, data_dir, output_dir), "predicted_rate"
    )
    assert null_income_rate == low_income_rate != high_income_rate


def test_recovered_weights_reproduce_every_score(spark, mixed_dir, mixed):
    fitted = scenarios.recover_custom_weights(spark, mixed_dir).toPandas()
    expected_scores = (
        mixed.frame("score_routes").set_index(["upload_id", "row_no"]).composite_score
    )
    terms = mixed.frame("route_terms").merge(expected_scores.reset_index())
    assert len(fitted) == len(terms.groupby(["upload_id", "component"]))
    assert (
        fitted.fitted_weight.min() >= 0
        and fitted.groupby("upload_id").fitted_weight.sum().max() <= 1 + 1e-9
    )
    weighted_terms = (
        terms.merge(fitted)
        .eval("part = term * fitted_weight")
        .groupby(["upload_id", "row_no"])
        .part
    )
    errors = (
        (weighted_terms.sum() - expected_scores)
        .abs()
        .fillna(np.inf)
        .groupby("upload_id")
        .max()
    )
    assert errors.max() < 1e-5
    assert list(fitted.max_error) == pytest.approx(
        list(errors[fitted.upload_id]), abs=1e-9
    )


@pytest.mark.parametrize("size", [1, 2, 5, 13, 200])
def test_solve_shares_handles_constant_and_duplicate_terms(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        terms = rng.random((size, 13)).round(rng.integers(0, 4))
        terms[:, 1], terms[:, 2], terms[:, 3] = terms[:, 0], 1, 0
        scores = terms @ rng.dirichlet(np.full(14, 0.4))[:13]
        augmented = np.c_[terms, scores]
        weights = solve_shares((augmented.T @ augmented / size)[np.triu_indices(14)])
        assert (
            weights.min() >= 0
            and weights.sum() <= 1 + 1e-9
            and abs(terms @ weights - scores).max() < 1e-5
        )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(100):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, larger_dir, larger, output_dir
):
    actual = markets.segment_routes(spark, larger_dir, output_dir).toPandas()
    complete_routes = larger.frame("upsert_route_catalog").dropna(
        subset=[feature.removesuffix("_norm") for feature in CLUSTER_FEATURES]
    )
    assert sorted(actual.geocode) == sorted(complete_routes.geocode) and set(
        actual.segment
    ) == set(range(8))
    points = actual[list(CLUSTER_FEATURES)].to_numpy()
    centroids = actual.groupby("segment")[list(CLUSTER_FEATURES)].mean().to_numpy()
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert distances[range(len(points)), actual.segment].sum() <= 1.05 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )
    stored_df = open_store(spark, output_dir, "segments").read("means")
    assert stored_df.orderBy("segment").toPandas()[
        list(CLUSTER_FEATURES)
    ].to_numpy() == pytest.approx(centroids)


@pytest.mark.parametrize("distinct", [0, 1, 3, 11])
def test_distinct_points_in_same_grid_cell_get_separate_segments(spark, distinct):
    points_df = spark.range(5 * distinct).selectExpr(
        *(f"0.1D + (id DIV 5) * 1e-4 AS {feature}" for feature in CLUSTER_FEATURES)
    )
    segmented = with_segments(points_df).distinct().collect()
    assert len(segmented) == distinct
    assert {row.segment for row in segmented} == set(range(min(distinct, 8)))
