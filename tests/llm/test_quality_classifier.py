"""Tests for the quality classifier: components against textbook formulas, predictions against held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from doordrop.llm.jobs import classify_quality
from doordrop.llm.quality_classifier import (
    FourierFeatures,
    compute_text_statistics,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.ones(3), np.full(3, 2.0), 8000, seed=1)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_regression_pools_adjacent_violators():
    knots, rates = fit_isotonic_regression(
        np.array([1.0, 2, 3, 4]), np.array([2, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    assert (list(knots), list(rates)) == ([1, 2.75, 4], [0, 0.5, 1])


def test_aggregated_normal_equations_match_ridge_solution_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "plain words here",
        "plain words here",
        "BUY!! NOW!!",
        "no id",
    ]
    statistics = compute_document_statistics(
        documents(spark, texts, doc_id=[*range(8), 7, 9, None]).repartition(3)
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (3, 1),
        (4, 1),
        (4, 0),
        (5, None),
        (6, 7),
        (7, 1),
        (9, 0),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(
        statistics, spark.createDataFrame(label_rows, "doc_id long, quality int")
    )

    target_by_index = {0: 0, 1: 0, 3: 1, 4: 0.5, 7: 1, 8: 1, 9: 0}
    features = model.features(
        pa.array(
            [
                compute_text_statistics((texts[i] or "").encode())
                for i in target_by_index
            ]
        )
    )
    targets = np.array(list(target_by_index.values()))
    dual = np.linalg.lstsq(
        features @ features.T + 0.1 * np.eye(len(target_by_index)),
        targets - targets.mean(),
    )[0]
    assert model.weights == pytest.approx(features.T @ dual, abs=1e-9)

    scores = score_quality(statistics, model).toPandas()
    assert len(scores) == len(texts) and scores.score.between(0, 1).all()
    assert scores[scores.doc_id.isin([0, 1])].ridge_score.tolist() == pytest.approx(
        [features[0] @ model.weights] * 2
    )


def test_scores_default_to_one_half_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for texts in (["a b", None], []):
        statistics = compute_document_statistics(documents(spark, texts))
        scores = score_quality(
            statistics, fit_quality_model(statistics, labels)
        ).collect()
        assert [row.score for row in scores] == [0.5] * len(texts)


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    labels = pd.read_parquet(f"{larger_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    scores, flipped_label_scores = (
        classify_quality(spark, path).orderBy("doc_id").toPandas()
        for path in (larger_dir, tmp_path)
    )
    assert flipped_label_scores.score.to_numpy() == pytest.approx(
        scores.score.to_numpy(), abs=1e-6
    )
    test_set = scores.merge(labels[held_out])
    assert (
        test_set.held_out.all()
        and (test_set.predicted == test_set.quality).mean() > 0.97
    )
    assert ((test_set.score - test_set.quality) ** 2).mean() < 0.02


def test_calibration_matches_leave_one_out_refitting(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, len(compute_text_statistics(b""))))
    quality = (points[:, 0] + rng.normal(size=40) > 0).astype(int)
    train_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(40), "statistics": points.tolist(), "quality": quality}
        )
    )
    model = fit_quality_model(
        train_df.drop("quality"), train_df.drop("statistics"), feature_count=16
    )

    features = model.features(pa.array(points.tolist()))
    targets = quality - quality.mean()
    loo_scores = np.empty(40)
    for left_out in range(40):
        x_train = np.delete(features, left_out, axis=0)
        y_train = np.delete(targets, left_out)
        weights = np.linalg.lstsq(
            x_train.T @ x_train + 0.1 * np.eye(16), x_train.T @ y_train
        )[0]
        loo_scores[left_out] = round(features[left_out] @ weights, 3)

    def compute_isotonic_rate(score: float) -> float:
        def mean(low: float, high: float) -> float:
            return quality[(loo_scores >= low) & (loo_scores <= high)].mean()

        return max(
            min(mean(low, high) for high in loo_scores[loo_scores >= score])
            for low in loo_scores[loo_scores <= score]
        )

    rates = np.array([compute_isotonic_rate(score) for score in loo_scores])
    assert len(set(rates)) > 2 and list(model.probabilities) == pytest.approx(
        sorted(set(rates))
    )
    assert list(model.knots) == pytest.approx(
        [loo_scores[rates == rate].mean() for rate in sorted(set(rates))]
    )
