"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so the model is linear and each
partition can compute partial sums of the normal equations. Isotonic regression on leave-one-out scores then
calibrates ridge scores to probabilities. Texts are read once, and only their statistics are shuffled.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doordrop.functions.sql import array, aggregate_by
from doordrop.llm.frames import attach
from doordrop.sources.scratch import materialize

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "shouts": b"!?",
    "symbols": bytes(sorted(set(string.punctuation.encode()) - set(b".,;:!?"))),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_ROWS_PER_TASK = 500_000
_CALIBRATION_STEPS = 1000


class TextStatistics(NamedTuple):
    """The classifier's input features for a text. All but the first two are square roots of ratios."""

    log_words: float
    log_word_bytes: float
    repeated_words: float
    repeated_pairs: float
    stutters: float
    commonest_word: float
    repeated_lines: float
    capitals: float
    digits: float
    stops: float
    shouts: float
    symbols: float
    line_breaks: float
    non_ascii: float


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics over a full UTF-8 text. All values are 0 for an empty text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    byte_class_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    ratios = {
        "repeated_words": (len(words) - len(word_counts)) / n_words,
        "repeated_pairs": (n_words - 1 - len(set(pairwise(words)))) / n_words,
        "stutters": sum(map(eq, words, words[1:])) / n_words,
        "commonest_word": (max(word_counts.values(), default=1) - 1) / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
    } | dict(zip(_BYTE_CLASSES, byte_class_ratios, strict=True))
    return TextStatistics(
        log_words=math.log1p(len(words)),
        log_word_bytes=math.log1p(len(text) / n_words),
        **{name: math.sqrt(ratio) for name, ratio in ratios.items()},
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-|(x - y) / scale|^2 / 2)``."""
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), count // 2))
            / scale[:, None],
        )

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        ) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * math.sqrt(2 / len(self))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with a monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ridge_score = self.features(batch["statistics"]) @ self.weights
            score = np.interp(ridge_score, self.knots, self.probabilities)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": score, "ridge_score": ridge_score}
            )


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and text ``statistics``. A null ``text`` is treated as empty."""
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    return materialize(
        texts.mapInArrow(
            _compute_batch_statistics, "doc_id long, statistics array<double>"
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on the :func:`compute_document_statistics` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width, in standard deviations over all documents. Null and non-binary labels are
    ignored, and multiple labels for a document are averaged. With no labelled documents, every score is 0.5.
    """
    mean, std = _compute_mean_and_std(statistics)
    features = FourierFeatures.draw(mean, bandwidth * std, feature_count, seed)
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    valid_labels = materialize(
        aggregate_by(valid_labels, ["doc_id"], quality="avg(quality)")
    )
    labelled = attach(
        statistics, valid_labels, "doc_id", "inner", spread_by="statistics"
    )
    count, base_rate = labelled.selectExpr("count(*)", "avg(quality)").first()
    if not count:
        return QualityModel(
            features, np.zeros(len(features)), np.zeros(1), np.full(1, 0.5)
        )
    # Each task emits a full matrix, so use a small number of large partitions.
    num_partitions = max(
        statistics.sparkSession.sparkContext.defaultParallelism, count // _ROWS_PER_TASK
    )
    examples = materialize(
        labelled.selectExpr("statistics", "quality").repartition(num_partitions)
    )

    gram, moment = _build_normal_equations(examples, features, base_rate)
    # Avoid `inv`: some OpenBLAS builds deadlock in multithreaded LU after a fork, and the Spark process has forked.
    inverse = np.linalg.pinv(gram + penalty * np.eye(len(features)), hermitian=True)
    weights = inverse @ moment
    loo_scores = examples.mapInArrow(
        partial(_score_leave_one_out, features, inverse, weights, base_rate),
        "ridge double, quality double",
    )
    binned = loo_scores.selectExpr(
        f"rint(least(greatest(ridge, -2), 2) * {_CALIBRATION_STEPS}) AS step", "quality"
    )
    bins = np.array(
        sorted(
            aggregate_by(
                binned, ["step"], count="count(*)", good="sum(quality)"
            ).collect()
        )
    )
    return QualityModel(
        features,
        weights,
        *fit_isotonic_regression(
            bins[:, 0] / _CALIBRATION_STEPS, bins[:, 1], bins[:, 2]
        ),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability of quality 1) and raw ``ridge_score``.

    A score depends only on the full text, so duplicate texts and rows get the same score. Null and empty
    texts are scored normally, null ids are passed through, and empty input produces no rows.
    """
    return statistics.mapInArrow(
        model.score, "doc_id long, score double, ridge_score double"
    )


def fit_isotonic_regression(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) over ascending ``scores``. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, scores * counts]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, positive_count, score_total = np.array(pools).T
    return score_total / count, positive_count / count


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = pa.array(
            [compute_text_statistics(text.as_py()) for text in batch["text"]],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})


def _compute_mean_and_std(statistics: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation, flooring the latter to avoid amplifying tiny variations."""
    columns = [f"statistics[{i}]" for i in range(len(TextStatistics._fields))]
    mean, std = statistics.selectExpr(
        array(f"coalesce(avg({column}), 0D)" for column in columns),
        array(f"greatest(stddev_pop({column}), 0.05D)" for column in columns),
    ).first()
    return np.array(mean), np.array(std)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z.T @ Z`` and ``Z.T @ (y - base_rate)`` per partition, then sum element-wise across partitions."""
    n_features = len(features)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["quality"].to_numpy() - base_rate]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    cells = aggregate_by(
        examples.mapInArrow(sum_partition, "cell long, amount double"),
        ["cell"],
        amount="sum(amount)",
    )
    sums = (
        cells.toArrow()
        .sort_by("cell")["amount"]
        .to_numpy()
        .reshape(n_features, n_features + 1)
    )
    return sums[:, :n_features], sums[:, n_features]


def _score_leave_one_out(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    base_rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out ridge score in closed form."""
    for batch in batches:
        feature_matrix = features(batch["statistics"])
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        ridge_score = (
            feature_matrix @ weights
            - leverage * (batch["quality"].to_numpy() - base_rate)
        ) / (1 - leverage)
        yield pa.record_batch({"ridge": ridge_score, "quality": batch["quality"]})
