"""Test closed-form weight rebalancing and snapping against iterative reference implementations."""

import random

import numpy as np
import pytest

from doordrop.operators.balancing import DEFAULTS
from doordrop.plans.scenarios import rebalance_weights, snap_weights
from tests.helpers import rows, write_tables

TOLERANCE = 1e-9


def infeasibility_reason(
    remainder: float, free_count: int, low: float, high: float
) -> str | None:
    if not free_count * low - TOLERANCE <= remainder <= free_count * high + TOLERANCE:
        return "INFEASIBLE" if free_count else "ALL_LOCKED"
    return None


def rebalanced(given, free, target, low, high, _step):
    if low > high:
        return given, "INVALID_BOUNDS"
    weights = given.clip(low, high)
    remainder = target - weights[~free].sum()
    error_code = (
        "LOCKED_OVER"
        if remainder < -TOLERANCE
        else infeasibility_reason(remainder, free.sum(), low, high)
    )
    if error_code or not free.any():
        return weights, error_code or "OK"
    shares = weights[free] if weights[free].sum() > TOLERANCE else np.ones(free.sum())
    free_weights = (remainder * shares / shares.sum()).clip(low, high)
    while abs(residual := remainder - free_weights.sum()) > TOLERANCE:
        adjustable = free_weights != (high if residual > 0 else low)
        free_weights = (free_weights + residual * adjustable / adjustable.sum()).clip(
            low, high
        )
    weights[free] = free_weights
    return weights, "OK"


def snapped(given, free, target, low, high, step):
    if step <= 0 or low > high:
        return given, "INVALID_STEP" if step <= 0 else "INVALID_BOUNDS"
    weights = given.clip(low, high)
    remainder = target - weights[~free].sum()
    error_code = infeasibility_reason(remainder, free.sum(), low, high)
    if error_code or not free.any():
        return weights, error_code or "OK"
    target_steps = (remainder - free.sum() * low) / step
    if not np.isclose(target_steps, np.rint(target_steps), rtol=0, atol=1e-6):
        return weights, "NOT_ALIGNED"
    max_steps = np.floor((high - low) / step + TOLERANCE)
    exact_steps = np.minimum(max_steps, (weights[free] - low) / step)
    steps = np.floor(exact_steps + TOLERANCE)
    rounding_errors = exact_steps - steps
    while direction := np.sign(np.rint(target_steps) - steps.sum()):
        candidates = np.lexsort((steps, -direction * rounding_errors))
        candidates = candidates[
            steps[candidates] != (max_steps if direction > 0 else 0)
        ]
        if not candidates.size:
            return weights, "INFEASIBLE"
        steps[candidates[0]] += direction
    weights[free] = low + steps * step
    return weights, "OK"


def make_scenario_tables(
    cases: list[tuple[dict, list[float], list[bool | None]]],
) -> dict[str, list[dict]]:
    return {
        "scenarios": [
            {"scenario_id": n} | settings for n, (settings, _, _) in enumerate(cases)
        ],
        "scenario_weights": [
            {
                "scenario_id": n,
                "place": i // 2,
                "component": f"c{i:03d}",
                "weight": weight,
                "is_locked": lock,
            }
            for n, (_, weights, locks) in enumerate(cases)
            for i, (weight, lock) in enumerate(zip(weights, locks, strict=True))
        ],
    }


def random_case(chance: random.Random, size: int, **overrides: float):
    settings = {
        "target_sum": chance.choice((None, 1.0, 0.9, 2.0, 0.0)),
        "min_weight": chance.choice((None, 0.0, 0.02, 0.05, -0.1, 0.5)),
        "max_weight": chance.choice((None, 1.0, 0.35, 0.125, 0.4)),
        "step_size": chance.choice((None, 0.01, 0.05, 0.125, 0.03, 0.0, -1.0)),
    }
    denominator = chance.choice((8, 8, 20, 100, 1000))
    weights = [
        chance.randrange(-1, denominator // 2) / denominator for _ in range(size)
    ]
    return (
        settings | overrides,
        weights,
        [chance.choice((True, False, False, False, None)) for _ in range(size)],
    )


def assert_matches_reference(job, reference_fn, spark, data_dir, cases) -> set[str]:
    actual_rows = iter(
        rows(
            job(spark, write_tables(data_dir, **make_scenario_tables(cases))),
            "scenario_id",
            "component",
        )
    )
    outcomes = set()
    for settings, weights, locks in cases:
        limits = (
            default if settings.get(name) is None else settings[name]
            for name, default in DEFAULTS.items()
        )
        expected, outcome = reference_fn(
            np.array(weights), np.array([not lock for lock in locks]), *limits
        )
        actual = [next(actual_rows) for _ in weights]
        assert {row["outcome"] for row in actual} == {outcome}, (
            settings,
            weights,
            locks,
        )
        assert [row["new_weight"] for row in actual] == pytest.approx(
            expected, abs=1e-8
        ), (settings, weights, locks)
        outcomes.add(outcome)
    assert next(actual_rows, None) is None
    return outcomes


@pytest.mark.parametrize(
    ("job", "stepwise", "kinds"),
    [(rebalance_weights, rebalanced, 5), (snap_weights, snapped, 6)],
)
def test_closed_form_matches_iterative_reference(spark, data_dir, job, stepwise, kinds):
    rng = random.Random(1)
    cases = [random_case(rng, rng.randrange(1, 12)) for _ in range(3_000)]
    assert len(assert_matches_reference(job, stepwise, spark, data_dir, cases)) == kinds


@pytest.mark.parametrize(
    ("job", "stepwise"), [(rebalance_weights, rebalanced), (snap_weights, snapped)]
)
def test_oversized_scenarios(spark, data_dir, small_tasks, job, stepwise):
    rng = random.Random(2)
    limits = {"min_weight": 0.0, "max_weight": 0.375, "step_size": 0.001}
    cases = [
        random_case(rng, size, target_sum=size * mean, **limits)
        for size in (8, 200)
        for mean in (0.1, 0.3)
    ]
    assert assert_matches_reference(job, stepwise, spark, data_dir, cases) >= {"OK"}


def test_worked_examples(spark, data_dir):
    cases = [
        ({}, [0.5, 0.2, 0.6], [True, False, None]),
        ({}, [0.258, 0.257, 0.485], [False] * 3),
    ]
    write_tables(data_dir, **make_scenario_tables(cases))
    rebalanced_rows = rows(
        rebalance_weights(spark, data_dir), "scenario_id", "component"
    )
    snapped_rows = rows(snap_weights(spark, data_dir), "scenario_id", "component")
    assert [row["new_weight"] for row in rebalanced_rows[:3]] == pytest.approx(
        [0.5, 0.125, 0.375]
    )
    assert [row["new_weight"] for row in snapped_rows[3:]] == pytest.approx(
        [0.27, 0.25, 0.48]
    )
