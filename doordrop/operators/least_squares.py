"""Scalable linear least squares: Spark aggregates the cross products, leaving a small system for NumPy to solve."""

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from doordrop.functions.sql import Sql, array

# Pickle the solvers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRADIENT_TOLERANCE = 1e-14


def mean_products(values: Sequence[Sql], weight: Sql = "1D") -> Sql:
    """Build an aggregate for the weighted means of all pairwise products, as a flattened upper triangle."""
    pairs = ((a, b) for i, a in enumerate(values) for b in values[i:])
    return array(f"sum({weight} * {a} * {b}) / sum({weight})" for a, b in pairs)


def _to_symmetric_matrix(triangle: Sequence[float]) -> np.ndarray:
    size = math.isqrt(2 * len(triangle))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def solve_ridge(products: Sequence[float], penalty: float) -> np.ndarray:
    """Solve for the intercept and L2-penalised slopes, given the :func:`mean_products` of 1, features and target."""
    matrix = _to_symmetric_matrix(products)
    penalties = np.diag([0.0] + [penalty] * (len(matrix) - 2))
    return np.linalg.solve(matrix[:-1, :-1] + penalties, matrix[:-1, -1])


def solve_shares(products: Sequence[float]) -> np.ndarray:
    """Solve for non-negative weights that sum to at most 1, given the :func:`mean_products` of terms and target.

    A slack variable turns the upper bound on the sum into one additional equation: the weights
    and the slack sum to 1.
    """
    matrix = _to_symmetric_matrix(products)
    gram = np.pad(matrix[:-1, :-1], (0, 1)) + 1
    target = np.append(matrix[:-1, -1], 0) + 1
    weights = _solve_nnls(gram, target)[:-1]
    return weights / max(weights.sum(), 1)


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active-set method on the normal equations."""
    solution = np.zeros(len(target))
    for _ in range(10 * len(target)):
        active = solution > 0
        gradient = np.where(active, 0, target - gram @ solution)
        if gradient.max() <= _GRADIENT_TOLERANCE:
            break
        active[gradient.argmax()] = True
        solution = _solve_active_set(gram, target, solution, active)
    return solution


def _solve_active_set(
    gram: np.ndarray, target: np.ndarray, current: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Step towards the least-squares solution on the active set, dropping the first weight to reach 0 at each step."""
    while True:
        candidate = np.zeros(len(target))
        candidate[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)], target[active], rcond=None
        )[0]
        negative_idx = np.flatnonzero(candidate < 0)
        if not negative_idx.size:
            return candidate
        step_sizes = current[negative_idx] / (
            current[negative_idx] - candidate[negative_idx]
        )
        current = np.maximum(current + step_sizes.min() * (candidate - current), 0)
        active[negative_idx[step_sizes.argmin()]] = False
