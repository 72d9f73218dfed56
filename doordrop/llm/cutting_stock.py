"""Plan how to pack chunks into sequences using only a histogram of chunk lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (LP) finds
how often to use each one to cover all chunks with the fewest sequences (Gilmore and Gomory, 1961). It is
solved by multiplicative weights: every length has a price, which rises while its demand is unmet; each
configuration's usage grows with its value at those prices; and a knapsack subproblem generates the most
valuable new configurations. Runtime depends only on the sequence length, not the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain, compress

import numpy as np

Configuration = tuple[int, ...]

# Exponents for the usage and price updates, and the number of update steps per pricing round.
_USE_RATE, _PRICE_RATE, _STEPS = 1.5, 0.1, 60
# A new configuration's initial usage, as a fraction of the lowest demand among its lengths.
_TRIAL_FRACTION = 1e-3
_PRUNE_THRESHOLD = 1e-5


def plan_sequences(
    demand: np.ndarray, rounding_passes: int = 3
) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack exactly ``demand[length]`` chunks of each length.

    The last index of ``demand`` is the sequence capacity. Each pass solves and rounds the LP relaxation for the
    residual demand. Any chunks remaining after ``rounding_passes`` are packed with best-fit decreasing.
    """
    plan: Counter[Configuration] = Counter()
    residual = demand.astype(np.int64)
    for _ in range(rounding_passes):
        if residual.any():
            plan += _round_solution(solve_lp_relaxation(residual), residual)
    return best_fit_decreasing(residual, plan)


def solve_lp_relaxation(
    demand: np.ndarray, pricing_rounds: int = 25
) -> dict[Configuration, float]:
    """Return fractional configuration usage that approximately covers ``demand`` with a near-minimal sequence count."""
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    usage = {
        configuration: float(count)
        for configuration, count in best_fit_decreasing(demand).items()
    }
    chunk_counts = demand.tolist()
    for _ in range(pricing_rounds):
        for configuration in sorted(solve_pricing_problem(prices)):
            initial_usage = (
                _TRIAL_FRACTION
                * min(chunk_counts[length] for length in configuration)
                / len(configuration)
            )
            usage[configuration] = max(usage.get(configuration, 0), initial_usage)
        usage, prices = _apply_multiplicative_updates(usage, prices, demand, _STEPS)
    return _apply_multiplicative_updates(usage, prices, demand, 4 * _STEPS)[0]


def solve_pricing_problem(prices: np.ndarray) -> set[Configuration]:
    """For each length with a nonzero price, find the highest-value configuration that contains it."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_configs: list[Configuration] = [()]
    for size in range(1, capacity + 1):
        candidate_values = np.where(
            prices[1 : size + 1] > 0,
            prices[1 : size + 1] + best_values[size - 1 :: -1],
            0,
        )
        length = int(candidate_values.argmax()) + 1
        best_values[size] = candidate_values[length - 1]
        best_configs.append(
            (*best_configs[size - length], length) if best_values[size] else ()
        )
    return {
        _extend_configuration(best_configs[capacity - length], length)
        for length in np.flatnonzero(prices).tolist()
    }


def best_fit_decreasing(
    demand: np.ndarray, plan: Counter[Configuration] | None = None
) -> Counter[Configuration]:
    """Extend ``plan`` by assigning chunks, longest first, to the fullest sequence with enough free space.

    Chunks of equal length are assigned in batches.
    """
    capacity = len(demand) - 1
    bins_by_free_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(configuration)
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space][configuration] += count

    for configuration, count in (plan or {}).items():
        add_bins(configuration, count)
    add_bins((), int(demand.sum()))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining_chunks = int(demand[length])
        while remaining_chunks:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = bins_by_free_space[free_space].popitem()
            if not bins_by_free_space[free_space]:
                free_spaces.remove(free_space)
            chunks_per_bin = min(free_space // length, remaining_chunks)
            n_filled = min(count, remaining_chunks // chunks_per_bin)
            add_bins(configuration, count - n_filled)
            add_bins(
                _extend_configuration(configuration, *[length] * chunks_per_bin),
                n_filled,
            )
            remaining_chunks -= n_filled * chunks_per_bin
    return Counter(
        {
            config: count
            for bins in bins_by_free_space.values()
            for config, count in bins.items()
            if config
        }
    )


def _apply_multiplicative_updates(
    usage: dict[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    steps: int,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply multiplicative updates to usage and prices, then prune configurations with negligible usage."""
    sizes = np.array([len(configuration) for configuration in usage])
    lengths = np.fromiter(chain.from_iterable(usage), np.intp)
    offsets = sizes.cumsum() - sizes
    weights = np.array(list(usage.values()))
    for _ in range(steps):
        coverage = np.bincount(lengths, np.repeat(weights, sizes), len(demand))
        demand_ratio = demand / np.maximum(coverage, _PRUNE_THRESHOLD)
        weights *= (
            np.add.reduceat((prices * demand_ratio)[lengths], offsets) ** _USE_RATE
        )
        prices = np.minimum(prices * demand_ratio**_PRICE_RATE, 1)
    return (
        dict(
            compress(
                zip(usage, weights.tolist(), strict=True), weights > _PRUNE_THRESHOLD
            )
        ),
        prices,
    )


def _round_solution(
    usage: dict[Configuration, float], residual: np.ndarray
) -> Counter[Configuration]:
    """Round usage to integer counts, largest first, capped by the residual demand. Updates ``residual`` in place."""
    rounded: Counter[Configuration] = Counter()
    for configuration, weight in sorted(
        usage.items(), key=lambda item: (-item[1], item[0])
    ):
        length_counts = Counter(configuration)
        if count := min(
            round(weight),
            *(int(residual[length]) // n for length, n in length_counts.items()),
        ):
            rounded[configuration] = count
            np.subtract.at(residual, list(configuration), count)
    return rounded


def _extend_configuration(configuration: Configuration, *lengths: int) -> Configuration:
    return tuple(sorted((*configuration, *lengths), reverse=True))
