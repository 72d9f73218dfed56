"""Validate and adjust the weights of many what-if scenarios at once.

The adjustments are defined iteratively (redistribute the residual, clamp, repeat), but each has a
closed form in running sums. The cost is therefore independent of the step size, and a scenario's
weights are never collected into a single row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from doordrop.functions.sql import EPSILON, clamp, with_columns, case_when, aggregate_by
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.weights import normalized_weight, weights_error

# Defaults for null scenario settings.
DEFAULTS = {"target_sum": 1.0, "min_weight": 0.0, "max_weight": 1.0, "step_size": 0.01}
# Tolerance for treating a total as a whole number of steps.
STEP_TOLERANCE = 1e-6

_INVALID_BOUNDS = ("min_weight > max_weight", "INVALID_BOUNDS")
_ALL_LOCKED = (f"free_count = 0 AND abs(remainder) > {EPSILON}", "ALL_LOCKED")
_INFEASIBLE = (
    f"remainder NOT BETWEEN free_count * min_weight - {EPSILON} AND free_count * max_weight + {EPSILON}",
    "INFEASIBLE",
)


def check_weights(scenarios: DataFrame, weights: DataFrame) -> DataFrame:
    """Check that each scenario has weights and that they sum to 1 before any adjustment."""
    totals = aggregate_by(
        weights, ["scenario_id"], weight_count="count(*)", weight_sum="sum(weight)"
    )
    scenario_totals = (
        scenarios.select("scenario_id").join(totals, "scenario_id", "left").fillna(0)
    )
    return with_columns(
        scenario_totals,
        outcome=f"coalesce({weights_error('weight_count', 'weight_sum')}, 'OK')",
    )


def normalize_weights(scenarios: DataFrame, weights: DataFrame) -> DataFrame:
    """Scale each scenario's weights proportionally to reach its target sum, ignoring locks and bounds."""

    def normalize(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
        rows = per_scenario.with_aggregates(
            rows, total="sum(greatest(weight, 0D))", size="count(*)"
        )
        return with_columns(
            rows,
            new_weight=f"target_sum * {normalized_weight('weight', 'total', 'size')}",
        )

    return _adjust_weights(scenarios, weights, normalize).select(
        "scenario_id", "component", "new_weight"
    )


def rebalance_weights(scenarios: DataFrame, weights: DataFrame) -> DataFrame:
    """Adjust each scenario's unlocked weights to reach its target sum, keeping them within bounds.

    Weights are first scaled proportionally. The residual from clamping is then distributed equally
    among the weights that still have slack.
    """
    return _adjust_weights(scenarios, weights, _rebalance).select(
        "scenario_id", "component", "new_weight", "outcome"
    )


def snap_weights(scenarios: DataFrame, weights: DataFrame) -> DataFrame:
    """Round each scenario's unlocked weights down to whole steps, then restore the total.

    Missing steps are added in descending order of rounding remainder, taking each weight up to its upper bound.
    Surplus steps are removed in ascending order, taking each weight down to its lower bound.
    """
    return _adjust_weights(scenarios, weights, _snap_to_steps).select(
        "scenario_id", "component", "new_weight", "outcome"
    )


def _adjust_weights(
    scenarios: DataFrame,
    weights: DataFrame,
    adjustment: Callable[[DataFrame, GroupStrategy], DataFrame],
) -> DataFrame:
    settings = scenarios.select("scenario_id", *DEFAULTS).fillna(DEFAULTS)

    def apply_adjustment(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
        return adjustment(per_scenario.attach(rows, settings), per_scenario)

    return apply_by_group_size(weights, "scenario_id", apply_adjustment)


def _clamp_weight(weight: str) -> str:
    return clamp(weight, "min_weight", "max_weight")


def _with_remainder(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
    """Clamp the weights and add ``remainder``, the total that the unlocked (``free``) weights must reach."""
    totals = per_scenario.with_aggregates(
        with_columns(
            rows, bounded=_clamp_weight("weight"), free="is_locked IS NOT TRUE"
        ),
        locked_sum="sum(IF(free, 0D, bounded))",
        free_sum="sum(IF(free, bounded, 0D))",
        free_count="count_if(free)",
    )
    return with_columns(totals, remainder="target_sum - locked_sum")


def _rebalance(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
    locked_exceeds_target = (f"remainder < -{EPSILON}", "LOCKED_OVER")
    proportional_weight = f"IF(free_sum > {EPSILON}, bounded * (remainder / free_sum), remainder / free_count)"
    rows = with_columns(
        _with_remainder(rows, per_scenario),
        outcome=case_when(
            _INVALID_BOUNDS,
            locked_exceeds_target,
            _ALL_LOCKED,
            _INFEASIBLE,
            otherwise="OK",
        ),
        scaled=f"IF(free, {_clamp_weight(proportional_weight)}, 0D)",
    )
    rows = with_columns(
        per_scenario.with_aggregates(rows, filled="sum(scaled)"),
        gap="remainder - filled",
    )
    rows = with_columns(
        rows, room="IF(free, IF(gap > 0, max_weight - scaled, scaled - min_weight), 0D)"
    )
    rows = per_scenario.with_running_sums(
        rows,
        {"room_through": "room", "free_through": "int(free)"},
        ["room", "component"],
    )
    # If the weights with less slack (``room``) than this one saturate at their bound, the others must
    # split the residual equally. The largest such shift is the one that closes the gap.
    rows = per_scenario.with_aggregates(
        rows,
        shift="max(IF(free, (abs(gap) - (room_through - room)) / (free_count - free_through + 1), 0D))",
    )
    return with_columns(
        rows,
        new_weight=f"""CASE
            WHEN outcome = 'INVALID_BOUNDS' THEN weight
            WHEN outcome = 'OK' AND free THEN {_clamp_weight("scaled + signum(gap) * shift")}
            ELSE bounded
        END""",
    )


def _snap_to_steps(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
    rows = with_columns(
        _with_remainder(rows, per_scenario),
        wanted="try_divide(remainder - free_count * min_weight, step_size)",
        cap=f"double(floor(try_divide(max_weight - min_weight, step_size) + {EPSILON}))",
    )
    exact_steps = "least(cap, try_divide(bounded - min_weight, step_size))"
    rows = with_columns(
        rows,
        outcome=case_when(
            ("step_size <= 0", "INVALID_STEP"),
            _INVALID_BOUNDS,
            _ALL_LOCKED,
            ("free_count = 0", "OK"),
            _INFEASIBLE,
            (f"abs(wanted - rint(wanted)) > {STEP_TOLERANCE}", "NOT_ALIGNED"),
            ("rint(wanted) NOT BETWEEN 0 AND free_count * cap", "INFEASIBLE"),
            otherwise="OK",
        ),
        steps=f"IF(free AND step_size > 0, double(floor({exact_steps} + {EPSILON})), 0D)",
        fraction=f"{exact_steps} - floor({exact_steps} + {EPSILON})",
    )
    rows = _distribute_tied_steps(_allocate_steps(rows, per_scenario), per_scenario)
    return with_columns(
        rows,
        new_weight="""CASE
            WHEN outcome IN ('INVALID_STEP', 'INVALID_BOUNDS') THEN weight
            WHEN outcome = 'OK' AND free THEN min_weight + (steps + moved) * step_size
            ELSE bounded
        END""",
    )


def _allocate_steps(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
    """Add ``moved``: the steps each weight gains or loses under greedy allocation in priority order."""
    rows = with_columns(
        per_scenario.with_aggregates(rows, placed="sum(steps)"),
        missing="IF(outcome = 'OK', rint(wanted) - placed, 0D)",
    )
    rows = with_columns(rows, room="IF(free AND missing > 0, cap - steps, steps)")
    priority_order = [
        "IF(missing > 0, -fraction, fraction)",
        "steps",
        "place",
        "component",
    ]
    rows = per_scenario.with_running_sums(
        rows, {"room_through": "room"}, priority_order
    )
    return with_columns(
        rows,
        moved=f"signum(missing) * {clamp('abs(missing) - (room_through - room)', '0D', 'room')}",
    )


def _distribute_tied_steps(rows: DataFrame, per_scenario: GroupStrategy) -> DataFrame:
    """Redistribute the last steps added among all weights tied on the same rounding remainder.

    Each step goes to the smallest tied weight, raising them to a common level (water-filling). Leftover
    steps, too few to raise all of them again, are assigned in ``place`` order.
    """
    rows = per_scenario.with_aggregates(
        rows, last_fraction="min(IF(moved > 0, fraction, NULL))"
    )
    rows = with_columns(rows, tied="(free AND fraction = last_fraction) IS TRUE")
    rows = per_scenario.with_aggregates(rows, shared="sum(IF(tied, moved, 0D))")
    rows = per_scenario.with_running_sums(
        rows,
        {"steps_through": "IF(tied, steps, 0D)", "tied_through": "int(tied)"},
        ["steps", "component"],
    )
    rows = per_scenario.with_aggregates(
        rows,
        level="min(IF(tied, floor((shared + steps_through) / tied_through), NULL))",
    )
    rows = with_columns(
        rows,
        at_level="tied AND steps <= level",
        raised="IF(tied, greatest(level - steps, 0D), 0D)",
    )
    rows = per_scenario.with_aggregates(rows, all_raised="sum(raised)")
    rows = per_scenario.with_running_sums(
        rows, {"turn": "int(at_level)"}, ["place", "component"]
    )
    return with_columns(
        rows,
        moved="IF(tied, raised + int(at_level AND turn <= shared - all_raised), moved)",
    )
