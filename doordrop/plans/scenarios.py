"""Validate, adjust, score and backtest what-if weighting scenarios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doordrop.operators import balancing, scenarios
from doordrop.operators.joins import filter_routes_by_uploads
from doordrop.operators.scoring import route_terms
from doordrop.operators.weight_recovery import recover_weights
from doordrop.plans.inputs import (
    accepted_campaigns,
    get_parent_ids,
    planned_runs,
    summarize_raw_mailings,
)
from doordrop.session import compiles_wide_rows
from doordrop.sources.tables import Tables


def check_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scenario's weights are present and sum to 1, as required for a job."""
    tables = Tables(spark, data_dir)
    return balancing.check_weights(tables.scenarios, tables.scenario_weights)


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each scenario's weights proportionally to sum to its target."""
    tables = Tables(spark, data_dir)
    return balancing.normalize_weights(tables.scenarios, tables.scenario_weights)


def rebalance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each scenario's unlocked weights within their bounds to reach its target sum."""
    tables = Tables(spark, data_dir)
    return balancing.rebalance_weights(tables.scenarios, tables.scenario_weights)


def snap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each scenario's unlocked weights to its step size, preserving the total."""
    tables = Tables(spark, data_dir)
    return balancing.snap_weights(tables.scenarios, tables.scenario_weights)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each report's routes under each of its scenarios."""
    tables = Tables(spark, data_dir)
    scores = _scenario_scores(tables, tables.route_rows)
    return scores.select(
        "scenario_id", "row_no", "upload_id", "composite_score", "route_rank"
    )


def scenario_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which routes rank highly across all scenarios and which are sensitive to the weights."""
    tables = Tables(spark, data_dir)
    return scenarios.rank_stability(_scenario_scores(tables, tables.route_rows))


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each scenario against the actual campaign results of its top quartile of routes."""
    tables = Tables(spark, data_dir)
    scores = _scenario_scores(
        tables,
        filter_routes_by_uploads(tables.route_rows, get_parent_ids(tables.uploads)),
        ["geocode"],
    )
    return scenarios.backtest(
        scores, accepted_campaigns(tables), summarize_raw_mailings(tables.mailings)
    )


def _scenario_scores(
    tables: Tables, route_rows: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    runs = planned_runs(tables)
    return scenarios.score_scenarios(
        route_rows, runs, tables.scenarios, tables.scenario_weights, columns
    )


def preset_driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each report under every preset and profile driver for which it has the required columns."""
    tables = Tables(spark, data_dir)
    return scenarios.preset_driver_scores(
        tables.route_rows, planned_runs(tables), tables.presets
    )


@compiles_wide_rows
def recover_scenario(
    spark: SparkSession, data_dir: str, known_scores: str | None = None
) -> DataFrame:
    """Infer the preset and driver that produced scores whose settings were lost.

    ``known_scores`` is the path to a Parquet table of ``upload_id``, ``geocode`` and ``composite_score``.
    If omitted, scores are computed from the reports' own specs, which shows which specs match a preset.
    """
    tables = Tables(spark, data_dir)
    runs = planned_runs(tables)
    target_scores = (
        spark.read.parquet(known_scores)
        if known_scores
        else route_terms(tables.route_rows, runs)
    )
    return scenarios.recover_settings(
        tables.route_rows,
        runs,
        tables.presets,
        target_scores.select("upload_id", "geocode", "composite_score"),
    )


def recover_custom_weights(
    spark: SparkSession, data_dir: str, known_scores: str | None = None
) -> DataFrame:
    """Fit custom weights to scores that no preset reproduces.

    ``known_scores`` is the path to a Parquet table of ``upload_id``, ``row_no`` and ``composite_score``.
    If omitted, scores are computed from the reports' own specs. The fit itself never uses a spec's weights.
    """
    tables = Tables(spark, data_dir)
    runs = planned_runs(tables)
    routes = route_terms(tables.route_rows, runs).drop("geocode", "category")
    if known_scores:
        target_scores = spark.read.parquet(known_scores).select(
            "upload_id", "row_no", "composite_score"
        )
        routes = routes.drop("composite_score").join(
            target_scores.dropna(), ["upload_id", "row_no"]
        )
    return recover_weights(routes, runs)
