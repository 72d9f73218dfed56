"""Compute cumulative reach by rank, so a mail plan can be truncated to fit any budget."""

from pyspark.sql import DataFrame

from doordrop.functions.sql import with_columns
from doordrop.operators.eligibility import INCLUDED
from doordrop.operators.groups import GroupStrategy
from doordrop.operators.scoring import RANK_ORDER, COMPOSITE_SCORE, with_score_terms


def cumulative_reach(route_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the running total of mail pieces by rank for each included route."""

    def compute_running_totals(routes: DataFrame, strategy: GroupStrategy) -> DataFrame:
        # Included routes rank ahead of all others, so filtering first doesn't change their ranks.
        included = routes.filter(f"status = '{INCLUDED}'").selectExpr(
            "upload_id",
            "row_no",
            "route.geocode",
            "status",
            f"{COMPOSITE_SCORE} AS composite_score",
            "greatest(route.selected, 0D) AS pieces",
        )
        running_sum_exprs = {"route_rank": "1", "running_pieces": "pieces"}
        mail_plan = strategy.pin(
            strategy.with_running_sums(
                included, running_sum_exprs, [*RANK_ORDER, "row_no"]
            )
        )
        mail_plan = strategy.with_aggregates(
            mail_plan, all_pieces="max(running_pieces)"
        )
        return with_columns(
            mail_plan, running_share="try_divide(running_pieces, all_pieces)"
        ).select(
            "upload_id",
            "route_rank",
            "geocode",
            "pieces",
            "running_pieces",
            "running_share",
        )

    return with_score_terms(
        route_rows, runs, compute_running_totals, ["geocode", "selected"]
    )
