"""Recover manually configured weights from known scores using least squares."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.functions.sql import with_columns, literal, aggregate_by
from doordrop.operators.joins import join_uploads
from doordrop.operators.least_squares import mean_products, solve_shares
from doordrop.operators.scoring import weighted_sum
from doordrop.schema import COMPONENTS, HEADINGS, headings
from doordrop.sources.scratch import materialize


def recover_weights(routes: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit weights to the known scores, returning one row per run and component with a score term.

    ``routes`` has ``upload_id``, ``row_no``, ``terms``, ``match_score`` and the known
    ``composite_score``. ``max_error`` is the run's maximum absolute residual.
    """

    @F.pandas_udf("array<double>")
    def fit_weights(products: pd.Series) -> pd.Series:
        return products.map(solve_shares)

    routes = materialize(routes)
    terms = [f"terms[{index}]" for index in range(len(COMPONENTS))]
    products = aggregate_by(
        routes, ["upload_id"], products=mean_products([*terms, "composite_score"])
    )
    fitted_weights = materialize(
        products.select("upload_id", fit_weights("products").alias("fitted"))
    )
    fit_stats = aggregate_by(
        join_uploads(routes, fitted_weights),
        ["upload_id"],
        route_count="count(*)",
        max_error=f"max(abs({weighted_sum('fitted', terms)} - composite_score))",
        is_matched="any(match_score IS NOT NULL)",
    )
    weights_by_component = f"map_from_arrays({literal(headings(COMPONENTS))}, fitted)"
    run_fits = with_columns(
        runs.select("upload_id", "scaled")
        .join(fitted_weights, "upload_id")
        .join(fit_stats, "upload_id"),
        scaled=f"IF(is_matched, array_append(scaled, {literal(HEADINGS['match_score'])}), scaled)",
    )
    return (
        run_fits.selectExpr(
            "*", f"explode({weights_by_component}) AS (component, fitted_weight)"
        )
        .where("array_contains(scaled, component)")
        .select("upload_id", "component", "route_count", "fitted_weight", "max_error")
    )
