"""Train a response model on campaign results and predict response rates for routes not yet mailed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doordrop.functions.sql import with_columns, literal
from doordrop.operators import response
from doordrop.operators.cleaning import clean_routes
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.response import FEATURE_COLUMNS, FEATURES
from doordrop.operators.scaling import scale
from doordrop.operators.screening import accepted_reports
from doordrop.plans.inputs import planned_runs
from doordrop.plans.roi import mailed_routes
from doordrop.schema import headings
from doordrop.sources.scratch import materialize
from doordrop.sources.store import Store, output_folder
from doordrop.sources.tables import Tables

# Campaign files created at or after this timestamp are held out as the test set.
DEFAULT_TEST_START = datetime(2026, 7, 1)

_LOG = logging.getLogger(__name__)


def learn_response_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each demographic feature's effect on response rate, to inform a category's weights.

    The coefficients are saved to the ``response_weights`` store.
    """
    model = response.fit(_build_examples(Tables(spark, data_dir)))
    with _model_store(spark, output_dir, "response_weights").batch(
        replaces_all=True
    ) as batch:
        coefficients = batch.write("coefficients", model)
    return coefficients


def predict_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: datetime = DEFAULT_TEST_START,
) -> DataFrame:
    """Train on campaigns created before ``test_start`` and predict the response rate of every scored route.

    Writes the ``coefficients`` and their ``test_error`` on the held-out campaigns to the
    ``response_model`` store. Use :func:`apply_response_model` to apply the model to new reports.
    """
    tables = Tables(spark, data_dir)
    examples = materialize(_build_examples(tables))
    is_training = f"created_at < {literal(test_start)}"
    model = response.fit(examples.filter(is_training))
    test_errors = response.evaluate(examples.filter(f"NOT {is_training}"), model)
    with _model_store(spark, output_dir, "response_model").batch(
        replaces_all=True
    ) as batch:
        saved_tables = batch.write_all(coefficients=model, test_error=test_errors)
    _LOG.info(
        "Test error by category: %s",
        {row.category: row.test_error for row in saved_tables["test_error"].collect()},
    )
    return _predict_routes(tables, saved_tables["coefficients"])


def apply_response_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Predict with the model that :func:`predict_response` saved in ``output_dir``, without retraining."""
    model = _model_store(spark, output_dir, "response_model").read("coefficients")
    return _predict_routes(Tables(spark, data_dir), model)


def _model_store(spark: SparkSession, output_dir: str | None, name: str) -> Store:
    return Store(
        output_folder(spark, output_dir) / name, key=["category"], index="coefficients"
    )


def _build_examples(tables: Tables) -> DataFrame:
    # Scale all features regardless of the preset. The weights are already set, so ranks are unaffected.
    runs = with_columns(
        planned_runs(tables),
        scaled=f"array_union(scaled, {literal(headings(FEATURES))})",
    )
    return response.filter_valid_examples(mailed_routes(tables, runs, FEATURE_COLUMNS))


def _predict_routes(tables: Tables, model: DataFrame) -> DataFrame:
    categories = accepted_reports(tables.uploads).select("upload_id", "category")

    def build_features(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return scale(clean_routes(strategy.attach(df, categories)), strategy, FEATURES)

    routes = apply_by_group_size(
        tables.route_rows.select("upload_id", "row_no", *FEATURES),
        "upload_id",
        build_features,
    )
    return response.predict(routes, model).select(
        "upload_id", "row_no", "category", "predicted_rate"
    )
