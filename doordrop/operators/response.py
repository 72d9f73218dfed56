"""Model response rate from route demographics, with one ridge regression per category.

A *model* is a table of ``category``, ``feature``, ``coefficient`` and ``example_count``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doordrop.categories import KNOWN_CATEGORY
from doordrop.functions.sql import clamp, with_columns, literal, aggregate_by, total
from doordrop.operators.least_squares import mean_products, solve_ridge
from doordrop.schema import DEMOGRAPHICS

FEATURES = (*DEMOGRAPHICS, "distance_miles")
FEATURE_COLUMNS = tuple(f"{feature}_norm" for feature in FEATURES)
RIDGE_PENALTY = 0.001

_TERMS = {"intercept": "1D"} | dict(zip(FEATURES, FEATURE_COLUMNS, strict=True))
_MODEL_SCHEMA = pa.schema(
    {
        "category": pa.string(),
        "feature": pa.string(),
        "coefficient": pa.float64(),
        "example_count": pa.int64(),
    }
)


def filter_valid_examples(mailed_routes: DataFrame) -> DataFrame:
    """Return the mailed routes with a response rate between 0 and 1."""
    return mailed_routes.filter("response_rate BETWEEN 0 AND 1").select(
        "category", "created_at", *FEATURE_COLUMNS, "mailing_qty", "response_rate"
    )


def fit(train_examples: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit the model in one pass, weighting each example by the number of pieces mailed."""
    products = aggregate_by(
        train_examples.filter(KNOWN_CATEGORY),
        ["category"],
        example_count="count(*)",
        products=mean_products(
            [*_TERMS.values(), "response_rate"], weight="mailing_qty"
        ),
    )
    # Safe to collect: there is only one small row per known category.
    coefficients = [
        {
            "category": row.category,
            "feature": name,
            "coefficient": value,
            "example_count": row.example_count,
        }
        for row in products.collect()
        for name, value in zip(_TERMS, solve_ridge(row.products, penalty), strict=True)
    ]
    return train_examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(coefficients, _MODEL_SCHEMA)
    )


def predict(routes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to routes with a ``category`` and the scaled features.

    The prediction is null for categories not seen in training.
    """
    coefficients = aggregate_by(
        model.filter(KNOWN_CATEGORY),
        ["category"],
        **{
            f"_{name}": f"max(coefficient) FILTER (WHERE feature = {literal(name)})"
            for name in _TERMS
        },
    )
    linear_predictor = total(f"_{name} * {value}" for name, value in _TERMS.items())
    return with_columns(
        routes.join(F.broadcast(coefficients), "category", "left"),
        predicted_rate=f"IF(_intercept IS NULL, NULL, {clamp(linear_predictor, '0D', '1D')})",
    ).drop(*(f"_{name}" for name in _TERMS))


def evaluate(test_examples: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the mean squared error for each category in the model, weighted by pieces mailed."""
    errors = aggregate_by(
        predict(test_examples, model),
        ["category"],
        test_count="count(*)",
        test_qty="sum(mailing_qty)",
        test_error="sum(mailing_qty * pow(predicted_rate - response_rate, 2)) / sum(mailing_qty)",
    )
    return errors.filter("test_error IS NOT NULL")
