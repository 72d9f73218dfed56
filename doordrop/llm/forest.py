"""Train a random forest with Spark ML and compile it to a SQL expression, so it can also score array elements."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from doordrop.functions.sql import Sql, literal
from doordrop.sources.scratch import materialize_with_metrics

# Matches the split and leaf nodes in a tree's debug string, which lists them in pre-order.
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal tree node. Each child is another split or a leaf prediction of 0 or 1."""

    feature: str
    threshold: float
    low: "Split | int"
    high: "Split | int"


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees for binary classification."""

    trees: tuple[Split | int, ...]

    def vote_share(self, features: Sql) -> Sql:
        """Build an expression for the fraction of trees that predict 1 for the ``features`` struct."""

        def tree_to_sql(node: Split | int) -> Sql:
            if isinstance(node, int):
                return str(node)
            return f"IF({features}.{node.feature} <= {literal(node.threshold)}, {tree_to_sql(node.low)}, {tree_to_sql(node.high)})"

        return f"(({' + '.join(map(tree_to_sql, self.trees))}) / {len(self.trees)})"


def fit_forest(
    training_df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Train on a bounded dataset of numeric ``features`` and a 0/1 ``label``. If it is empty, always predict 1."""
    # Persisting instead would carry the feature expressions into every training query, and Spark retains those plans.
    materialized_df, (row_count,) = materialize_with_metrics(
        training_df, examples="count(*)"
    )
    if not row_count:
        return Forest((1,))
    # A single sorted partition makes bootstrap sampling reproducible across clusters.
    sorted_df = materialized_df.coalesce(1).sortWithinPartitions("label", *features)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            sorted_df
        )
    )
    return parse_forest(model, features)


def parse_forest(
    model: RandomForestClassificationModel, features: Sequence[str]
) -> Forest:
    """Parse a Spark ML model into a :class:`Forest`. All ``features`` must be continuous."""

    def parse_node(matches: Iterator[re.Match]) -> Split | int:
        feature_index, threshold, prediction = next(matches).groups()
        return (
            int(float(prediction))
            if prediction
            else Split(
                features[int(feature_index)],
                float(threshold),
                parse_node(matches),
                parse_node(matches),
            )
        )

    return Forest(
        tuple(parse_node(_NODE.finditer(tree.toDebugString)) for tree in model.trees)
    )
