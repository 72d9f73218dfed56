"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame

from doordrop.functions.sql import aggregate_by
from doordrop.operators.joins import prepare_for_skew_join
from doordrop.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    current_edges = edges.toDF("a", "b").filter("a != b")
    current_edges = materialize(
        current_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "array(struct(node AS centre, root AS other), struct(root AS centre, node AS other))"
    return edges.selectExpr(f"inline({both_directions})")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = aggregate_by(
        _symmetrize_edges(edges), ["centre"], links="count(*)", lowest="min(other)"
    )
    return degrees.filter("lowest < centre AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = aggregate_by(
        edges, ["node"], lowest="min(root)"
    ).withColumnRenamed("node", "root")
    return edges.join(prepare_for_skew_join(min_neighbours), "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(
            prepare_for_skew_join(aggregate_by(edges, ["node"], lowest="min(root)")),
            "node",
        )
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )
