"""Check prefix filtering and star contraction against brute-force pairwise comparison."""

import random

import pytest

from doordrop.operators.components import connected_components
from doordrop.plans.markets import territory_groups, territory_overlap
from tests.helpers import Definitions, assert_same_rows, routes, write_tables


@pytest.mark.parametrize("job", [territory_overlap, territory_groups])
def test_overlaps_match_brute_force(spark, data_dir, small_tasks, job):
    rng = random.Random(0)
    hot_key_sets = [["hub", *rng.sample(range(9), rng.randrange(4))] for _ in range(60)]
    chained_sets = [list(range(1_000 + 10 * i, 1_030 + 10 * i)) for i in range(12)]
    nested_sets = [list(range(2_000, 2_000 + size)) for size in (20, 40, 41, 80, 161)]
    duplicates = [[" 7.0", "x", "x", None]] * 15
    near_duplicates = [
        rng.sample(range(3_000, 3_020), rng.randrange(8, 19)) for _ in range(50)
    ]
    territories = (
        hot_key_sets
        + chained_sets
        + nested_sets
        + duplicates
        + near_duplicates
        + [[None], [""]]
    )
    rng.shuffle(territories)
    write_tables(
        data_dir,
        route_rows=[
            row
            for n, geocodes in enumerate(territories)
            for row in routes(n, geocode=geocodes)
        ],
    )
    assert_same_rows(job(spark, data_dir), Definitions(data_dir).table(job.__name__))


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (501, 500), (500, 501), (7, 7)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | {501: 500}
