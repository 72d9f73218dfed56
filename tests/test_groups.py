"""Test group operations against pandas and NumPy on a mix of regular and oversized groups."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doordrop.operators import groups
from doordrop.operators.groups import apply_by_group_size
from doordrop.operators.joins import SaltedJoin

QUANTILES = (0, 0.25, 0.5, 0.75, 1)


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    distributions = {
        "spread": rng.normal(0, 1e6, 900),
        "narrow": 1000 + rng.random(702) * 1e-6,
        "tied": rng.integers(0, 3, 400).astype(float),
        "extreme": rng.choice([-1, 1], 301) * 10.0 ** rng.integers(-300, 300, 301),
        "sparse": np.where(np.arange(200) == 7, 5.0, np.nan),
        "blank": np.full(80, np.nan),
        "small": np.array([1, 2, 4, 100, np.nan]),
        "single": np.array([3.0]),
    }
    frames = (
        pd.DataFrame({"key": key, "id": range(len(data)), "value": data})
        for key, data in distributions.items()
    )
    return pd.concat(frames, ignore_index=True)


@pytest.fixture
def table(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values))


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_quantiles_are_exact(table, values, small_tasks, monkeypatch, broadcast_limit):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", broadcast_limit)
    actual = apply_by_group_size(
        table,
        "key",
        lambda df, group_ops: group_ops.quantiles(
            df, {"q": "value"}, QUANTILES, n="count(*)"
        ),
    )
    actual = {row.key: row for row in actual.collect()}
    for key, group in values.groupby("key"):
        non_null = group.value.dropna()
        expected = (
            pytest.approx(np.quantile(non_null, QUANTILES), rel=1e-14, abs=0)
            if len(non_null)
            else None
        )
        assert (actual[key].q, actual[key].n) == (expected, len(group)), key


def test_ranks_running_sums_and_aggregates_are_correct_across_slices(
    table, values, small_tasks
):
    def add_window_columns(df, group_ops):
        df = group_ops.with_rank(
            df.withColumn("half", F.col("id") % 2),
            "rank",
            ["value", "id"],
            within=["half"],
        )
        df = group_ops.with_running_sums(df, {"so_far": "id"}, ["value", "id"])
        return group_ops.with_aggregates(df, last_id="max(id)")

    actual = (
        apply_by_group_size(table, "key", add_window_columns)
        .toPandas()
        .set_index(["key", "id"])
    )
    expected = values.sort_values(["value", "id"], na_position="first").assign(
        half=values.id % 2
    )
    ids_by_subgroup = expected.groupby(["key", "half"]).id
    ids_by_group = expected.groupby("key").id
    expected = expected.assign(
        rank=ids_by_subgroup.cumcount() + 1,
        group_size=ids_by_subgroup.transform("size"),
        so_far=ids_by_group.cumsum(),
        last_id=ids_by_group.transform("max"),
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(), expected.set_index(["key", "id"]).sort_index()
    )


def test_oversized_group_is_ranked_by_multiple_tasks(spark, small_tasks):
    input_df = spark.range(4_000).selectExpr("0 AS key", "id")
    ranked_df = apply_by_group_size(
        input_df, "key", lambda df, group_ops: group_ops.with_rank(df, "rank", ["-id"])
    )
    assert ranked_df.where("rank != 4000 - id").isEmpty()
    assert (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_000
    )


@pytest.mark.parametrize("broadcast_limit", [100, 1])
def test_salted_join_distributes_skewed_keys_and_matches_plain_join(
    spark, small_tasks, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "doordrop.operators.joins.MAX_BROADCAST_GROUPS", broadcast_limit
    )
    key_expr = "CASE WHEN id < 600 THEN 1 WHEN id < 640 THEN 2 WHEN id < 645 THEN 3 END"
    left_df = spark.range(700).selectExpr(f"{key_expr} AS key", "id")
    right_df = spark.range(60).selectExpr(
        "CASE WHEN id < 5 THEN id WHEN id < 58 THEN 2 END AS key", "id AS partner"
    )
    joined_df = SaltedJoin("key", left_df, right_df)(left_df, right_df, "id")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {row.key for row in partition_counts_df.where("count > 3").collect()} == {
        1,
        2,
    }
