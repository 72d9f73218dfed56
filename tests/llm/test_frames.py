"""Test that a table's measured size determines whether a join broadcasts or shuffles it."""

import pytest

from doordrop.llm.frames import write_and_join
from tests.helpers import column, session_with_settings
from tests.llm.corpus import physical_plan


@pytest.mark.parametrize(
    ("count", "is_broadcast"), [(0, True), (10, True), (11, False)]
)
def test_size_measured_on_write_determines_join_strategy(
    spark, monkeypatch, count, is_broadcast
):
    monkeypatch.setattr("doordrop.llm.frames.MAX_BROADCAST_BYTES", 1000)
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = write_and_join(
        session.range(12),
        session.range(count).selectExpr("id", "repeat('x', 70) AS note"),
        "id",
    )
    assert ("BroadcastExchange" in physical_plan(joined_df)) == is_broadcast
    assert column(joined_df, "note", "id") == ["x" * 70] * count + [None] * (12 - count)
