"""Test that incremental refresh reprocesses only changed uploads and produces the same stores as a full run."""

from dataclasses import replace
from pathlib import Path

import pytest
from doordrop.operators.joins import prefilter_by_uploads
from doordrop.plans.inputs import create_upload_ids_df
from doordrop.plans.scoring import score_routes
from doordrop.sources.tables import Tables
from tests.helpers import (
    column,
    make_mailing,
    routes,
    write_tables,
)

RUN_SCHEMA = "upload_id long, digest long, route_count long, category string, report_label string, headers array<string>"


@pytest.fixture
def folder(sample, tmp_path):
    """Return a factory that writes the settings tables and any given tables to a data directory."""
    settings = {table: sample[table] for table in ("preset_weights", "report_layouts")}
    return lambda name, **tables: write_tables(tmp_path / name, **settings | tables)


def changed(changes_df) -> dict[int, str]:
    return {
        row.upload_id: row.change
        for row in changes_df.collect()
        if row.change != "none"
    }


def test_small_upload_id_filter_is_pushed_down_to_scan(
    spark, data_dir, capsys, monkeypatch
):
    mailings_df = Tables(
        spark, write_tables(data_dir, mailings=[make_mailing(n, "A") for n in range(5)])
    ).mailings
    filtered_df = prefilter_by_uploads(
        mailings_df, create_upload_ids_df(spark, [1, 3, 3])
    )
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(upload_id, [1,3])]" in capsys.readouterr().out
    assert prefilter_by_uploads(mailings_df, create_upload_ids_df(spark, [])).isEmpty()
    monkeypatch.setattr("doordrop.operators.joins.MAX_LISTED_KEYS", 1)
    assert (
        prefilter_by_uploads(mailings_df, create_upload_ids_df(spark, [1, 3]))
        is mailings_df
    )
