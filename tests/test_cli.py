"""End-to-end CLI tests, from raw input files to job results."""

import json
from pathlib import Path

import pandas as pd
import pytest

from doordrop.cli import EXIT_DIFFERENT, EXIT_OK, EXIT_REFUSED, jobs, main
from doordrop.schema import headings
from doordrop.sources.store import open_store
from tests.helpers import (
    BASE_COLUMNS,
    csv_bytes,
    make_mailing,
    make_report,
    write_tables,
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_raw_file_is_ingested_idempotently_and_scored(spark, data_dir, tmp_path):
    csv_path = tmp_path / "spring list.csv"
    csv_path.write_bytes(
        csv_bytes(
            [headings(BASE_COLUMNS), ["A", "$50,000", 1, 1, 1990, 1], ["B", "$90,000"]]
        )
    )
    spec = json.dumps({"weights": {"$ Income": 1}})
    for _ in range(2):
        main(
            [
                "drop_off_files",
                data_dir,
                "--files",
                str(csv_path),
                "--category",
                "Home Services",
                "--job-spec",
                spec,
            ]
        )
    assert (
        main(["score_files", data_dir, "--result", str(tmp_path / "ranked")]) == EXIT_OK
    )
    assert list(
        pd.read_parquet(tmp_path / "ranked").sort_values("route_rank").geocode
    ) == ["B", "A"]


def test_streaming_job_processes_data_arriving_between_polls(
    spark, data_dir, output_dir, monkeypatch
):
    pending_mailings = [
        make_mailing(1, "A", mailing_qty=quantity) for quantity in (10, 5)
    ]

    def fake_sleep(_seconds: float) -> None:
        if not pending_mailings:
            raise InterruptedError
        write_tables(data_dir, mailings=[pending_mailings.pop()])

    monkeypatch.setattr("doordrop.cli.sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        main(
            [
                "stream_campaign_summary",
                data_dir,
                "--output-dir",
                output_dir,
                "--every",
                "60",
            ]
        )
    assert open_store(spark, output_dir, "route_totals").read("totals").select(
        "mailing_qty"
    ).collect() == [(15,)]


def test_exit_codes(spark, data_dir, output_dir, capsys):
    pair = {"pair_id": 1, "original_id": 1, "current_id": 1}
    write_tables(data_dir, uploads=[make_report(1, ["income"])], run_pairs=[pair])
    assert main(["validate", data_dir]) == EXIT_OK
    assert "$ Home Value" in capsys.readouterr().out
    assert (
        main(["compare_runs", data_dir, "--output-dir", output_dir]) == EXIT_DIFFERENT
    )
    (summary_path,) = Path(output_dir).rglob("parity.json")
    assert json.loads(summary_path.read_text()) == {
        "pair_count": 1,
        "parity_count": 0,
        "all_parity": False,
    }
    assert main(["show_run", output_dir, "--upload-id", "1"]) == EXIT_REFUSED
